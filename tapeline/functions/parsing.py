"""Strict parsers for log fields. Unparseable values become null instead of raising an error.

Spark's casts accept far more than the log format does (padding, `3.5d`, `NaN`, partial dates), so each
parser validates its input first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, timestamp_millis, when

from tapeline.functions.columns import ColumnOrName, as_column

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Formats of the receipt timestamp in the raw log and of both timestamps in the clean export.
RECEIPT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_DECIMAL_TEXT = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_RECEIPT_TIME_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_EXPORT_TIME_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{3})?\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Return `number`, or null if it is infinite or NaN."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string, with optional sign and exponent, as a finite double."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_TEXT), finite_or_null(text.try_cast("double")))


def parse_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1970 to 9999."""
    millis = as_column(millis)
    return timestamp_millis(when(millis.between(0, MAX_EPOCH_MILLIS), millis))


def parse_receipt_time(text: ColumnOrName) -> Column:
    """A real time written exactly like `2025-03-05T07:15:42Z`."""
    text = as_column(text)
    return when(text.rlike(_RECEIPT_TIME_TEXT), text.try_cast("timestamp"))


def parse_export_time(text: ColumnOrName) -> Column:
    """Parse a valid UTC timestamp formatted like `2025-03-05 07:15:42`, with optional milliseconds."""
    text = as_column(text)
    return when(
        text.rlike(_EXPORT_TIME_TEXT), concat(text, lit("Z")).try_cast("timestamp")
    )
