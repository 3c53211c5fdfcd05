"""UTC time bucketing on epoch microseconds, which avoids per-row time zone lookups and supports any bucket width."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from tapeline.functions.columns import ColumnOrName, as_column, integer_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def bucket_offset_micros(time: ColumnOrName, width: timedelta) -> Column:
    """Return the offset of `time` from the start of its bucket, in microseconds."""
    if width <= timedelta(0):
        raise ValueError(f"a time bucket needs a positive width, not {width}")
    return pmod(unix_micros(time), lit(to_micros(width)))


def bucket_start(time: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the bucket containing `time`. Buckets are start-inclusive and end-exclusive."""
    return timestamp_micros(unix_micros(time) - bucket_offset_micros(time, width))


def bucket_number(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the bucket containing `time`, counted from the epoch."""
    return integer_divide(
        unix_micros(time) - bucket_offset_micros(time, width), to_micros(width)
    )


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(bucket_number(time, DAY).cast("int"))


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    """Shift `time` by a fixed duration."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def is_on_days(time: ColumnOrName, days: Sequence[date]) -> Column:
    """Check whether `time` falls on any of the UTC `days`. Unlike a `utc_date` filter, this allows row group pruning."""
    if len(days) > 1:
        mid = len(days) // 2
        return is_on_days(time, days[:mid]) | is_on_days(time, days[mid:])
    if not days:
        return lit(False)
    day_start = lit(f"{days[0].isoformat()}T00:00:00Z").cast("timestamp")
    return (as_column(time) >= day_start) & (
        as_column(time) < shift_time(day_start, DAY)
    )


def count_distinct_seconds(time: ColumnOrName) -> Column:
    """Count the distinct seconds among a group's non-null timestamps. Each group must fall within one minute."""
    second = integer_divide(bucket_offset_micros(time, MINUTE), to_micros(SECOND)).cast(
        "int"
    )
    return zeroifnull(
        bit_count(bit_or(call_function("shiftleft", lit(1).cast("long"), second)))
    )
