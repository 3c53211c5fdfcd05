"""Trade schemas for each pipeline stage: feed message, raw record and clean trade."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FEED_MESSAGE = _build_schema(
    message_seq=LongType(),
    feed=StringType(),
    received_at=TimestampType(),
    value=StringType(),
)

# Unvalidated log records: price and quantity are decimal strings, and `timestamp` is epoch milliseconds.
RAW_TRADE = _build_schema(
    symbol=StringType(),
    trade_id=LongType(),
    price=StringType(),
    quantity=StringType(),
    is_buyer_maker=BooleanType(),
    timestamp=LongType(),
    collected_at=StringType(),
)

# Spark tables are unordered, so arrival order is stored in a column.
SEQUENCED_RAW_TRADE = StructType(
    [StructField("arrival_seq", LongType()), *RAW_TRADE.fields]
)

TRADE = _build_schema(
    symbol=StringType(),
    trade_id=LongType(),
    price=DoubleType(),
    quantity=DoubleType(),
    is_buyer_maker=BooleanType(),
    timestamp=TimestampType(),
    collected_at=TimestampType(),
)

RAW_LOG_LINE = _build_schema(
    line_seq=LongType(), file_name=StringType(), line=StringType()
)
CLEAN_LOG_LINE = _build_schema(line_seq=LongType(), line=StringType())
SUBSCRIPTION = _build_schema(feed=StringType(), symbol=StringType())

TRADE_FIELDS = tuple(TRADE.fieldNames())

# Many trades share a millisecond timestamp, so the trade ID is the tiebreaker.
TRADE_ORDER = ("timestamp", "trade_id")
