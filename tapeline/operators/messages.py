"""Decode feed messages into raw trades. Supports batch and streaming DataFrames and requires no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    date_format,
    isnotnull,
    isnull,
    lit,
    when,
)

from tapeline.functions.parsing import RECEIPT_TIME_FORMAT
from tapeline.operators.json_records import (
    BOOLEAN,
    INTEGER,
    STRING,
    JsonField,
    parse_records,
)
from tapeline.schemas import TRADE_FIELDS

# The keys of a trade message, in the order in which feeds send them.
MESSAGE_FIELDS = (
    JsonField("s", "symbol", STRING),
    JsonField("t", "trade_id", INTEGER),
    JsonField("p", "price", STRING),
    JsonField("q", "quantity", STRING),
    JsonField("T", "timestamp", INTEGER),
    JsonField("m", "is_buyer_maker", BOOLEAN),
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's `value` into trade fields and add a rejection `reason`, which is null if accepted.

    The reasons, in order of precedence, are `not_json`, `not_object`, `wrong_type` and `no_symbol`. For
    `wrong_type`, `bad_key` is the first key with a type mismatch, in `TRADE_FIELDS` order. Missing fields stay
    null, so cleaning drops the trade instead of defaulting its timestamp to the Unix epoch.
    """
    sorted_fields = sorted(
        MESSAGE_FIELDS, key=lambda field: TRADE_FIELDS.index(field.column)
    )
    bad_keys = [
        when(array_contains("bad_keys", field.key), field.key)
        for field in sorted_fields
    ]
    is_symbol_missing = coalesce("symbol", lit("")) == ""
    return (
        parse_records(messages, "value", MESSAGE_FIELDS)
        .withColumn("reason", coalesce("defect", when(is_symbol_missing, "no_symbol")))
        .withColumn("bad_key", coalesce(*bad_keys))
        .drop("defect", "bad_keys")
    )


def get_accepted_trades(messages: DataFrame) -> DataFrame:
    """Return accepted messages as raw trades, with their arrival sequence number and receipt time."""
    return (
        decode_messages(messages)
        .filter(isnull("reason"))
        .withColumn("collected_at", date_format("received_at", RECEIPT_TIME_FORMAT))
        .select(col("message_seq").alias("arrival_seq"), *TRADE_FIELDS)
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that `get_accepted_trades` filters out, with their rejection reasons."""
    return (
        decode_messages(messages)
        .filter(isnotnull("reason"))
        .select("message_seq", "feed", "reason", "bad_key", "value")
    )
