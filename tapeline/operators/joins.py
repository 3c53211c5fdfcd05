"""Joins that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tapeline.operators.ordered import Running, Slicer, add_running_aggregates
from tapeline.schemas import TRADE_ORDER
from tapeline.scratch import MAX_BROADCAST_BYTES, materialize_and_broadcast_if_small


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large table with a derived lookup table that is usually, but not always, small.

    Spark cannot estimate the size of an aggregate and would start by shuffling all of `df`, so `lookup` is
    materialized and measured first. It is broadcast if it fits in `max_broadcast_bytes`; otherwise a shuffle
    join is used, and adaptive query execution splits the skewed partitions of `df`.
    """
    return df.join(
        materialize_and_broadcast_if_small(lookup, max_broadcast_bytes),
        on if isinstance(on, Column) else list(on),
        how,
    )


def join_as_of(
    trades: DataFrame,
    quotes: Mapping[str, DataFrame],
    keys: Sequence[str],
    slicer: Slicer,
    **aggregates: Running
) -> DataFrame:
    """Join each trade to each table's latest quote at or before its timestamp, or null if there is none.

    Each quote table has the `keys`, `timestamp` and `quote` columns, and must be unique on `keys` and `timestamp`.
    Quotes are unioned with the trades and forward-filled, which avoids a range join and skew from hot keys.
    `slicer` should come from `make_balanced_slicer` on the trades, ordered by timestamp and trade ID.
    Additional running `aggregates` share the same shuffle.
    """
    merged = trades.withColumn("_is_trade", lit(True))
    for name, quote_df in quotes.items():
        # Quotes have a null trade ID, so they sort before trades with the same timestamp.
        merged = merged.unionByName(
            quote_df.select(*keys, "timestamp", col("quote").alias(name)),
            allowMissingColumns=True,
        )
    latest_quotes = {name: Running("last", name) for name in quotes}
    merged = add_running_aggregates(
        merged, keys, TRADE_ORDER, slicer, **latest_quotes, **aggregates
    )
    return merged.filter("_is_trade").drop("_is_trade")
