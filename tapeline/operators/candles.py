"""OHLCV candle aggregations per symbol and time bucket.

Candles are built from *partial candles*. A partial candle summarizes any set of trades by its `first` and `last`
trade (timestamp, id and price), `high`, `low`, `volume` and `trades` count. Partials can be merged in any order,
so the same code handles rollups, late-arriving trades and streaming updates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tapeline.functions.columns import ColumnOrName, alias_columns
from tapeline.functions.times import (
    DAY,
    MINUTE,
    bucket_start,
    to_micros,
    bucket_offset_micros,
    utc_date,
)
from tapeline.functions.trades import notional
from tapeline.operators.spans import aggregate_trailing_window, add_lagged_values
from tapeline.scratch import materialize
from tapeline.session import get_shuffle_partitions

CANDLE_KEYS = ("symbol", "minute")
CANDLE_VALUES = ("open", "high", "low", "close", "volume", "trades")
ROLLUP_WIDTHS_MINUTES = (5, 15, 60, 1440)


def to_partial_candles(trades: DataFrame) -> DataFrame:
    """Add the columns that turn each trade into a partial candle. Duplicate trades are allowed."""
    trade = struct("timestamp", "trade_id", "price")
    return trades.withColumns(
        {
            "first": trade,
            "last": trade,
            "high": col("price"),
            "low": col("price"),
            "volume": col("quantity"),
            "trades": lit(1),
        }
    )


def aggregate_partial_candles(
    trades: DataFrame,
    width: timedelta = MINUTE,
    extra_keys: Sequence[str] = (),
    *extra_aggs: Column,
    **sums: Column
) -> DataFrame:
    """Aggregate trades into partial candles by `symbol`, `bucket_start` and `extra_keys`.

    Trade ids must be unique. `extra_aggs` and `sums` add further aggregate columns.

    Ordering by a struct would force a sort aggregate over all trades. Instead, the time offset within the bucket
    and the low bits of the id are packed into one long, which a hash aggregate can compare. The high bits of the
    id are added to the grouping key, so a bucket occasionally produces more than one partial candle.
    """
    id_bits = 63 - to_micros(width).bit_length()
    id_mask = 2**id_bits - 1
    sort_key = shiftleft(bucket_offset_micros("timestamp", width), id_bits) + col(
        "trade_id"
    ).bitwiseAND(id_mask)

    def unpack_trade(packed_key: Column, price: Column) -> Column:
        timestamp = timestamp_micros(
            unix_micros("bucket_start") + shiftright(packed_key, id_bits)
        )
        trade_id = shiftleft("_id_band", id_bits) + packed_key.bitwiseAND(id_mask)
        return struct(
            timestamp.alias("timestamp"),
            trade_id.alias("trade_id"),
            price.alias("price"),
        )

    return (
        trades.withColumns(
            {
                "bucket_start": bucket_start("timestamp", width),
                "_id_band": shiftright("trade_id", id_bits),
                "_place": sort_key,
            }
        )
        .groupBy("symbol", "bucket_start", "_id_band", *extra_keys)
        .agg(
            unpack_trade(F.min("_place"), min_by("price", "_place")).alias("first"),
            unpack_trade(F.max("_place"), max_by("price", "_place")).alias("last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("quantity").alias("volume"),
            count("*").alias("trades"),
            *alias_columns({name: F.sum(value) for name, value in sums.items()}),
            *extra_aggs,
        )
        .drop("_id_band")
    )


def minute_parts(
    trades: DataFrame,
    extra_keys: Sequence[str] = (),
    *extra_aggs: Column,
    **sums: Column
) -> DataFrame:
    """Aggregate trades into one-minute partial candles, keyed by `symbol` and `minute`."""
    return aggregate_partial_candles(
        trades, MINUTE, extra_keys, *extra_aggs, **sums
    ).withColumnRenamed("bucket_start", "minute")


def merge_partial_candles(
    partials: DataFrame,
    keys: Sequence[ColumnOrName],
    sums: Sequence[str] = (),
    *extra_aggs: Column
) -> DataFrame:
    """Merge partials into one candle per key, adding `open`, `close` and `extra_aggs`. Results can be merged again."""
    return (
        partials.groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            *[F.sum(name).alias(name) for name in ("volume", "trades", *sums)],
            *extra_aggs,
        )
        .withColumns({"open": col("first.price"), "close": col("last.price")})
    )


def candles(trades: DataFrame, width: timedelta) -> DataFrame:
    """Build candles of the given width, keyed by `symbol` and `bucket_start`. Empty buckets are omitted."""
    keys = ("symbol", "bucket_start")
    return merge_partial_candles(aggregate_partial_candles(trades, width), keys).select(
        *keys, *CANDLE_VALUES
    )


def minute_candles(trades: DataFrame, **sums: Column) -> DataFrame:
    """Build one-minute candles, with optional extra `sums` over each candle's trades."""
    return merge_partial_candles(
        minute_parts(trades, **sums), CANDLE_KEYS, list(sums)
    ).select(*CANDLE_KEYS, *CANDLE_VALUES, *sums)


def build_candle_rollups(
    trades: DataFrame, widths_in_minutes: Sequence[int] = ROLLUP_WIDTHS_MINUTES
) -> DataFrame:
    """Roll up candles, including turnover, to multiple widths in a single pass over the trades."""
    buckets = [
        struct(
            lit(width).alias("width_minutes"),
            bucket_start("minute", width * MINUTE).alias("bucket_start"),
        )
        for width in sorted(set(widths_in_minutes))
    ]
    keys = ("width_minutes", "symbol", "bucket_start")
    partials = minute_parts(trades, turnover=notional()).select(
        "*", inline(array(*buckets))
    )
    return merge_partial_candles(partials, keys, ["turnover"]).select(
        *keys, *CANDLE_VALUES, "turnover"
    )


def compute_minute_returns(candles: DataFrame) -> DataFrame:
    """Compute the close-to-close `log_return`, keeping only candles whose preceding minute also has a candle.

    Returns are not computed across gaps, so a feed outage is not mistaken for a price move.
    """
    return (
        add_lagged_values(candles, ["symbol"], "minute", MINUTE, previous_close="close")
        .filter(isnotnull("previous_close"))
        .withColumn("log_return", log(col("close") / col("previous_close")))
    )


def compute_rolling_ticker(
    trades: DataFrame, window_duration: timedelta = DAY
) -> DataFrame:
    """Compute OHLCV, turnover and price change over a trailing window up to and including each traded minute."""
    minute_aggs = merge_partial_candles(
        minute_parts(trades, turnover=notional()), CANDLE_KEYS, ["turnover"]
    )
    rolling_aggs = aggregate_trailing_window(
        minute_aggs,
        ["symbol"],
        "minute",
        window_duration,
        sums=["volume", "trades", "turnover"],
        lows=["first", "low"],
        highs=["last", "high"],
    ).withColumns({"open": col("first.price"), "close": col("last.price")})
    change = col("close") / col("open") - 1
    return rolling_aggs.select(
        *CANDLE_KEYS, *CANDLE_VALUES, "turnover", change.alias("change")
    )


def fill_gaps(candles: DataFrame) -> DataFrame:
    """Align minute candles to a shared time grid, forward-filling missing minutes with the symbol's last close.

    The grid contains only minutes in which at least one symbol traded, so collector downtime is not filled.
    Each symbol's series starts at its first candle. Generated candles are flagged as `filled`.
    """
    candles = materialize(candles).withColumn("day", utc_date("minute"))
    # Indexing the traded days skips empty ranges between outlier dates. This global window has one row per traded day.
    day_index = row_number().over(Window.orderBy("day"))
    days = materialize(candles.select("day").distinct().withColumn("day_no", day_index))
    grid = (
        candles.groupBy("day")
        .agg(collect_set("minute").alias("minutes"))
        .join(days, "day")
    )
    symbol_grid = (
        _get_previous_closes(candles, days)
        .join(grid, "day_no")
        # The explode expands these few rows up to 1440x, which AQE cannot anticipate when coalescing partitions.
        .repartition(get_shuffle_partitions(candles.sparkSession), "symbol", "day")
        .select("symbol", "day", "opening_close", explode("minutes").alias("minute"))
    )
    fill_window = (
        Window.partitionBy("symbol", "day")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        symbol_grid.join(candles, ["symbol", "day", "minute"], "left")
        .withColumn(
            "latest",
            coalesce(
                last("close", ignorenulls=True).over(fill_window), "opening_close"
            ),
        )
        .filter(isnotnull("latest"))
        .select(
            *CANDLE_KEYS,
            *[
                coalesce(name, "latest").alias(name)
                for name in ("open", "high", "low", "close")
            ],
            *[coalesce(name, lit(0)).alias(name) for name in ("volume", "trades")],
            isnull("close").alias("filled"),
        )
    )


def _get_previous_closes(candles: DataFrame, days: DataFrame) -> DataFrame:
    """Return each symbol's latest close before each indexed day, from its first day to the last day in the table."""
    day_window = Window.partitionBy("symbol").orderBy("day_no")
    traded_days = (
        candles.groupBy("symbol", "day")
        .agg(max_by("close", "minute").alias("close"))
        .join(days, "day")
        .select(
            "symbol",
            "close",
            col("day_no").alias("traded_day"),
            lag("close").over(day_window).alias("previous_close"),
            coalesce(
                lead("day_no").over(day_window) - 1, days.agg(F.max("day_no")).scalar()
            ).alias("quiet_until"),
        )
    )
    prior_close = when(col("day_no") > col("traded_day"), col("close")).otherwise(
        col("previous_close")
    )
    return traded_days.withColumn(
        "day_no", explode(sequence("traded_day", "quiet_until"))
    ).select("symbol", "day_no", prior_close.alias("opening_close"))
