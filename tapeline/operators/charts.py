"""Chart-ready aggregates that stay small regardless of the number of input trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    floor,
    inline,
    least,
    lit,
    row_number,
    struct,
    unix_millis,
    when,
)

from tapeline.functions import exact
from tapeline.functions.columns import sql_columns, integer_divide
from tapeline.functions.times import DAY, utc_date
from tapeline.functions.trades import (
    dollar_label,
    descending_sort_keys,
    side_subtotals,
    with_side_digits,
)
from tapeline.operators.candles import aggregate_partial_candles
from tapeline.operators.joins import join_lookup
from tapeline.operators.reports import compute_symbol_totals

PRICE_BINS = 30


def _with_price_bin(trades: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Add each group's price range (`lo`, `hi`) and each trade's equal-width `bin` index within that range."""
    price_ranges = trades.groupBy(*keys).agg(
        F.min("price").alias("lo"), F.max("price").alias("hi")
    )
    price = col("price")
    lo = col("lo")
    hi = col("hi")
    bin_index = when(
        hi > lo, least(floor((price - lo) / (hi - lo) * bins), lit(bins - 1))
    ).otherwise(0)
    return join_lookup(trades, price_ranges, keys).withColumn(
        "bin", bin_index.cast("int")
    )


def _bin_edge(bin_index: Column, bins: int) -> Column:
    return col("lo") + (col("hi") - col("lo")) * bin_index / bins


def build_price_histogram(trades: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    """Count trades in equal-width bins over each symbol's price range. Empty bins are omitted."""
    return (
        _with_price_bin(trades, ["symbol"], bins)
        .groupBy("symbol", "bin", "lo", "hi")
        .count()
        .select(
            "symbol",
            "bin",
            _bin_edge(col("bin"), bins).alias("bin_lo"),
            _bin_edge(col("bin") + 1, bins).alias("bin_hi"),
            col("count").alias("trades"),
        )
    )


def build_volume_profile(trades: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    """Sum buy and sell quantity per symbol, day and price bin.

    The highest-volume bin is flagged as `is_peak`, with ties going to the lowest bin.
    """
    keys = ["symbol", "trade_date"]
    totals = {name: exact.total(name, "quantity") for name in ("bought", "sold")}
    totals["traded"] = exact.total("bought + sold", "quantity")
    volume_rank_window = Window.partitionBy(*keys).orderBy(
        *descending_sort_keys("traded"), "bin"
    )
    return (
        _with_price_bin(
            trades.withColumn("trade_date", utc_date("timestamp")), keys, bins
        )
        .transform(with_side_digits)
        .groupBy(*keys, "bin", "lo", "hi", "quantity_exponent")
        .agg(*side_subtotals())
        .repartition(*keys)
        .groupBy(*keys, "bin", "lo", "hi")
        .agg(*sql_columns(**totals))
        .select(
            *keys,
            "bin",
            _bin_edge(col("bin"), bins).alias("bin_lo"),
            *sql_columns(
                buy_qty=exact.to_double("bought"), sell_qty=exact.to_double("sold")
            ),
            (row_number().over(volume_rank_window) == 1).alias("is_peak"),
        )
    )


def compute_turnover_shares(trades: DataFrame) -> DataFrame:
    """Return each symbol's turnover, dollar label and share of the trade count, sorted by turnover descending."""
    total_trade_count = trades.agg(count("*")).scalar()
    rounded_totals = sql_columns(
        volume_usd=exact.round_total("notional_total", 2),
        total_qty=exact.round_total("quantity_total", 4),
    )
    return (
        compute_symbol_totals(trades)
        .select("symbol", "trade_count", *rounded_totals)
        .withColumn("volume_label", dollar_label("volume_usd"))
        .withColumn("trade_share", col("trade_count") / total_trade_count)
        .orderBy(desc("volume_usd"), "symbol")
    )


def downsample_price_line(trades: DataFrame, pixels: int = 500) -> DataFrame:
    """Downsample trades without changing the rendered price line, using one time axis for all symbols.

    Keeps the first, last, lowest and highest trade in each pixel column (M4 aggregation, Jugel et al., 2014).
    Price ties go to the earliest trade.
    """
    millis = unix_millis("timestamp")
    start, end = trades.agg(F.min(millis), F.max(millis)).fillna(0).first()
    pixel = integer_divide((millis - start) * pixels, end - start + 1).cast("int")
    # Prices have low cardinality. Hash-aggregate by price level first so that only the levels need sorting.
    price_levels = aggregate_partial_candles(
        trades.withColumn("pixel", pixel), DAY, ["pixel", "price"]
    )

    def first_trade_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key.alias("rank"), "first"))["first"]

    m4_points = array(
        F.min("first"),
        F.max("last"),
        first_trade_by(col("price")),
        first_trade_by(-col("price")),
    )
    return (
        price_levels.groupBy("symbol", "pixel")
        .agg(array_distinct(m4_points).alias("corners"))
        .select("symbol", "pixel", inline("corners"))
        .select("trade_id", "symbol", "pixel", "timestamp", "price")
    )
