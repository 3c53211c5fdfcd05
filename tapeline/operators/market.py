"""Market aggregates by minute, hour and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, row_number, sqrt, try_divide

from tapeline.functions import exact
from tapeline.functions.columns import sql_columns
from tapeline.functions.times import DAY, HOUR, MINUTE, bucket_start, utc_date
from tapeline.functions.trades import (
    bought,
    descending_sort_keys,
    notional,
    side,
    with_side_digits,
)
from tapeline.operators.candles import aggregate_partial_candles, merge_partial_candles
from tapeline.operators.ordered import (
    Running,
    make_daily_slicer,
    add_running_aggregates,
)
from tapeline.operators.spans import add_lagged_values


def build_daily_summary(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily close, change since its last traded day, turnover, market share and buy share."""
    partial_candles = aggregate_partial_candles(
        trades, DAY, turnover=notional(), buy_turnover=bought(notional())
    )
    daily_candles = merge_partial_candles(
        partial_candles,
        ["symbol", utc_date("bucket_start").alias("trade_date")],
        ["turnover", "buy_turnover"],
    )
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    market_turnover = F.sum("turnover").over(Window.partitionBy("trade_date"))
    return daily_candles.select(
        "symbol",
        "trade_date",
        "close",
        previous_close.alias("previous_close"),
        (col("close") / previous_close - 1).alias("change"),
        "trades",
        "turnover",
        try_divide("turnover", market_turnover).alias("market_share"),
        try_divide("buy_turnover", "turnover").alias("buy_share"),
    )


def rank_by_hourly_turnover(trades: DataFrame) -> DataFrame:
    """Rank symbols by turnover within each hour, with their turnover share, trade share and previous hour's rank."""
    hour_window = Window.partitionBy("hour")
    ranked = (
        trades.selectExpr("*", *exact.split("price", "quantity"))
        .groupBy(
            bucket_start("timestamp", HOUR).alias("hour"),
            "symbol",
            "price_exponent",
            "quantity_exponent",
        )
        .agg(*sql_columns(*exact.notional_subtotals(), trades="count(*)"))
        .repartition("hour")
        .groupBy("hour", "symbol")
        .agg(*sql_columns(total=exact.notional_total(), trades="sum(trades)"))
        .withColumn("turnover", expr(exact.to_double("total")))
        .withColumns(
            {
                "turnover_rank": row_number().over(
                    hour_window.orderBy(*descending_sort_keys("total"), "symbol")
                ),
                "turnover_share": try_divide(
                    "turnover", F.sum("turnover").over(hour_window)
                ),
                "trade_share": col("trades") / F.sum("trades").over(hour_window),
            }
        )
    )
    return add_lagged_values(
        ranked, ["symbol"], "hour", HOUR, previous_rank="turnover_rank"
    ).select(
        "hour",
        "symbol",
        "turnover",
        "turnover_rank",
        "previous_rank",
        "turnover_share",
        "trade_share",
    )


def largest_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` trades by notional per symbol and day, with their share of the symbol's daily turnover."""
    keys = ["symbol", "trade_date"]
    enriched = trades.withColumns(
        {"trade_date": utc_date("timestamp"), "notional": notional(), "side": side()}
    )
    # Spark pushes the rank limit below the shuffle, so each task shuffles only its local top rows.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("notional"), "trade_id")
    )
    top_trades = enriched.withColumn("size_rank", rank).filter(
        col("size_rank") <= count
    )
    totals = enriched.groupBy(*keys).agg(F.sum("notional").alias("turnover"))
    return (
        top_trades.join(totals, keys)
        .withColumn("day_share", try_divide("notional", "turnover"))
        .select(
            *keys, "size_rank", "trade_id", "timestamp", "side", "notional", "day_share"
        )
    )


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Compute buy and sell volume per symbol and minute, with their delta, imbalance and cumulative delta."""
    amounts = with_side_digits(trades)
    # Sum separately per distinct exponent. Doubles allow about 300, but typical quantities all share one.
    exponents = sorted(
        row[0] for row in amounts.select("quantity_exponent").distinct().collect()
    ) or [0]
    exponent_indices = range(len(exponents))
    sums = {
        f"{name}_{i}": exact.subtotal(
            f"IF(quantity_exponent = {exponents[i]}, {name}, 0)"
        )
        for name in ("bought", "sold")
        for i in exponent_indices
    }
    minute_totals = amounts.groupBy(
        "symbol", bucket_start("timestamp", MINUTE).alias("minute")
    ).agg(*sql_columns(**sums))
    running_deltas = {
        f"so_far_{i}": Running("sum", expr(f"bought_{i} - sold_{i}"))
        for i in exponent_indices
    }

    def sum_subtotals(template: str) -> Column:
        return expr(
            exact.row_total(
                (template.format(i), exponents[i]) for i in exponent_indices
            )
        )

    subtotal_templates = {
        "buy_qty": "bought_{0}",
        "sell_qty": "sold_{0}",
        "delta": "bought_{0} - sold_{0}",
        "cumulative_delta": "so_far_{0}",
    }
    return (
        add_running_aggregates(
            minute_totals,
            ["symbol"],
            ["minute"],
            make_daily_slicer("minute"),
            **running_deltas,
        )
        .withColumns(
            {
                name: sum_subtotals(template)
                for name, template in subtotal_templates.items()
            }
        )
        .withColumns({name: expr(exact.to_double(name)) for name in subtotal_templates})
        .withColumn("imbalance", try_divide("delta", col("buy_qty") + col("sell_qty")))
        .select(
            "symbol",
            "minute",
            "buy_qty",
            "sell_qty",
            "delta",
            "imbalance",
            "cumulative_delta",
        )
    )


def compute_realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute the root sum of squared minute log returns and the largest absolute return per symbol and hour."""
    log_return = col("log_return")
    return returns.groupBy("symbol", bucket_start("minute", HOUR).alias("hour")).agg(
        F.count("*").alias("return_count"),
        sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )
