"""Estimate the price impact of order flow imbalance for each symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from tapeline.functions import exact
from tapeline.functions.columns import sql_columns
from tapeline.functions.trades import side_subtotals, with_side_digits
from tapeline.operators.candles import (
    CANDLE_KEYS,
    merge_partial_candles,
    minute_parts,
    compute_minute_returns,
)


def fit_price_impact(trades: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit a per-symbol OLS regression of minute returns, in basis points, on the same minute's imbalance.

    Imbalance is (buy quantity - sell quantity) / total quantity. If it is constant, all regression outputs are
    null. If the return is constant, `r_squared` is null.
    """
    partial_candles = minute_parts(
        with_side_digits(trades), ["quantity_exponent"], *side_subtotals()
    )
    totals = sql_columns(
        delta=exact.total("bought - sold", "quantity"),
        gross=exact.total("bought + sold", "quantity"),
    )
    observations = compute_minute_returns(
        merge_partial_candles(partial_candles, CANDLE_KEYS, (), *totals)
    ).select(
        "symbol",
        try_divide(*(expr(exact.to_double(name)) for name in ("delta", "gross"))).alias(
            "x"
        ),
        (10_000 * col("log_return")).alias("y"),
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    return (
        observations.groupBy("symbol")
        .agg(
            count("*").alias("minute_count"),
            when(x_varies, regr_slope("y", "x")).alias("slope"),
            when(x_varies, regr_intercept("y", "x")).alias("intercept"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
        )
        .filter(col("minute_count") >= min_minutes)
    )
