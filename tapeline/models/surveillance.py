"""Detect possible market manipulation by comparing each symbol's trading with its own baseline.

A *pump* is a rapid price rise relative to the market, on unusually high turnover dominated by buys. A *wash* is
an unusually high number of round trips (a buy and a sell of similar size within a minute) that make up an unusually
high share of trades. Trades have no account IDs, so an episode is a candidate for analyst review, not proof.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    rint,
    session_window,
    try_divide,
    when,
    zeroifnull,
)

from tapeline.functions.columns import alias_columns
from tapeline.functions.times import (
    MINUTE,
    bucket_start,
    count_distinct_seconds,
    to_micros,
    shift_time,
)
from tapeline.functions.trades import bought, notional
from tapeline.operators.candles import CANDLE_KEYS
from tapeline.operators.joins import join_lookup
from tapeline.operators.ordered import (
    Running,
    make_balanced_slicer,
    add_running_aggregates,
)
from tapeline.operators.spans import aggregate_trailing_window
from tapeline.scratch import materialize

PUMP_WINDOW = 5 * MINUTE
MAX_EPISODE_GAP = 3 * MINUTE
SIZE_TOLERANCE = 0.02
# At this number of traded minutes, a symbol's own baseline and the cross-symbol median have equal weight.
SHRINKAGE_PRIOR_MINUTES = 50
# The market return is fully discounted if only one symbol traded. Each extra symbol scales the discount by this factor.
PENALTY_PER_EXTRA_SYMBOL = 0.25

MIN_SCORE = 3.0
MIN_PUMP_TRADES = 5
MIN_PUMP_TURNOVER_SCORE = 1.0
MIN_PUMP_BUY_SHARE = 0.6
MIN_WASHED_SHARE_SCORE = 2.0

# Minimum spread per metric, to avoid flagging small fluctuations in low-variance symbols.
_SPREAD_FLOORS = {
    "rise": 0.0005,
    "log_turnover": 0.25,
    "round_trips": 1.0,
    "washed_share": 0.1,
}

# In a normal distribution the 90th percentile lies this many standard deviations above the median.
_DECILE_Z_SCORE = 1.2816


def _count_round_trips(trades: DataFrame) -> DataFrame:
    """Count buy/sell pairs in the same size bucket per symbol and minute.

    Trades on the same side in the same second count once, as they are treated as fills of a single order.
    """
    size_bucket = rint(log("quantity") / SIZE_TOLERANCE).cast("int")
    is_sell = col("is_buyer_maker")
    sell_count, buy_count = (
        count_distinct_seconds(when(side, col("timestamp")))
        for side in (is_sell, ~is_sell)
    )
    return (
        trades.groupBy(*CANDLE_KEYS, size_bucket)
        .agg(least(sell_count, buy_count).alias("pairs"))
        .filter(col("pairs") > 0)
        .groupBy(*CANDLE_KEYS)
        .agg(F.sum("pairs").alias("round_trips"))
    )


def _compute_minute_metrics(trades: DataFrame) -> DataFrame:
    """Compute round trips per traded minute, plus rise, turnover and buy share over the trailing `PUMP_WINDOW`."""
    trades = trades.withColumn("minute", bucket_start("timestamp", MINUTE))
    minute_metrics = (
        trades.groupBy(*CANDLE_KEYS)
        .agg(
            # Unlike the close, the median is robust to a single off-market trade.
            percentile_approx("price", 0.5, 100).alias("price"),
            count("*").alias("trades"),
            F.sum(notional()).alias("turnover"),
            F.sum(bought(notional())).alias("span_buying"),
        )
        .withColumns(
            {
                "span_low": col("price"),
                "span_turnover": col("turnover"),
                "span_trades": col("trades"),
            }
        )
    )
    sum_cols = ["span_turnover", "span_buying", "span_trades"]
    return (
        aggregate_trailing_window(
            minute_metrics,
            ["symbol"],
            "minute",
            PUMP_WINDOW,
            sums=sum_cols,
            lows=["span_low"],
        )
        .join(_count_round_trips(trades), list(CANDLE_KEYS), "left")
        .fillna({"round_trips": 0})
        .select(
            *(*CANDLE_KEYS, "trades", "turnover", "span_trades", "round_trips"),
            log(col("price") / col("span_low")).alias("rise"),
            log("span_turnover").alias("log_turnover"),
            try_divide("span_buying", "span_turnover").alias("buy_share"),
            (2 * col("round_trips") / col("trades")).alias("washed_share"),
        )
    )


def _subtract_market_return(minute_metrics: DataFrame) -> DataFrame:
    """Subtract the market's median rise from each `rise`, with a weight that grows with the number of symbols."""
    weight = 1 - F.pow(PENALTY_PER_EXTRA_SYMBOL, count("*") - 1)
    market_returns = minute_metrics.groupBy("minute").agg(
        (weight * percentile_approx("rise", 0.5)).alias("market_rise")
    )
    return minute_metrics.join(market_returns, "minute").withColumn(
        "rise", col("rise") - col("market_rise")
    )


def _compute_baselines(minute_metrics: DataFrame) -> DataFrame:
    """Estimate each metric's median and spread per symbol, using percentiles for robustness to outliers.

    The shorter a symbol's history, the more its baselines are shrunk towards the cross-symbol median.
    """
    baseline_aggs = {}
    for name, floor in _SPREAD_FLOORS.items():
        percentiles = percentile_approx(name, [0.5, 0.9])
        baseline_aggs[f"usual_{name}"] = percentiles[0]
        baseline_aggs[f"spread_{name}"] = greatest(
            (percentiles[1] - percentiles[0]) / _DECILE_Z_SCORE, lit(floor)
        )
    symbol_weight = 1 / (1 + (SHRINKAGE_PRIOR_MINUTES / count("*")) ** 2)
    symbol_stats = materialize(
        minute_metrics.groupBy("symbol").agg(
            symbol_weight.alias("weight"), *alias_columns(baseline_aggs)
        )
    )
    priors = symbol_stats.agg(
        *[zeroifnull(percentile_approx(name, 0.5)) for name in baseline_aggs]
    ).first()
    baselines = {
        name: prior + col("weight") * (col(name) - prior)
        for name, prior in zip(baseline_aggs, priors)
    }
    return symbol_stats.select("symbol", *alias_columns(baselines))


def _robust_z_score(metric: str) -> Column:
    return (col(metric) - col(f"usual_{metric}")) / col(f"spread_{metric}")


def _scores_by_kind() -> Column:
    is_pump_candidate = (
        (col("span_trades") >= MIN_PUMP_TRADES)
        & (col("buy_share") >= MIN_PUMP_BUY_SHARE)
        & (_robust_z_score("log_turnover") >= MIN_PUMP_TURNOVER_SCORE)
    )
    is_wash_candidate = _robust_z_score("washed_share") >= MIN_WASHED_SHARE_SCORE
    return create_map(
        lit("pump"),
        when(is_pump_candidate, _robust_z_score("rise")),
        lit("wash"),
        when(is_wash_candidate, _robust_z_score("round_trips")),
    )


def detect_anomalous_episodes(
    trades: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return anomalous episodes ranked by `score`, the highest robust z-score of any minute in the episode.

    Flagged minutes with the same symbol and `kind` that are at most `MAX_EPISODE_GAP` apart form one episode.
    """
    minute_metrics = _subtract_market_return(
        materialize(_compute_minute_metrics(trades))
    )
    episodes = materialize(
        join_lookup(minute_metrics, _compute_baselines(minute_metrics), ["symbol"])
        .select("*", explode(_scores_by_kind()).alias("kind", "score"))
        .filter(col("score") >= min_score)
        .groupBy(
            "symbol",
            "kind",
            session_window("minute", f"{to_micros(MAX_EPISODE_GAP)} microseconds"),
        )
        .agg(
            F.min("minute").alias("start_time"),
            shift_time(F.max("minute"), MINUTE).alias("end_time"),
            F.max("score").alias("score"),
            F.sum("trades").alias("trades"),
            F.sum("turnover").alias("turnover"),
            expm1(F.max("rise")).alias("rise_over_market"),
            F.sum("round_trips").alias("round_trips"),
        )
        .drop("session_window")
    )
    sort_keys = ["negated_score", "symbol", "kind", "start_time"]
    unranked_df = episodes.withColumn("negated_score", -col("score"))
    ranked_df = add_running_aggregates(
        unranked_df,
        [],
        sort_keys,
        make_balanced_slicer(unranked_df, sort_keys),
        episode_rank=Running("sum", lit(1)),
    )
    return ranked_df.select("episode_rank", *episodes.columns).orderBy("episode_rank")
