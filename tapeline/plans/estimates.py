"""Approximate aggregation and sampling queries, for cases where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeline.operators import sketches
from tapeline.scratch import allocate_scratch_folder
from tapeline.sources.archive import raw_trades, stored_trades
from tapeline.sources.outputs import publish


def approx_trade_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate price, quantity and notional percentiles per symbol."""
    return sketches.estimate_quantiles(stored_trades(spark, archive))


def approx_distinct_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Return raw log row counts and approximate distinct trade counts by symbol, per `day` and across `all` days."""
    daily_sketches = publish(
        sketches.build_daily_id_sketches(raw_trades(spark, archive)),
        allocate_scratch_folder(spark, "sketches"),
    )
    daily_counts = sketches.estimate_distinct_per_day(daily_sketches).select(
        lit("day").alias("scope"), "*"
    )
    overall_counts = sketches.estimate_distinct_over_days(daily_sketches).withColumn(
        "scope", lit("all")
    )
    return daily_counts.unionByName(overall_counts, allowMissingColumns=True)


def approx_frequent_trade_sizes(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the five most frequent quantities per symbol, to identify round lots and automated orders."""
    return sketches.estimate_frequent_sizes(stored_trades(spark, archive))


def stratified_trade_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Return a deterministic, weighted sample of 100 trades per symbol."""
    return sketches.stratified_sample(stored_trades(spark, archive))
