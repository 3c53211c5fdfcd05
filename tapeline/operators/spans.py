"""Time-based trailing windows and lags for series with a bounded number of rows per interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    when,
)

from tapeline.functions.times import bucket_number, shift_time

STEPS_PER_BLOCK = 1440


def aggregate_trailing_window(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    sums: Sequence[str] = (),
    lows: Sequence[str] = (),
    highs: Sequence[str] = (),
) -> DataFrame:
    """Replace the named columns with their sum, minimum or maximum over the window `(time_col - width, time_col]`.

    Spark recomputes a sliding frame for every row. Instead, this partitions time into blocks of one `width`, so
    each window is the suffix of one block plus the prefix of the next. Both are running aggregates, so the cost
    is linear in the row count, and a task processes two blocks of one key at a time.
    """
    duplicated = series.withColumn(
        "_carried", explode(array(lit(False), lit(True)))
    ).withColumn(
        "_at",
        when(col("_carried"), shift_time(time_col, width)).otherwise(col(time_col)),
    )
    block_window = Window.partitionBy("_block", *keys)
    prefix_window = block_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("_at"), "_carried").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_partials(agg_func, name: str) -> tuple[Column, Column]:
        return (
            agg_func(when(~col("_carried"), col(name))).over(prefix_window),
            agg_func(when(col("_carried"), col(name))).over(suffix_window),
        )

    def sum_partials(prefix_sum: Column, suffix_sum: Column) -> Column:
        return coalesce(prefix_sum, lit(0)) + coalesce(suffix_sum, lit(0))

    aggregates = (
        {name: sum_partials(*compute_partials(F.sum, name)) for name in sums}
        | {name: least(*compute_partials(F.min, name)) for name in lows}
        | {name: greatest(*compute_partials(F.max, name)) for name in highs}
    )
    return (
        duplicated.withColumn("_block", bucket_number("_at", width))
        .withColumns(aggregates)
        .filter(~col("_carried"))
        .drop("_carried", "_at", "_block")
    )


def add_lagged_values(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: timedelta,
    **columns: str
) -> DataFrame:
    """Add each column's value from exactly one `step` earlier, or null if there is no row at that time.

    The series must have at most one row per key and step. It is partitioned into blocks, and each block's last
    step is copied into the next so that lags work across block boundaries.
    """
    block_width = STEPS_PER_BLOCK * step
    block_id = bucket_number(time_col, block_width)
    target_blocks = array_distinct(
        array(block_id, bucket_number(shift_time(time_col, step), block_width))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    is_adjacent = lag(time_col).over(block_window) == shift_time(time_col, -step)
    return (
        series.withColumn("_block", explode(target_blocks))
        .withColumns(
            {
                name: when(is_adjacent, lag(source).over(block_window))
                for name, source in columns.items()
            }
        )
        .filter(col("_block") == block_id)
        .drop("_block")
    )
