"""Exact quantiles for groups of any size. Spark's built-in `percentile` holds a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tapeline.functions.columns import alias_columns
from tapeline.operators.ordered import SLICE, make_balanced_slicer
from tapeline.scratch import materialize


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    **extra_aggs: Column
) -> DataFrame:
    """Return one row per group with `value_count` and a column for each entry of `percentiles`, ignoring nulls.

    A quantile is the smallest value with at least that percentage of the group at or below it, so 0 and 100
    give the min and max. `extra_aggs` run over one row per distinct value, with its count in `occurrences`.
    """
    counts = materialize(
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("occurrences"))
    )
    return (
        _with_ranks(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("value_count"),
            *[
                F.min(
                    when(
                        col("_rank") * 100 >= col("_total") * percentile, col(value_col)
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            ],
            *alias_columns(extra_aggs),
        )
    )


def _with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the group's `_total` and the `_rank` of each value's last occurrence, sorting one slice at a time."""
    counts = counts.transform(make_balanced_slicer(counts, [value_col]))
    group_window = Window.partitionBy(*keys)
    slice_offsets = (
        counts.groupBy(*keys, SLICE)
        .agg(F.sum("occurrences").alias("_size"))
        .select(
            *keys,
            SLICE,
            (F.sum("_size").over(group_window.orderBy(SLICE)) - col("_size")).alias(
                "occurrences"
            ),
            F.sum("_size").over(group_window).alias("_total"),
        )
    )
    # An offset row has a null value, so it sorts first in its slice and adds the count of all preceding slices.
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        counts.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "_rank": F.sum("occurrences").over(running_window),
                "_total": F.max("_total").over(running_window),
            }
        )
        .filter(isnotnull(value_col))
    )
