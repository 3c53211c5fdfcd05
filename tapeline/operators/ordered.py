"""Running values over sequences too long for one task.

A window partitioned by symbol sends the busiest symbol's whole history through a single task. Here a sequence
is cut into *slices* that follow its order. Each slice is summed up, the summaries give every slice the value
it starts from, and then all slices run their windows side by side. The rows are shuffled once.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, TimestampType

from tapeline.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    integer_divide,
)
from tapeline.functions.times import utc_date
from tapeline.scratch import materialize_and_broadcast_if_small
from tapeline.session import get_shuffle_partitions

ROWS_PER_SLICE = 1_000_000
MIN_ROWS_PER_SLICE = 20_000
SLICES_PER_PARTITION = 8
MIN_SLICES = 2**6
SAMPLES_PER_SLICE = 16
HALVINGS_PER_LEVEL = 12
NUMBER_SLICE_BITS = 18

SLICE = "_slice"

# Adds the column `SLICE`, which never falls along the order of the sequence and whose groups fit a task.
# It is for grouping and partitioning. A filter on it would have the whole search for the slice copied into it.
Slicer = Callable[[DataFrame], DataFrame]


def make_daily_slicer(time: str) -> Slicer:
    """Slices of one day, for series that have at most one row per key and minute."""
    return lambda rows: rows.withColumn(SLICE, utc_date(time))


def make_sequence_slicer(number: str) -> Slicer:
    """Slices of consecutive values of a `number` that no two rows share. They need no look at the rows."""
    return lambda rows: rows.withColumn(SLICE, shiftright(number, NUMBER_SLICE_BITS))


def make_balanced_slicer(
    rows: DataFrame, order: Sequence[str], rows_per_slice: float = ROWS_PER_SLICE
) -> Slicer:
    """Slices of at most about `rows_per_slice` along `order`, however many rows there are and however they crowd.

    A row finds its slice by a binary search among borders that come from samples. They only balance the load: no
    result depends on them. Those of the first `HALVINGS_PER_LEVEL` steps are literals; those of each further
    level are a table that is joined. Either way they are fixed, so a retried task slices as before. Counting and
    sampling scan the `order` columns right away, so `rows` should be cheap to read.
    """
    key = [
        (
            unix_micros(name)
            if rows.schema[name].dataType == TimestampType()
            else col(name)
        ).alias(name)
        for name in order
    ]
    row_count = rows.count()
    to_keep_busy = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        row_count / MIN_ROWS_PER_SLICE,
    )
    depth = math.ceil(
        math.log2(max(MIN_SLICES, to_keep_busy, row_count / rows_per_slice))
    )

    def sample_for(halvings: int) -> DataFrame:
        fraction = min(1.0, 2**halvings * SAMPLES_PER_SLICE / max(row_count, 1))
        return rows.select(*order).sample(fraction, seed=halvings)

    first_halvings = min(depth, HALVINGS_PER_LEVEL)
    slicer = _make_root_slicer(sample_for(first_halvings), key, first_halvings)
    for done in range(first_halvings, depth, HALVINGS_PER_LEVEL):
        halvings = min(depth - done, HALVINGS_PER_LEVEL)
        slicer = _refine_slicer(slicer, sample_for(done + halvings), key, halvings)
    return slicer


def _make_root_slicer(sample: DataFrame, key: list[Column], halvings: int) -> Slicer:
    keys = sample.select(key)
    points = sorted(
        keys.collect(), key=lambda row: [(value is not None, value) for value in row]
    )

    def middles(slices: int) -> Column:
        chosen = [
            points[(2 * number + 1) * len(points) // (2 * slices)].asDict()
            for number in range(slices)
        ]
        return from_json(lit(json.dumps(chosen)), ArrayType(keys.schema))

    steps = [middles(2**step) for step in range(halvings)] if points else []
    return lambda rows: _binary_search_slices(
        rows.withColumn(SLICE, lit(0)), key, steps
    )


def _refine_slicer(
    coarse: Slicer, sample: DataFrame, key: list[Column], halvings: int
) -> Slicer:
    def middles(slices: int) -> Column:
        odd_numbers = sequence(lit(1).cast("long"), lit(2 * slices), lit(2))
        return transform(
            odd_numbers,
            lambda odd: get(
                "points", integer_divide(odd * size("points"), 2 * slices).cast("int")
            ),
        )

    steps = {f"_borders_{step}": middles(2**step) for step in range(halvings)}
    points = (
        coarse(sample)
        .groupBy(SLICE)
        .agg(sort_array(collect_list(struct(key))).alias("points"))
    )
    borders = materialize_and_broadcast_if_small(
        points.select(SLICE, *alias_columns(steps))
    )
    return lambda rows: _binary_search_slices(
        coarse(rows).join(borders, SLICE, "left"), key, list(map(col, steps))
    ).drop(*steps)


def _binary_search_slices(
    rows: DataFrame, key: list[Column], steps: list[Column]
) -> DataFrame:
    """Halve each slice once per step, with one projection each, which keeps the search inside generated code."""
    number = col(SLICE)
    rows = rows.withColumn("_key", struct(key))
    for step, borders in enumerate(steps):
        is_in_upper_half = col("_key") >= get(borders, number.bitwiseAND(2**step - 1))
        rows = rows.withColumn(
            SLICE, 2 * number + when(is_in_upper_half, 1).otherwise(0)
        )
    return rows.drop("_key")


@dataclass(frozen=True, eq=False)
class Running:
    """The sum, the maximum or the last non-null `value` from the start of a sequence through each row."""

    kind: Literal["sum", "max", "last"]
    value: ColumnOrName
    includes_row: bool = True

    def before(self) -> "Running":
        """The same over the earlier rows only. It is null where there are none."""
        return replace(self, includes_row=False)

    def in_order(self, column: str) -> Column:
        """The aggregate for a window, whose rows come sorted."""
        if self.kind == "last":
            return last(column, ignorenulls=True)
        return F.sum(column) if self.kind == "sum" else F.max(column)

    def unordered(self, column: str, position: Column) -> Column:
        """The aggregate for a group, whose rows come in any order."""
        if self.kind == "last":
            return max_by(column, when(isnotnull(column), position))
        return self.in_order(column)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Slicer,
    **values: Running,
) -> DataFrame:
    """Add running `values` along `order`, separately for each combination of `keys`.

    Use `even_slices` for trades and `daily_slices` for candles. `order` must not tie where a tie would matter.
    """
    position = struct(*order) if len(order) > 1 else col(order[0])
    inputs = slices(rows).withColumns(
        {name: as_column(running.value) for name, running in values.items()}
    )

    earlier_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        inputs.groupBy(*keys, SLICE)
        .agg(
            *alias_columns(
                {
                    name: running.unordered(name, position)
                    for name, running in values.items()
                }
            )
        )
        .withColumns(
            {
                name: running.in_order(name).over(earlier_slices)
                for name, running in values.items()
            }
        )
    )

    # Each seed sorts in front of its slice and stands for everything before it.
    in_slice = Window.partitionBy(*keys, SLICE).orderBy(
        asc_nulls_first("_is_row"), *order
    )
    results = {
        name: running.in_order(name).over(
            in_slice.rowsBetween(
                Window.unboundedPreceding, 0 if running.includes_row else -1
            )
        )
        for name, running in values.items()
    }
    return (
        inputs.withColumn("_is_row", lit(True))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(results)
        .filter("_is_row")
        .drop(SLICE, "_is_row")
    )
