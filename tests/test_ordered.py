"""Tests for the operators that partition long ordered sequences, checked against plain Python implementations."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from tapeline.operators import ordered
from tapeline.operators.joins import join_lookup
from tapeline.operators.ordered import (
    SLICE,
    Running,
    make_balanced_slicer,
    add_running_aggregates,
)
from tapeline.operators.quantiles import compute_exact_quantiles
from tapeline.operators.spans import aggregate_trailing_window, add_lagged_values
from tapeline.schemas import TRADE_ORDER
from tests.builders import at, make_edge_case_trades, create_df, group_by
from tests.comparison import assert_same_rows
from tests.plans import get_physical_plan


@pytest.mark.parametrize("halvings_per_level", [12, 2])
def test_slicer_preserves_order_and_splits_skewed_timestamps(
    spark, monkeypatch, halvings_per_level
):
    monkeypatch.setattr(ordered, "HALVINGS_PER_LEVEL", halvings_per_level)
    trades_df = create_df(spark, make_edge_case_trades())
    slice_ids = (
        trades_df.transform(make_balanced_slicer(trades_df, TRADE_ORDER))
        .orderBy(*TRADE_ORDER)
        .toArrow()[SLICE]
        .to_pylist()
    )
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(slice_ids) / 20


def test_slicer_splits_rows_with_null_leading_key(spark):
    df = create_df(
        spark, [(None if n % 2 else n, n) for n in range(4000)], "key long, place long"
    )
    slice_ids = (
        df.transform(make_balanced_slicer(df, df.columns))
        .orderBy(*df.columns)
        .toArrow()[SLICE]
        .to_pylist()
    )
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(slice_ids) / 20


@pytest.mark.parametrize("rows_per_slice", [1000, 0.01])
def test_running_aggregates_are_independent_of_slice_size(spark, rows_per_slice):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "rare", None]),
            n,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for n in range(600)
    ]
    expected = []
    for group_rows in group_by(rows, lambda row: row[0]).values():
        values = []
        for row in group_rows:
            previous_values = list(values)
            values += [row[2]] if row[2] is not None else []
            expected.append(
                (
                    *row,
                    sum(values) if values else None,
                    max(values, default=None),
                    (previous_values or [None])[-1],
                )
            )

    df = create_df(
        spark, rng.sample(rows, len(rows)), "key string, place long, value long"
    )
    actual_df = add_running_aggregates(
        df,
        ["key"],
        ["place"],
        make_balanced_slicer(df, ["place"], rows_per_slice),
        total=Running("sum", "value"),
        peak=Running("max", "value"),
        previous=Running("last", "value").before(),
    )
    assert_same_rows(actual_df, expected)


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(0)
    rows = [
        (size, float(rng.randint(-size, size) // 3))
        for size in (1, 2, 3, 20, 100, 3000)
        for _ in range(size)
    ]
    percentiles = {f"p{percentile}": percentile for percentile in (0, 7, 50, 95, 100)}
    expected = []
    for key, group_rows in group_by(rows, lambda row: row[0]).items():
        values = sorted(value for _, value in group_rows)
        ranks = [
            max(1, math.ceil(percentile * len(values) / 100))
            for percentile in percentiles.values()
        ]
        expected.append((key, len(values), *[values[rank - 1] for rank in ranks]))
    df = create_df(spark, [*rows, (1, None), (0, None)], "key long, value double")
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", percentiles), expected
    )


def test_trailing_window_excludes_start_and_includes_end(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("ab"), at(rng.randint(-40, 40)), *[rng.randint(0, 99)] * 3)
        for _ in range(150)
    ]
    window_duration = timedelta(seconds=7)
    expected = []
    for key, time, *_ in rows:
        values = [
            row[2]
            for row in rows
            if row[0] == key and time - window_duration < row[1] <= time
        ]
        expected.append((key, time, sum(values), min(values), max(values)))
    df = create_df(
        spark, rows, "key string, time timestamp, total long, low long, high long"
    )
    assert_same_rows(
        aggregate_trailing_window(
            df, ["key"], "time", window_duration, ["total"], ["low"], ["high"]
        ),
        expected,
    )


def test_lagged_values_cross_midnight_but_not_gaps(spark):
    df = create_df(
        spark,
        [(at(60 * minute), minute) for minute in (-2, -1, 0, 2)],
        "time timestamp, value long",
    )
    lagged_df = add_lagged_values(df, [], "time", timedelta(minutes=1), before="value")
    assert_same_rows(lagged_df.drop("time"), [(-2, None), (-1, -2), (0, -1), (2, None)])


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, strategy):
    df = create_df(spark, [(1,), (1,), (2,)], "key long")
    lookup_df = create_df(spark, [(1, "x" * 1000)], "key long, text string")
    joined_df = join_lookup(df, lookup_df, ["key"], "left", max_broadcast_bytes=limit)
    assert strategy in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(1, "x" * 1000), (1, "x" * 1000), (2, None)])
