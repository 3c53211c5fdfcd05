"""Tests for sketches and sampling, checked against exact results from pandas."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit

from tapeline.functions.parsing import MAX_EPOCH_MILLIS
from tapeline.operators import sketches
from tapeline.plans import estimates
from tapeline.sources.archive import stored_trades, get_table_path
from tests.builders import MIDNIGHT_MILLIS, Trade, create_df
from tests.comparison import assert_same_rows, assert_same_table


@pytest.fixture(scope="module")
def large_archive(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def by_symbol(large_archive) -> dict[str, pd.DataFrame]:
    trades_pdf = pd.read_parquet(get_table_path(large_archive, "stored_trades"))
    return dict(
        list(
            trades_pdf.assign(notional=trades_pdf.price * trades_pdf.quantity).groupby(
                "symbol"
            )
        )
    )


def test_quantiles_are_within_rank_error_bound(spark, large_archive, by_symbol):
    rows = estimates.approx_trade_quantiles(spark, large_archive).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 15 * len(by_symbol)
    for row in rows:
        values = by_symbol[row.symbol][row.measure].to_numpy()
        assert row.trades == len(values)
        assert (
            (values < row.estimate).mean() - 0.002
            <= row.percentile / 100
            <= (values <= row.estimate).mean() + 0.002
        )


def test_distinct_counts_are_within_three_percent(spark, large_archive):
    raw_pdf = pd.read_parquet(get_table_path(large_archive, "raw_trades")).dropna(
        subset=["symbol", "trade_id"]
    )
    raw_pdf = raw_pdf[raw_pdf.timestamp.between(0, MAX_EPOCH_MILLIS)]
    raw_pdf = raw_pdf.assign(day=pd.to_datetime(raw_pdf.timestamp, unit="ms").dt.date)
    ids_by_group = {
        ("day", *key): ids for key, ids in raw_pdf.groupby(["symbol", "day"]).trade_id
    }
    ids_by_group |= {
        ("all", symbol, None): ids for symbol, ids in raw_pdf.groupby("symbol").trade_id
    }
    rows = estimates.approx_distinct_trades(spark, large_archive).collect()
    assert len(rows) == len(ids_by_group)
    for row in rows:
        assert row.row_count == len(ids_by_group[row[:3]])
        assert row.distinct_trades == pytest.approx(
            ids_by_group[row[:3]].nunique(), rel=0.03, abs=1
        )


def test_date_range_distinct_counts_use_only_daily_sketches(spark):
    # Three days of 100 IDs each, with a 50% overlap between consecutive days.
    day = floor(col("id") / 100)
    raw_df = spark.range(300).select(
        lit("A").alias("symbol"),
        (col("id") - 50 * day).alias("trade_id"),
        (MIDNIGHT_MILLIS + 86_400_000 * day).alias("timestamp"),
    )
    sketches_df = sketches.build_daily_id_sketches(raw_df)
    assert_same_rows(
        sketches.estimate_distinct_over_days(sketches_df), [("A", 300, 200)]
    )
    assert_same_rows(
        sketches.estimate_distinct_over_days(
            sketches_df, date(2026, 5, 31), date(2026, 6, 1)
        ),
        [("A", 200, 150)],
    )


def test_frequent_sizes_match_exact_top_k_within_error_bound(
    spark, large_archive, by_symbol
):
    actual_pdf = estimates.approx_frequent_trade_sizes(spark, large_archive).toPandas()
    assert set(actual_pdf.symbol) == set(by_symbol)
    for symbol, top_sizes_pdf in actual_pdf.groupby("symbol"):
        counts = by_symbol[symbol].quantity.value_counts()
        total = len(by_symbol[symbol])
        top_sizes_pdf = top_sizes_pdf.sort_values(
            ["estimated_count", "quantity"], ascending=[False, True]
        )
        assert list(top_sizes_pdf.frequency_rank) == list(
            range(1, min(5, len(counts)) + 1)
        )
        assert set(top_sizes_pdf.symbol_trades) == {total}
        true_counts = counts[top_sizes_pdf.quantity].to_numpy()
        assert (
            np.abs(top_sizes_pdf.estimated_count - true_counts).max() <= 0.002 * total
        )
        assert (
            counts.drop(top_sizes_pdf.quantity) <= true_counts.min() + 0.002 * total
        ).all()


def test_frequent_sizes_returns_full_top_k_when_all_sizes_are_below_sketch_error(spark):
    trades_df = create_df(
        spark, [Trade("A", n, quantity=float(n)) for n in range(1, 5000)]
    ).coalesce(1)
    rows = (
        sketches.estimate_frequent_sizes(trades_df, count=100, tracked=100)
        .orderBy("frequency_rank")
        .collect()
    )
    quantities = [row.quantity for row in rows]
    assert quantities == sorted(set(quantities) & set(range(1, 5000)))
    assert [
        (row.frequency_rank, row.estimated_count, row.symbol_trades) for row in rows
    ] == [(rank, 1, 4999) for rank in range(1, 101)]


def test_sample_is_weighted_representative_and_independent_of_partitioning(
    spark, large_archive, by_symbol
):
    sample = estimates.stratified_trade_sample(spark, large_archive).toArrow()
    assert_same_table(
        sketches.stratified_sample(stored_trades(spark, large_archive).repartition(5)),
        sample,
    )
    assert set(sample["symbol"].to_pylist()) == set(by_symbol)
    for symbol, sample_pdf in sample.to_pandas().groupby("symbol"):
        trades_pdf = by_symbol[symbol]
        assert list(
            sample_pdf.sort_values(["timestamp", "trade_id"]).sample_no
        ) == list(range(1, min(100, len(trades_pdf)) + 1))
        assert (
            len(sample_pdf.merge(trades_pdf))
            == sample_pdf.trade_id.nunique()
            == len(sample_pdf)
        )
        assert sample_pdf.weight.sum() == pytest.approx(len(trades_pdf))
        for column in ("timestamp", "price", "quantity"):
            population, sampled = np.sort(trades_pdf[column].values), np.sort(
                sample_pdf[column].values
            )
            ecdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (population, sampled)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.25
