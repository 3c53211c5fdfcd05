"""Physical plan checks for scalability problems that would not show up on small datasets."""

import re
from unittest.mock import Mock

import pytest

from tapeline.errors import UnsafeSetupError
from tapeline.plans import catalog
from tapeline.scratch import (
    materialize,
    allocate_scratch_folder,
    scratch_scope,
    short_lived_folder,
)
from tapeline.session import configure
from tapeline.sources.filesystem import exists
from tests.plans import get_physical_plan


@pytest.fixture
def plan_of(spark, archive):
    return lambda name, mode="simple": get_physical_plan(
        catalog()[name](spark, archive), mode
    )


@pytest.mark.parametrize("name", ["symbol_candles_sql", "ohlcv_for_symbol"])
def test_symbol_filter_is_pushed_down_and_columns_are_pruned(plan_of, name):
    plan = plan_of(name, "formatted")
    assert "EqualTo(symbol,BTCUSDT)" in plan
    assert "collected_at" not in plan and "is_buyer_maker" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "minute_candles",
        "ohlcv_for_symbol",
        "symbol_candles_sql",
        "symbol_turnover",
        "chart_line_downsample",
    ],
)
def test_reports_use_hash_aggregation_without_sorting_trades(plan_of, name):
    scan_stage = plan_of(name).rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_messages_are_parsed_once_and_never_shuffled(plan_of):
    plan = plan_of("normalize_trades")
    assert (
        plan.count("regexp_replace"),
        plan.count("parseJson"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_cleaning_shuffles_once_after_map_side_deduplication(plan_of):
    _, map_stage = plan_of("clean_trades").split("Exchange")
    assert "partial_min_by" in map_stage


@pytest.mark.parametrize("name", ["largest_trades", "stratified_trade_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "time_ordered_tape",
        "running_daily_vwap",
        "turnover_bars",
        "trade_id_gaps",
        "trade_markouts",
        "asof_cross_price",
    ],
)
def test_ordered_queries_partition_by_slice_without_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    trades_exchange = plan.partition("Union")[0].rpartition("Exchange")[2]
    assert "_slice" in trades_exchange.splitlines()[0]
    assert "Join" not in plan and "Python" not in plan


def test_markouts_scan_trades_once_for_rows_and_once_for_initial_state(plan_of):
    assert plan_of("trade_markouts").count("FileScan") == 2


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
        assert exists(spark, scoped_files[0])
    assert not exists(spark, scoped_files[0])
    assert outer_df.count() == 3


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_folder_cleanup_preserves_other_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_folder(spark, "rows") as folder:
        outer_df.write.parquet(folder)
        assert exists(spark, folder)
    assert not exists(spark, folder)
    assert outer_df.count() == 3


def test_cluster_does_not_fall_back_to_local_scratch_folder():
    cluster_session = Mock(
        conf={"spark.master": "yarn"},
        **{"sparkContext.getCheckpointDir.return_value": None}
    )
    with pytest.raises(UnsafeSetupError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(cluster_session, "table")


def test_configure_enforces_utc_and_preserves_tuning_settings(spark, settings):
    settings("spark.sql.session.timeZone", "Asia/Kathmandu")
    settings("spark.sql.files.openCostInBytes", "8m")
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "8m"
