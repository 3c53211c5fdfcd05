"""Tests for compacting the batch folders of a streaming table. Failures are simulated."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tapeline.jobs.maintenance import merge_capture
from tapeline.plans import live
from tapeline.schemas import TRADE, TRADE_FIELDS
from tapeline.sources import batch_table
from tapeline.sources.batch_table import BatchTable, read_batches, read_partitions
from tapeline.sources.replay import split_into_ranges
from tapeline.sources.store import read_store
from tapeline.streaming import live_tables
from tapeline.streaming.runner import replay_live
from tests.builders import (
    SMALL_LOG,
    SMALL_LOG_TRADES,
    Trade,
    at,
    create_df,
    read_trades,
)
from tests.comparison import assert_same_rows


def folders(table_path: Path) -> list[str]:
    """Return the batch ID or ID range of each batch folder, without zero padding."""
    batch_ranges = sorted(
        path.name.removeprefix("batch=").split("-")
        for path in table_path.glob("batch=*")
    )
    return [
        "-".join(str(int(batch_id)) for batch_id in batch_range)
        for batch_range in batch_ranges
    ]


def append_batches(spark, table: BatchTable, *batch_ids: int) -> None:
    for batch_id in batch_ids:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)


def ids(spark, table: BatchTable) -> list[int]:
    return sorted(
        row.id for row in read_batches(spark, table.folder, "id long").collect()
    )


def test_append_compacts_in_tiers_and_deletes_replaced_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "MERGED_BATCHES", (2, 4))
    table = BatchTable(str(tmp_path), grace=timedelta(0))
    append_batches(spark, table, *range(8))
    assert folders(tmp_path) == ["0-3", "4-5", "6", "7"]
    append_batches(spark, table, 7, 2)
    assert ids(spark, table) == list(range(8))


def test_compaction_does_not_break_existing_readers(spark, tmp_path):
    table = BatchTable(str(tmp_path))
    append_batches(spark, table, 0, 1, 2)
    pre_compaction_df = read_batches(spark, table.folder, "id long")
    assert table.compact(spark).merged_folders == 2
    assert pre_compaction_df.count() == 3 and ids(spark, table) == [0, 1, 2]


def test_folders_from_another_run_are_compacted_and_reported_but_not_deleted(
    spark, tmp_path
):
    append_batches(spark, BatchTable(str(tmp_path)), 0, 1, 2)
    table = BatchTable(str(tmp_path), grace=timedelta(0))
    first_result = table.compact(spark)
    second_result = table.compact(spark)
    assert (first_result.merged_folders, second_result.merged_folders) == (2, 0)
    assert second_result.replaced_folders == [
        "batch=000000000000",
        "batch=000000000001",
    ]
    assert folders(tmp_path) == ["0", "0-1", "1", "2"] and ids(spark, table) == [
        0,
        1,
        2,
    ]


def test_compaction_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(str(tmp_path), grace=timedelta(0))
    append_batches(spark, table, 0, 1, 2)

    def fail_rename(*_):
        assert ids(spark, table) == [0, 1, 2]
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(batch_table, "rename", fail_rename)
        table.compact(spark)
    table.compact(spark)
    assert folders(tmp_path) == ["0-1", "2"] and ids(spark, table) == [0, 1, 2]


def test_partition_pruning_works_after_compaction(spark, tmp_path):
    table = BatchTable(str(tmp_path), within="hour")
    for batch_id in range(3):
        table.append(
            spark.range(1, numPartitions=1).withColumn("hour", lit(batch_id)), batch_id
        )
    BatchTable(table.folder).compact(spark)
    (input_file,) = read_partitions(
        spark, table.folder, "id long", {"hour=1", "hour=9"}
    ).inputFiles()
    assert "/batch=000000000000-000000000001/hour=1/" in input_file


def test_batch_writes_only_its_own_rows_regardless_of_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "MERGED_BATCHES", (4,))
    trades = [Trade("A", n, timestamp=at(n), collected_at=at(n)) for n in range(6)]
    folder = tmp_path / "balance"
    job = partial(live_tables.sliding_balance, folder=str(folder))
    assert list(
        replay_live(create_df(spark, trades), "collected_at", job, parts=6)
    ) == [1, 2, 3, 4, 5, 6]
    assert folders(folder) == ["0", "0-3", "1", "2", "3", "4", "5"]
    assert spark.read.parquet(str(folder)).count() == len(folders(folder))
    balances_df = live_tables.read_sliding_balance(spark, str(folder))
    assert len(balances_df.inputFiles()) == 3
    assert_same_rows(
        balances_df,
        [("A", at(-60 * minutes_ago), 6, 0, 6, 0, 1) for minutes_ago in range(5)],
    )


def test_capture_can_be_merged_into_streaming_store(spark, tmp_path):
    table = BatchTable(str(tmp_path))
    for batch_id, trade in enumerate(SMALL_LOG_TRADES[:3]):
        table.append(create_df(spark, [trade]), batch_id)
    assert merge_capture(create_df(spark, SMALL_LOG), table.folder).inserted == 4
    table.compact(spark)
    assert_same_rows(read_store(spark, table.folder), SMALL_LOG_TRADES)


@pytest.mark.parametrize(
    ("seconds", "sizes"),
    [([], [0]), ([5, 5], [2]), ([1] * 50 + [2, 3, 10**6], [51, 1, 1])],
)
def test_replay_ranges_are_non_empty_unless_input_is_empty(spark, seconds, sizes):
    trades_df = create_df(
        spark, [Trade("A", 1, collected_at=at(second)) for second in seconds], TRADE
    )
    assert [
        range_df.count() for range_df in split_into_ranges(trades_df, "collected_at")
    ] == sizes


def test_compaction_during_streaming_keeps_each_trade_exactly_once(spark, archive):
    df = live.compact_batch_folders(spark, archive)
    assert_same_rows(df.select(*TRADE_FIELDS), read_trades(archive))
    time_bounds_df = (
        df.groupBy("compacted")
        .agg(F.min("collected_at"), F.max("collected_at"))
        .orderBy("compacted")
    )
    (_, earliest_uncompacted, _), (_, _, latest_compacted) = time_bounds_df.collect()
    assert latest_compacted < earliest_uncompacted
