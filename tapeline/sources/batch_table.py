"""Parquet tables to which a stream appends one folder per micro-batch, with periodic compaction.

A folder is named after the batches it contains: `batch=000000000016`, or `batch=000000000000-000000000015` after
compaction. It is committed atomically by a rename. Readers skip any folder superseded by a wider batch range, so
they see each row exactly once before, during and after compaction, and a retried batch never creates duplicates.
"""

import re
import time
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tapeline.session import configure
from tapeline.sources.filesystem import (
    OwnedFolder,
    TemporaryFolder,
    join_path,
    list_entry_names,
    exists,
    make_folder,
    rename,
    require_input,
)

BATCH = "batch"

# Tiered compaction: every 16 batches, then every 16 of those, and so on. A row is rewritten at most three times.
MERGED_BATCHES = (16, 256, 4096)
# How long a superseded folder is retained for readers that have already listed it.
READER_GRACE = timedelta(minutes=10)

_FOLDER_NAME = re.compile(rf"{BATCH}=(\d+)(?:-(\d+))?")


@dataclass(frozen=True)
class CompactionResult:
    """The number of folders compacted, and the remaining superseded folders, which are safe to delete."""

    merged_folders: int
    replaced_folders: list[str]


def format_batch_label(batch_id: int) -> str:
    """Zero-pad a batch id so that folder names sort in batch order."""
    return f"{batch_id:012d}"


def create_batch_writer(labeled_df: DataFrame, *within: str) -> DataFrameWriter:
    """Create a writer for rows with a `BATCH` label. Retries overwrite their batch; an empty batch writes no files."""
    return (
        labeled_df.write.partitionBy(BATCH, *within)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def is_batch_table(spark: SparkSession, folder: str) -> bool:
    """Return whether the table in `folder` has any batch partitions."""
    return exists(spark, join_path(folder, f"{BATCH}=*"))


def is_compacted() -> Column:
    """Return a predicate for rows in compacted folders. Apply it directly to a batch table scan."""
    return col("_metadata.file_path").rlike(rf"/{BATCH}=\d+-\d+/")


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all rows of a batch table."""
    return _read_parquet(
        spark,
        schema,
        [
            join_path(folder, name)
            for name in _list_active_and_superseded_folders(spark, folder)[0]
        ],
    )


def read_partitions(
    spark: SparkSession, folder: str, schema: StructType | str, names: Collection[str]
) -> DataFrame:
    """Read the partitions with the given folder `names`, without listing the files of other partitions."""
    batch_paths = [
        join_path(folder, name)
        for name in _list_active_and_superseded_folders(spark, folder)[0]
    ]
    paths = [
        join_path(path, name)
        for path in batch_paths
        for name in list_entry_names(spark, path)
        if name in names
    ]
    return _read_parquet(spark, schema, paths)


class BatchTable:
    """Writer for a batch table, optionally subpartitioned by the column `within`.

    `reduce` can combine rows from several batches, such as partial sums, during compaction. Superseded folders
    are deleted only if this instance wrote them; those from earlier runs are retained and reported by `compact`.
    """

    def __init__(
        self,
        folder: str,
        within: str | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        grace: timedelta = READER_GRACE,
    ):
        self.folder = folder
        self._within = [within] if within else []
        self._reduce = reduce
        self._grace = grace
        self._written: dict[str, OwnedFolder] = {}
        self._replaced_since: dict[str, float] = {}

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, and compact the preceding ones if `batch_id` is a multiple of a `MERGED_BATCHES` tier."""
        spark = rows.sparkSession
        label = format_batch_label(batch_id)
        make_folder(spark, self.folder)
        with self._writing(spark, f"{BATCH}={label}"):
            create_batch_writer(
                rows.withColumn(BATCH, lit(label)), *self._within
            ).parquet(self.folder)
        if tier_sizes := [
            size for size in MERGED_BATCHES if batch_id and batch_id % size == 0
        ]:
            self._merge(spark, range(batch_id - max(tier_sizes), batch_id))

    def compact(self, spark: SparkSession) -> CompactionResult:
        """Compact all batches except the latest, which may be incomplete. Safe while the stream is running."""
        active, _ = _list_active_and_superseded_folders(spark, self.folder)
        return self._merge(
            spark,
            range(max((_parse_batch_range(name).start for name in active), default=0)),
        )

    @contextmanager
    def _writing(self, spark: SparkSession, name: str) -> Iterator[None]:
        """Track a folder as owned by this instance if it is created inside the `with` block."""
        path = join_path(self.folder, name)
        new_folder = None if exists(spark, path) else OwnedFolder(spark, path)
        yield
        if new_folder and exists(spark, path):
            self._written[name] = new_folder

    def _merge(self, spark: SparkSession, finished: range) -> CompactionResult:
        active, _ = _list_active_and_superseded_folders(spark, self.folder)
        names = [
            name
            for name in active
            if (ids := _parse_batch_range(name))
            and ids[0] in finished
            and ids[-1] in finished
        ]
        if len(names) < 2:
            return CompactionResult(0, self._release_replaced(spark))

        paths = [join_path(self.folder, name) for name in names]
        partition_cols = {
            name.partition("=")[0]
            for name in list_entry_names(spark, paths[0])
            if "=" in name
        }
        df = (
            configure(spark)
            .read.option("basePath", self.folder)
            .parquet(*paths)
            .drop(BATCH)
        )
        df = self._reduce(df).select(*df.columns) if self._reduce else df
        compacted_name = f"{BATCH}={format_batch_label(_parse_batch_range(names[0])[0])}-{format_batch_label(_parse_batch_range(names[-1])[-1])}"
        staging = TemporaryFolder(spark, join_path(self.folder, "_merging"))
        staged_path = join_path(staging.path, "_rows")
        try:
            df.hint("rebalance", *partition_cols).write.parquet(
                staged_path, partitionBy=list(partition_cols)
            )
            # Another process may have compacted some of these folders concurrently.
            if set(names) <= set(
                _list_active_and_superseded_folders(spark, self.folder)[0]
            ):
                with self._writing(spark, compacted_name):
                    rename(spark, staged_path, join_path(self.folder, compacted_name))
        finally:
            staging.discard()
        return CompactionResult(len(names), self._release_replaced(spark))

    def _release_replaced(self, spark: SparkSession) -> list[str]:
        now, remaining = time.monotonic(), []
        for name in _list_active_and_superseded_folders(spark, self.folder)[1]:
            elapsed = timedelta(
                seconds=now - self._replaced_since.setdefault(name, now)
            )
            if name in self._written and elapsed >= self._grace:
                self._written.pop(name).discard()
                del self._replaced_since[name]
            else:
                remaining.append(name)
        return remaining


def _parse_batch_range(name: str) -> range:
    """Parse the batch id range from a folder name. The range is empty if the stream did not write the folder."""
    match = _FOLDER_NAME.fullmatch(name)
    return range(int(match[1]), int(match[2] or match[1]) + 1) if match else range(0)


def _list_active_and_superseded_folders(
    spark: SparkSession, folder: str
) -> tuple[list[str], list[str]]:
    require_input(spark, folder, "table")
    batch_ranges = {
        name: _parse_batch_range(name)
        for name in list_entry_names(spark, folder)
        if name.startswith(f"{BATCH}=")
    }
    active, superseded, covered_end = [], [], 0
    for name in sorted(
        batch_ranges,
        key=lambda name: (batch_ranges[name].start, -batch_ranges[name].stop),
    ):
        if batch_ranges[name] and batch_ranges[name].start < covered_end:
            superseded.append(name)
        else:
            active.append(name)
            covered_end = max(covered_end, batch_ranges[name].stop)
    return active, superseded


def _read_parquet(
    spark: SparkSession, schema: StructType | str, paths: list[str]
) -> DataFrame:
    return (
        configure(spark).read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    )
