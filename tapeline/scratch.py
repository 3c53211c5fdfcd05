"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tapeline.errors import UnsafeSetupError
from tapeline.session import is_local
from tapeline.sources.filesystem import TemporaryFolder, join_path

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16
_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise UnsafeSetupError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a folder under `spark.checkpoint.dir` that does not exist yet.

    It goes away at the end of the enclosing `scratch_scope`, or else with the application.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    _SCOPE.get([]).append(folder)
    return join_path(folder.path, purpose)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch tables this thread creates inside the `with` block and delete them on exit.

    Long-running applications should run each job in its own scope and write or collect results before it exits.
    """
    folders: list[TemporaryFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path like `allocate_scratch_folder`, but delete the folder when the `with` block exits."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    try:
        yield join_path(folder.path, purpose)
    finally:
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to a scratch table, and return that table.

    This truncates the lineage, survives executor loss, and allows column pruning in downstream reads.
    """
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_broadcast_if_small(
    rows: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a join input and hint a broadcast join if its estimated size fits the limit, else sort-merge."""
    materialized_df = materialize(rows)
    estimated_bytes = (
        materialized_df.agg(F.sum(_bytes(struct("*"), materialized_df.schema))).first()[
            0
        ]
        or 0
    )
    return materialized_df.hint(
        "broadcast" if estimated_bytes <= max_broadcast_bytes else "merge"
    )


def _bytes(column: Column, data_type: DataType) -> Column:
    base_size = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return base_size + zeroifnull(octet_length(column))
    if isinstance(data_type, StructType):
        return sum(_bytes(column[field.name], field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        array_size = aggregate(
            column, base_size, lambda acc, x: acc + _bytes(x, data_type.elementType)
        )
        return coalesce(array_size, base_size)
    return base_size


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed from the lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
