"""A plain partitioned Parquet table with crash-safe partition rewrites for a single writer."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.session import configure
from tapeline.sources.filesystem import (
    join_path,
    read_marker,
    require_input,
    write_marker,
)


@dataclass(frozen=True)
class RevisableTable:
    """A Parquet table with the given `schema`, partitioned by a low-cardinality column such as the date.

    Overwriting a partition with data derived from it would lose rows if the job failed midway.
    Each revision is therefore written in full to a staging folder before it is published to the table.
    A run that finds a staged but unpublished revision publishes it first.
    """

    folder: str
    schema: str
    partition: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        require_input(spark, self.folder, "table")
        return configure(spark).read.schema(self.schema).parquet(self.folder)

    def revise(
        self, updates: DataFrame, rewrite: Callable[[DataFrame, list], DataFrame]
    ) -> None:
        """Overwrite the partitions present in `updates` with `rewrite(existing_rows, partition_values)`.

        `rewrite` may insert and update rows, but must not leave a partition empty.
        """
        spark = updates.sparkSession
        staged_marker = self._beside("staged")
        revision_id = uuid.uuid4().hex
        if staged_revision_id := read_marker(spark, staged_marker):
            self._publish(spark, staged_revision_id)
        partition_values = [
            row[0] for row in updates.select(self.partition).distinct().collect()
        ]
        if not partition_values:
            return

        write_marker(spark, staged_marker, "")
        revised = rewrite(
            self.read(spark).filter(col(self.partition).isin(partition_values)),
            partition_values,
        )
        revised.hint("rebalance", self.partition).write.parquet(
            self._beside("rows"), mode="overwrite"
        )
        write_marker(spark, staged_marker, revision_id)
        self._publish(spark, revision_id)

    def _beside(self, name: str) -> str:
        return join_path(self.folder, "_revision", name)

    def _publish(self, spark: SparkSession, revision_id: str) -> None:
        if read_marker(spark, self._beside("published")) == revision_id:
            return
        writer = (
            spark.read.schema(self.schema)
            .parquet(self._beside("rows"))
            .write.partitionBy(self.partition)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )
        write_marker(spark, self._beside("published"), revision_id)
