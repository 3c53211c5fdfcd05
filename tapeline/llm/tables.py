"""Read the tables of a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.session import configure
from tapeline.sources.archive import get_table_path
from tapeline.sources.filesystem import require_input


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages`, `url_labels` or `conversations` without enforcing a schema."""
    path = get_table_path(corpus_dir, name)
    require_input(spark, path, f"table {name}")
    return configure(spark).read.parquet(path)
