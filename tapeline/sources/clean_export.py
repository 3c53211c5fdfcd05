"""The clean export: typed trades as JSON lines, with native JSON numbers and UTC timestamp strings."""

from contextlib import AbstractContextManager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.functions.columns import with_expensive_columns
from tapeline.functions.parsing import (
    EXPORT_TIME_FORMAT,
    finite_or_null,
    parse_export_time,
)
from tapeline.operators.json_records import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    JsonField,
    infer_field_types,
    parse_records,
    to_schema_template,
)
from tapeline.schemas import TRADE, TRADE_FIELDS, TRADE_ORDER
from tapeline.scratch import cached
from tapeline.session import configure
from tapeline.sources.filesystem import require_input
from tapeline.sources.outputs import (
    PARTS,
    sort_for_ordered_write,
    create_overwrite_writer,
)

EXPORT_FIELDS = tuple(
    JsonField(name, name, json_type)
    for name, json_type in zip(
        TRADE_FIELDS, (STRING, INTEGER, NUMBER, NUMBER, BOOLEAN, STRING, STRING)
    )
)
_TIMESTAMP_FIELDS = ("timestamp", "collected_at")


def write_export(trades: DataFrame, folder: str, by_time: bool = False) -> None:
    """Overwrite the export in `folder`. With `by_time`, sort trades by time and id across files in path order."""
    df = trades.select(*TRADE_FIELDS)
    partition_cols = []
    if by_time:
        df = sort_for_ordered_write(df.repartitionByRange(*TRADE_ORDER), TRADE_ORDER)
        partition_cols = [PARTS]
    writer = (
        create_overwrite_writer(df, folder)
        .partitionBy(partition_cols)
        .option("timeZone", "UTC")
    )
    writer.json(folder, compression="none", timestampFormat=EXPORT_TIME_FORMAT)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the seven trade fields (null if missing or invalid) and its schema template, `layout`."""
    validated_cols = {name: finite_or_null(name) for name in ("price", "quantity")}
    validated_cols |= {name: parse_export_time(name) for name in _TIMESTAMP_FIELDS}
    layout = to_schema_template(col("line"), EXPORT_FIELDS).alias("layout")
    return with_expensive_columns(
        parse_records(lines, "line", EXPORT_FIELDS).select(*TRADE_FIELDS, layout),
        validated_cols,
    )


def parse_valid_trades(lines: DataFrame) -> DataFrame:
    """Parse each `line`, keeping trades with all seven fields, correct types, finite numbers and valid timestamps."""
    return _parse_lines(lines).select(*TRADE_FIELDS).dropna()


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    require_input(spark, folder, "clean export")
    return (
        configure(spark)
        .read.text(folder, recursiveFileLookup=True)
        .select(col("value").alias("line"))
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid trades of an export, including duplicates. Malformed lines are skipped."""
    return parse_valid_trades(_read_lines(spark, folder))


def infer_export_types(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each JSON key in an export to its inferred type, joining multiple types with "or".

    Falls back to the trade schema if the export has no records.
    """
    spark_types = {"integer": "bigint", "number": "double"}
    inferred_types: dict[str, str] = {}
    layouts = _parse_lines(_read_lines(spark, folder)).select("layout").distinct()
    for key, json_type in sorted(
        infer_field_types(layouts, "layout").select("field_name", "json_type").collect()
    ):
        dtype = (
            "timestamp"
            if key in _TIMESTAMP_FIELDS and json_type == "string"
            else spark_types.get(json_type, json_type)
        )
        inferred_types[key] = (
            f"{inferred_types[key]} or {dtype}" if key in inferred_types else dtype
        )
    return inferred_types or {
        field.name: field.dataType.simpleString() for field in TRADE
    }


def cache_parsed_export(
    spark: SparkSession, folder: str
) -> AbstractContextManager[DataFrame]:
    """Cache the parsed export within a `with` block, so that `read_export` and `infer_export_types` share one scan.

    The cache has one row per trade, so it is persisted to executor disk rather than memory.
    """
    return cached(_parse_lines(_read_lines(spark, folder)), StorageLevel.DISK_ONLY)
