"""Load a JSON Lines log with schema inference, so that undeclared fields are preserved and profiled."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    stddev_samp,
    try_element_at,
    try_variant_get,
    when,
)

from tapeline.functions.parsing import finite_or_null
from tapeline.operators.json_records import parse_json_objects, variant_type
from tapeline.operators.quantiles import compute_exact_quantiles
from tapeline.scratch import materialize
from tapeline.sources.raw_log import FILE_ORDER, read_lines_with_file_order

# Maps JSON types to Spark variant types. The order breaks ties between equally frequent types.
JSON_TYPES = {
    "string": ("STRING",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "object": ("OBJECT",),
    "array": ("ARRAY",),
}

_QUARTILES = {"min_number": 0, "q25": 25, "q50": 50, "q75": 75, "max_number": 100}


@dataclass(frozen=True)
class InferredLog:
    """A log loaded as a typed table, with row and column counts, a preview and column profiles."""

    row_count: int
    column_count: int
    first_rows: DataFrame
    columns: DataFrame
    table: DataFrame


def load_inferred(
    spark: SparkSession, log_folder: str, preview_rows: int = 5
) -> InferredLog:
    """Load every line that contains exactly one JSON object, with one column per distinct top-level key.

    Each column takes its most frequent JSON type, or string if all values are null. Numeric columns are `bigint` if
    all numbers are 64-bit integers, and `double` otherwise. Objects and arrays are loaded as variants. Values of any
    other type and numbers that overflow a double are loaded as null and counted as mistyped.
    """
    records = materialize(
        parse_json_objects(read_lines_with_file_order(spark, log_folder), "line").drop(
            "line"
        )
    )
    row_count = records.count()
    column_profiles = materialize(_profile_columns(records, row_count))
    dtypes = dict(sorted(column_profiles.select("column_name", "data_type").collect()))
    columns = [
        _cast_value(try_element_at("members", lit(key)), dtype).alias(key)
        for key, dtype in dtypes.items()
    ]
    first_rows = records.orderBy(*FILE_ORDER).limit(preview_rows).select(columns)
    return InferredLog(
        row_count, len(dtypes), first_rows, column_profiles, records.select(columns)
    )


def _cast_value(value: Column, data_type: str) -> Column:
    matches_type = variant_type(value).isin(
        *JSON_TYPES.get(data_type, JSON_TYPES["number"])
    )
    if data_type in ("object", "array"):
        return when(matches_type, value)
    typed_value = when(matches_type, try_variant_get(value, "$", data_type))
    return finite_or_null(typed_value) if data_type == "double" else typed_value


def _profile_columns(records: DataFrame, row_count: int) -> DataFrame:
    value = col("value")
    kind = col("kind")
    value_type = variant_type(col("value"))
    values = records.select(explode("members").alias("column_name", "value")).select(
        "column_name",
        coalesce(
            *(
                when(value_type.isin(*types), name)
                for name, types in JSON_TYPES.items()
            ),
            lit("null"),
        ).alias("kind"),
        (value_type == "BIGINT").alias("is_integer"),
        _cast_value(value, "double").alias("number"),
        _cast_value(value, "string").alias("text"),
    )
    group_keys = ["column_name", "kind"]
    type_stats = values.groupBy(group_keys).agg(
        count_if(kind != "null").alias("given"),
        count_if((kind != "null") & ((kind != "number") | isnotnull("number"))).alias(
            "loaded"
        ),
        when(bool_and("is_integer"), "bigint").otherwise("double").alias("number_type"),
        avg("number").alias("mean"),
        stddev_samp("number").alias("std"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
    column_window = Window.partitionBy("column_name")
    rank_window = column_window.orderBy(
        desc("given"), array_position(lit(list(JSON_TYPES)), kind)
    )
    data_type = (
        when(kind == "number", col("number_type"))
        .when(kind == "null", "string")
        .otherwise(kind)
    )
    return (
        type_stats.withColumns(
            {
                "rank": row_number().over(rank_window),
                "given": F.sum("given").over(column_window),
            }
        )
        .filter(col("rank") == 1)
        .join(
            compute_exact_quantiles(values, group_keys, "number", _QUARTILES),
            group_keys,
            "left",
        )
        .select(
            "column_name",
            data_type.alias("data_type"),
            lit(row_count).cast("long").alias("row_count"),
            (row_count - col("loaded")).alias("null_count"),
            (col("given") - col("loaded")).alias("mistyped_count"),
            *("mean", "std", *_QUARTILES, "min_text", "max_text"),
        )
    )
