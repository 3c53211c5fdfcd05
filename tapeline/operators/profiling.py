"""Data profiling: column types, summary statistics and row previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from tapeline.functions.columns import integer_divide
from tapeline.operators.cleaning import (
    deduplicate_trades,
    filter_valid_trades,
    parse_fields,
)
from tapeline.operators.quantiles import compute_exact_quantiles
from tapeline.schemas import TRADE_FIELDS, TRADE_ORDER

QUARTILES = {"q25": 25, "q50": 50, "q75": 75}


def _column_statistics(field: StructField) -> Column:
    value = col(field.name)
    null_double = lit(None).cast("double")
    is_numeric = isinstance(field.dataType, NumericType)
    has_mean = is_numeric or isinstance(field.dataType, BooleanType)
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        (avg(value.cast("double")) if has_mean else null_double).alias("mean"),
        (_sample_stddev(value) if is_numeric else null_double).alias("std"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
    )


def _sample_stddev(value: Column) -> Column:
    # Floating-point error from merging partial aggregates can give a constant column a tiny nonzero variance.
    is_constant = (F.min(value) == F.max(value)) & (F.count(value) > 1)
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: type, row and null counts, mean, stddev, min and max as strings, exact quartiles.

    Standard deviation and quartiles apply only to numeric columns. A boolean's mean is its fraction of true values.
    """
    statistics = df.agg(array(*map(_column_statistics, df.schema)).alias("columns"))
    statistics = statistics.select(inline("columns"))
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if numeric_columns:
        values = df.unpivot([], numeric_columns, "column_name", "value")
        quartiles = compute_exact_quantiles(values, ["column_name"], "value", QUARTILES)
        statistics = statistics.join(quartiles, "column_name", "left")
    else:
        statistics = statistics.withColumns(
            {name: lit(None).cast("double") for name in QUARTILES}
        )
    row_count = col("row_count")
    null_count = col("null_count")
    # Round half up to a tenth of a percent using integer arithmetic.
    null_pct = when(
        row_count > 0, integer_divide(2000 * null_count + row_count, 2 * row_count) / 10
    )
    return statistics.select(
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        null_pct.alias("null_pct"),
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_symbols(
    trades: DataFrame, measures: Sequence[str] = ("price", "quantity")
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per symbol and measure."""
    keys = ["symbol", "measure"]
    values = trades.unpivot("symbol", list(measures), "measure", "value")
    moments = values.groupBy(keys).agg(
        avg("value").alias("mean"), _sample_stddev(col("value")).alias("std")
    )
    percentiles = {"min_value": 0, **QUARTILES, "max_value": 100}
    return (
        compute_exact_quantiles(values, keys, "value", percentiles)
        .join(moments, keys, "left")
        .select(*keys, "value_count", "mean", "std", *percentiles)
    )


def first_rows(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first `count` rows by `order_by`. Each task keeps only that many, avoiding a full sort."""
    return df.orderBy(*order_by).limit(count)


def preview_log(raw_trades: DataFrame, count: int = 5) -> DataFrame:
    """Return a log's first rows (stage `raw`) and earliest valid trades (stage `clean`), with their original values."""

    def preview_stage(df: DataFrame, stage: str, order_by: Sequence[str]) -> DataFrame:
        position = row_number().over(Window.partitionBy("stage").orderBy(*order_by))
        return (
            first_rows(df, order_by, count)
            .withColumn("stage", lit(stage))
            .select("stage", position.alias("position"), "arrival_seq", "logged.*")
        )

    def with_raw_fields(df: DataFrame) -> DataFrame:
        return df.withColumn("logged", struct(*TRADE_FIELDS))

    valid_trades = filter_valid_trades(
        parse_fields(with_raw_fields(deduplicate_trades(raw_trades)))
    )
    return preview_stage(with_raw_fields(raw_trades), "raw", ["arrival_seq"]).union(
        preview_stage(valid_trades, "clean", TRADE_ORDER)
    )
