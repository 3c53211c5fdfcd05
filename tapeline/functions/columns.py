"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, explode, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sql_columns(*aliased_exprs: str, **named_exprs: str) -> list[Column]:
    """Build columns from SQL strings. Positional arguments carry their own alias; keyword arguments use their name."""
    return [
        *map(F.expr, aliased_exprs),
        *(F.expr(f"{expr} AS `{name}`") for name, expr in named_exprs.items()),
    ]


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", as_column(dividend), lit(divisor))


def with_expensive_columns(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate expensive expressions such as parsers only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references it. Generator
    output is not inlined, so the expressions are wrapped in a single-element array and exploded.
    """
    exploded_df = df.withColumn(
        "_costly", explode(array(struct(*alias_columns(expressions))))
    )
    return exploded_df.withColumns(
        {name: col("_costly")[name] for name in expressions}
    ).drop("_costly")
