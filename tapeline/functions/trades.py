"""Column expressions for clean trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc, expr, format_number, lit, when

from tapeline.functions import exact
from tapeline.functions.columns import ColumnOrName, as_column, sql_columns


def side() -> Column:
    """Return the taker side: "sell" if the buyer was the maker, otherwise "buy"."""
    return when(col("is_buyer_maker"), "sell").otherwise("buy")


def notional() -> Column:
    """Return the notional value of a trade in dollars."""
    return col("price") * col("quantity")


def is_positive() -> Column:
    """Check whether both price and quantity are positive."""
    return (col("price") > 0) & (col("quantity") > 0)


def bought(amount: ColumnOrName) -> Column:
    """Return `amount` for a buy and zero for a sell."""
    return when(col("is_buyer_maker"), 0).otherwise(as_column(amount))


def sold(amount: ColumnOrName) -> Column:
    """Return `amount` for a sell and zero for a buy."""
    return when(col("is_buyer_maker"), as_column(amount)).otherwise(0)


def with_side_digits(trades: DataFrame) -> DataFrame:
    """Add `bought` and `sold` columns of unscaled quantities, which can be summed exactly per `quantity_exponent`."""
    side_columns = {
        "bought": bought("quantity_digits"),
        "sold": sold("quantity_digits"),
    }
    return trades.selectExpr("*", *exact.split("quantity")).withColumns(side_columns)


def side_subtotals() -> list[Column]:
    """Return the subtotal aggregates for the `bought` and `sold` columns added by `with_side_digits`."""
    return sql_columns(bought=exact.subtotal("bought"), sold=exact.subtotal("sold"))


def descending_sort_keys(total_col: str) -> list[Column]:
    """Return the sort keys that order rows by an exact total, descending."""
    return [
        expr(exact.to_double(total_col)).desc(),
        desc(f"{total_col}.exponent"),
        desc(f"{total_col}.digits"),
    ]


def dollar_label(amount: ColumnOrName) -> Column:
    """Format `amount` as whole dollars with thousands separators, rounding half to even."""
    return concat(lit("$"), format_number(amount, 0))
