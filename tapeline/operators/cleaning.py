"""Clean raw trades and audit the rejected rows.

Cleaning deduplicates trades by first arrival, parses their fields, and drops incomplete and non-positive trades,
in that order. A trade whose first record is invalid is therefore dropped even if a valid duplicate follows.

`arrival_seq` holds the arrival order of raw trades and may be of any sortable type. The exchange assigns
trade ids per symbol, which `SYMBOL_AND_ID_KEYS` respects. Deduplicating on `ID_KEYS` instead makes ids globally
unique, but drops the trades counted by `quality.find_id_collisions`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tapeline.functions.columns import alias_columns, with_expensive_columns
from tapeline.functions.parsing import (
    parse_decimal,
    parse_epoch_millis,
    parse_receipt_time,
)
from tapeline.functions.trades import is_positive
from tapeline.operators.joins import join_lookup
from tapeline.schemas import TRADE_FIELDS

ID_KEYS = ("trade_id",)
SYMBOL_AND_ID_KEYS = ("symbol", "trade_id")

_PARSERS = {
    "price": parse_decimal,
    "quantity": parse_decimal,
    "timestamp": parse_epoch_millis,
    "collected_at": parse_receipt_time,
}
_NULL_COUNT_COLUMNS = tuple(f"null_{name}" for name in TRADE_FIELDS)


def comparison_values() -> Column:
    """Return a struct of the fields that must match across duplicates of a trade. Receipt time is excluded."""
    return struct("price", "quantity", "is_buyer_maker", "timestamp")


def _has_null_field() -> Column:
    return reduce(or_, map(isnull, TRADE_FIELDS))


def deduplicate_trades(
    raw_trades: DataFrame, keys: Sequence[str] = ID_KEYS, **extra_aggs: Column
) -> DataFrame:
    """Keep the first row to arrive for each key, with the key's row count in `copies`. Null keys compare equal.

    Uses an aggregation so that heavily duplicated trades are combined before the shuffle. `extra_aggs` are
    evaluated over all rows for a key, including duplicates.
    """
    value_cols = [name for name in raw_trades.columns if name not in keys]
    return (
        raw_trades.groupBy(*keys)
        .agg(
            min_by(struct(*value_cols), "arrival_seq").alias("_first"),
            F.count("*").alias("copies"),
            *alias_columns(extra_aggs),
        )
        .withColumns({name: col("_first")[name] for name in value_cols})
        .select(*raw_trades.columns, "copies", *extra_aggs)
    )


def flag_conflicts(raw_trades: DataFrame) -> DataFrame:
    """Deduplicate by symbol and trade id, flagging a trade as `conflicting` if any of its records disagree."""
    return deduplicate_trades(
        raw_trades.dropna(subset=list(SYMBOL_AND_ID_KEYS)),
        SYMBOL_AND_ID_KEYS,
        conflicting=F.min(comparison_values()) != F.max(comparison_values()),
    )


def parse_fields(raw_trades: DataFrame) -> DataFrame:
    """Parse numeric and timestamp fields. Unparseable values become null and flag the row as `unreadable`."""
    parsed_trades = with_expensive_columns(
        raw_trades, {f"_{name}": parse(name) for name, parse in _PARSERS.items()}
    )
    parse_failures = [isnotnull(name) & isnull(f"_{name}") for name in _PARSERS]
    return parsed_trades.withColumns(
        {name: col(f"_{name}") for name in _PARSERS}
        | {"unreadable": reduce(or_, parse_failures)}
    ).drop(*[f"_{name}" for name in _PARSERS])


def filter_valid_trades(parsed_trades: DataFrame) -> DataFrame:
    """Drop trades with a null field or a non-positive price or quantity."""
    return parsed_trades.filter(~_has_null_field() & is_positive())


def clean_trades(
    raw_trades: DataFrame, keys: Sequence[str] = ID_KEYS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate, parse and validate trades in one shuffle, returning the seven trade fields and `extra_cols`."""
    return filter_valid_trades(
        parse_fields(deduplicate_trades(raw_trades, keys))
    ).select(*TRADE_FIELDS, *extra_cols)


def find_recoverable_trades(raw_trades: DataFrame) -> DataFrame:
    """Return the first valid record, if one exists, of each trade that is dropped when cleaning by trade id.

    The `cause` is `id_collision` if another symbol's valid trade was kept for that id, otherwise `bad_first_copy`.
    """
    first_valid = deduplicate_trades(
        filter_valid_trades(parse_fields(raw_trades)), SYMBOL_AND_ID_KEYS
    )
    first_arrivals = raw_trades.groupBy("trade_id").agg(
        F.min("arrival_seq").alias("first_seen")
    )
    is_first_arrival = col("arrival_seq") == col("first_seen")
    # After deduplication, each window partition has at most one row per symbol.
    is_id_collision = bool_or(is_first_arrival).over(Window.partitionBy("trade_id"))
    return (
        first_valid.join(first_arrivals, "trade_id")
        .withColumn(
            "cause", when(is_id_collision, "id_collision").otherwise("bad_first_copy")
        )
        .filter(~is_first_arrival)
        .select("arrival_seq", *TRADE_FIELDS, "cause")
    )


def audit_aggregates() -> list[Column]:
    """Return the aggregate expressions used by `build_cleaning_audit`."""
    return [
        coalesce(F.sum("copies"), lit(0)).alias("rows_in"),
        F.count("*").alias("distinct_rows"),
        *[
            count_if(isnull(name)).alias(column)
            for name, column in zip(TRADE_FIELDS, _NULL_COUNT_COLUMNS)
        ],
        count_if(~_has_null_field()).alias("rows_after_nulls"),
        count_if(~_has_null_field() & is_positive()).alias("rows_out"),
    ]


def build_cleaning_audit(
    parsed_trades: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Reconcile input and output row counts in one row, given the result of `deduplicate_trades` and `parse_fields`.

    Pass an `observation` that collected `audit_aggregates` during the write to avoid rescanning the rows.
    """
    if observation is None:
        counts = parsed_trades.agg(*audit_aggregates())
    else:
        metrics = {
            name: lit(count).cast("long") for name, count in observation.get.items()
        }
        counts = parsed_trades.sparkSession.sql("VALUES (1)").select(
            *alias_columns(metrics)
        )
    return counts.select(
        "rows_in",
        (col("rows_in") - col("distinct_rows")).alias("duplicates_removed"),
        *_NULL_COUNT_COLUMNS,
        sum(map(col, _NULL_COUNT_COLUMNS)).alias("null_cells"),
        (col("distinct_rows") - col("rows_after_nulls")).alias("null_rows_removed"),
        "rows_after_nulls",
        (col("rows_after_nulls") - col("rows_out")).alias("non_positive_removed"),
        "rows_out",
    )


def find_unparseable_values(
    raw_trades: DataFrame, keys: Sequence[str] = ID_KEYS
) -> DataFrame:
    """Return the non-null, unparseable values that remain after deduplication and would fail strict cleaning."""
    bad_values = {
        name: when(isnull(parse(name)), col(name).cast("string"))
        for name, parse in _PARSERS.items()
    }
    errors = [
        struct(lit(name).alias("column_name"), value.alias("bad_value"))
        for name, value in bad_values.items()
    ]
    return (
        deduplicate_trades(
            raw_trades.select("arrival_seq", *sorted({*keys, "trade_id"}), *_PARSERS),
            keys,
        )
        .select("arrival_seq", "trade_id", inline(array(*errors)))
        .filter(isnotnull("bad_value"))
        .select("arrival_seq", "column_name", "trade_id", "bad_value")
    )


def get_rejected_trades(raw_trades: DataFrame) -> DataFrame:
    """Return the rows rejected when cleaning by trade id, with their raw values and the first rule they failed.

    The `reason` is `duplicate`, `null_field`, `unreadable` or `non_positive`. For duplicates,
    `first_arrival_seq` references the first record with the same id.
    """
    duplicate_ids = (
        raw_trades.groupBy(col("trade_id").alias("repeated_id"))
        .agg(F.min("arrival_seq").alias("first_seen"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    flagged_trades = join_lookup(
        raw_trades,
        duplicate_ids,
        col("trade_id").eqNullSafe(col("repeated_id")),
        "left",
    ).withColumns({"logged": struct(*TRADE_FIELDS), "incomplete": _has_null_field()})
    is_duplicate = col("arrival_seq") > col("first_seen")
    reason = (
        when(is_duplicate, "duplicate")
        .when(col("incomplete"), "null_field")
        .when(col("unreadable"), "unreadable")
        .when(~is_positive(), "non_positive")
    )
    first_arrival = when(is_duplicate, col("first_seen"))
    return (
        parse_fields(flagged_trades)
        .select(
            "arrival_seq",
            "logged.*",
            reason.alias("reason"),
            first_arrival.alias("first_arrival_seq"),
        )
        .filter(isnotnull("reason"))
    )
