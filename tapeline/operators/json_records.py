"""Strict parsing of JSON records from a text column.

Spark's JSON readers are permissive: they stop after the first value, so two concatenated records parse as one,
and they coerce numbers to strings to match the schema. Both cases must be detected in trade logs, which the
variant type makes possible.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    schema_of_variant,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tapeline.functions.columns import with_expensive_columns
from tapeline.scratch import materialize
from tapeline.session import configure


@dataclass(frozen=True)
class JsonType:
    """A JSON type with its target Spark type, accepted variant types and fast-path regex."""

    spark_type: str
    variant_types: tuple[str, ...]
    plain_pattern: str


# Fast-path records stay well within the JSON parser's limits, so the regex and the parser always agree.
_PLAIN_TEXT_PATTERN = r'[^"\\\x00-\x1f]{0,9999}+'
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,17}+)"

# The parser rejects numbers over 1000 characters long, which have at least this many consecutive digits.
_LONG_NUMBER_DIGITS = 320
_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.\deE]++|[^-+.\deE"]++'

STRING = JsonType("string", ("STRING",), f'"({_PLAIN_TEXT_PATTERN})"')
INTEGER = JsonType("bigint", ("BIGINT",), f"({_PLAIN_INTEGER_PATTERN})")
NUMBER = JsonType(
    "double",
    ("BIGINT", "DECIMAL", "DOUBLE"),
    rf"({_PLAIN_INTEGER_PATTERN}(?:\.\d++)?(?:[eE]-?\d++)?)",
)
BOOLEAN = JsonType("boolean", ("BOOLEAN",), "(true|false)")

# For each type, a regex that identifies the JSON type of a valid value, and a placeholder for matching values.
_PLACEHOLDERS = {
    STRING: (r'"(?:[^"\\]++|\\.)*+"', '""'),
    INTEGER: (r"-?\d++", "0"),
    NUMBER: (r"-?\d++\.\d++(?:[eE][+-]?\d++)?", "0.5"),
    BOOLEAN: ("(?:true|false)", "true"),
}

# Maps variant types to JSON type names. DECIMAL and DOUBLE are handled separately in `_json_type`.
_JSON_TYPE_NAMES = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


@dataclass(frozen=True)
class JsonField:
    """A top-level, case-sensitive JSON key and its output column."""

    key: str
    column: str
    type: JsonType


def _normalize_long_numbers(text: Column) -> Column:
    """Rewrite very long numeric literals as their double value or, on overflow, as an integer that also overflows."""

    def normalize_token(token: Column) -> Column:
        literal = replace(
            token.try_cast("double").cast("string"),
            lit("Infinity"),
            lit("9" * _LONG_NUMBER_DIGITS),
        )
        return when(
            (length(token) >= _LONG_NUMBER_DIGITS) & token.rlike(_NUMBER_PATTERN),
            literal,
        ).otherwise(token)

    normalized = array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), normalize_token), ""
    )
    return when(
        text.rlike(rf"(?<!\d)\d{{{_LONG_NUMBER_DIGITS}}}"), normalized
    ).otherwise(text)


def _parse_with_checksum(text: Column) -> Column:
    """Parse `[<text>,<checksum>]`. The checksum is the second element only if the text is exactly one JSON value."""
    return try_parse_json(
        concat(
            lit("["), _normalize_long_numbers(text), lit(","), _checksum(text), lit("]")
        )
    )


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _is_single_json_value(envelope: Column, text: Column) -> Column:
    return try_variant_get(envelope, "$[1]", "string").eqNullSafe(_checksum(text))


def _starts_json_object(text: Column) -> Column:
    return text.rlike(r"\A\s*+\{")


def variant_type(value: Column) -> Column:
    """Return a variant's type name, without precision or element types."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def _extract_fields_fast_path(text: Column, fields: Sequence[JsonField]) -> Column:
    """Extract field values from a record in canonical form: all keys in order, no spaces, escapes or nulls.

    Nearly all records have this form, and one regex match is several times cheaper than building a variant.
    The first element of the returned array is `{` if the text matches.
    """
    keys = [re.escape(field.key) for field in fields]
    unknown_field = rf'"(?!(?:{"|".join(keys)})")\w{{1,99}}+":(?:"{_PLAIN_TEXT_PATTERN}"|{_PLAIN_INTEGER_PATTERN}|true|false)'
    known_fields = ",".join(
        f'"{key}":{field.type.plain_pattern}' for key, field in zip(keys, fields)
    )
    pattern = rf"\A(?:(\{{)(?:{unknown_field},){{0,8}}{known_fields}(?:,{unknown_field}){{0,8}}\}}\z|(?s:.*+))"
    replacement = '"'.join(f"${group}" for group in range(1, len(fields) + 2))
    return split(regexp_replace(text, pattern, replacement), '"')


def parse_records(
    df: DataFrame, text_column: str, fields: Sequence[JsonField]
) -> DataFrame:
    """Add one column per field, plus `defect` and `bad_keys`. The fast path needs `fields` in their usual order.

    `defect` is `not_json` unless the text is exactly one JSON value, `not_object` for non-object values,
    `wrong_type` if a field has a non-null value of the wrong type, and null for a valid record.
    `bad_keys` lists the keys with type mismatches. Only valid records get field values; unknown keys are ignored.
    """
    configure(df.sparkSession)
    text = col(text_column)
    captures = col("_cells")
    envelope = col("_envelope")
    is_fast_path = get(captures, 0).eqNullSafe("{")

    def get_variant_field(field: JsonField, spark_type: str) -> Column:
        return try_variant_get(envelope, f"$[0]['{field.key}']", spark_type)

    def get_key_if_wrong_type(field: JsonField) -> Column:
        actual_type = variant_type(get_variant_field(field, "variant"))
        return when(
            ~actual_type.isin("VOID", *field.type.variant_types), field.key
        ).otherwise("")

    def extract_value(position: int, field: JsonField) -> Column:
        spark_type = field.type.spark_type
        fast_path_value = get(captures, position).try_cast(spark_type)
        return when(is_fast_path, fast_path_value).when(
            isnull("defect"), get_variant_field(field, spark_type)
        )

    defect = (
        when(is_fast_path, None)
        .when(~_is_single_json_value(envelope, text), "not_json")
        .when(~_starts_json_object(text), "not_object")
        .when(size("bad_keys") > 0, "wrong_type")
    )
    validated = (
        df.withColumn("_cells", _extract_fields_fast_path(text, fields))
        .withColumn("_envelope", when(~is_fast_path, _parse_with_checksum(text)))
        .withColumn(
            "bad_keys",
            when(
                ~is_fast_path,
                array_remove(array(*map(get_key_if_wrong_type, fields)), ""),
            ),
        )
        .withColumn("defect", defect)
    )
    output_columns = {
        field.column: extract_value(position, field)
        for position, field in enumerate(fields, start=1)
    }
    output_columns["defect"] = col("defect")
    output_columns["bad_keys"] = when(col("defect") == "wrong_type", col("bad_keys"))
    return with_expensive_columns(validated, output_columns).drop("_cells", "_envelope")


def to_schema_template(text: Column, fields: Sequence[JsonField]) -> Column:
    """Return a template with the same keys and JSON types as `text`. Use on the output of `parse_records`.

    Valid records containing only `fields`, in order, have their values replaced with placeholders, so any number
    of them reduces to a few distinct templates to inspect. Any other text is returned unchanged.
    """
    pattern, members = "", []
    for field in fields:
        value_pattern, placeholder = _PLACEHOLDERS[field.type]
        pattern += f'(?:"{re.escape(field.key)}":{value_pattern},?)?+'
        members.append(when(isnotnull(field.column), f'"{field.key}":{placeholder}'))
    template = concat(lit("{"), concat_ws(",", *members), lit("}"))
    return when(
        isnull("defect") & text.rlike(rf"\A\{{{pattern}\}}\z"), template
    ).otherwise(text)


def parse_json_objects(df: DataFrame, text_column: str) -> DataFrame:
    """Keep rows whose text is exactly one JSON object, and add its `members` as a map from key to variant."""
    configure(df.sparkSession)
    text = col(text_column)
    envelope = col("_envelope")
    return (
        with_expensive_columns(df, {"_envelope": _parse_with_checksum(text)})
        .filter(_is_single_json_value(envelope, text) & _starts_json_object(text))
        .withColumn("members", try_variant_get(envelope, "$[0]", "map<string,variant>"))
        .drop("_envelope")
    )


def infer_field_types(df: DataFrame, text_column: str) -> DataFrame:
    """Infer a schema by counting records per top-level key and JSON type.

    Only rows whose text is exactly one JSON object are counted, and `share` is relative to their total.
    `is_main_type` marks each key's most frequent non-null type, with ties broken alphabetically.
    """
    # The outer explode emits a null-key row for an empty object, so it still counts as a record.
    counts = (
        parse_json_objects(df.select(col(text_column).alias("text")), "text")
        .select(
            "text", posexplode_outer("members").alias("place", "field_name", "value")
        )
        .withColumn("variant_type", variant_type(col("value")))
        .groupBy("field_name", _json_type().alias("json_type"))
        .agg(
            count("*").alias("line_count"),
            count_if(coalesce("place", lit(0)) == 0).alias("records"),
        )
    )
    counts = materialize(counts)
    is_null_type = col("json_type") == "null"
    frequency_window = Window.partitionBy("field_name").orderBy(
        is_null_type, desc("line_count"), "json_type"
    )
    return counts.filter(isnotnull("field_name")).select(
        "field_name",
        "json_type",
        "line_count",
        (col("line_count") / counts.agg(F.sum("records")).scalar()).alias("share"),
        ((row_number().over(frequency_window) == 1) & ~is_null_type).alias(
            "is_main_type"
        ),
    )


def _json_type() -> Column:
    """Return the JSON type of `field_name` in `text`, using the `value` and `variant_type` columns."""
    # Outside the 64-bit range a variant does not distinguish integers from decimals, so check the raw literal.
    raw_entries = map_entries(from_json("text", "map<string,string>"))
    raw_entry = try_element_at(
        F.filter(raw_entries, lambda entry: entry.key == col("field_name")), lit(-1)
    )
    exceeds_int64 = F.abs(try_variant_get("value", "$", "double")) >= 2.0**63
    return coalesce(
        *[
            when(col("variant_type") == variant_name, json_name)
            for variant_name, json_name in _JSON_TYPE_NAMES.items()
        ],
        when(
            exceeds_int64 & raw_entry["value"].rlike(r"\A-?\d++\z"), "integer"
        ).otherwise("number"),
    )
