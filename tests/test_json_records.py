"""Compare strict JSON parsing with Python's parser. All inputs are synthetic, and many are deliberately malformed."""

import json
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapeline.operators.json_records import (
    infer_field_types,
    parse_records,
    to_schema_template,
)
from tapeline.operators.messages import (
    get_accepted_trades,
    decode_messages,
    get_rejected_messages,
)
from tapeline.sources.clean_export import EXPORT_FIELDS, parse_valid_trades
from tests.builders import RECEIVED_AT, Message, Trade, at, compact_json, create_df
from tests.comparison import assert_same_rows

VALID_MESSAGE = '{"e":"trade","E":5,"s":"BTCUSDT","t":1,"p":"100.00","q":"1.0","T":1780081740000,"m":false,"M":true}'
LONG_NUMBER_REPLACEMENTS = (
    (":5", ":-"),
    (":5", ":0"),
    ('"t":1', '"t":'),
    ("100", ""),
    ("100", '\\"'),
)
KEY_TYPES = {"s": str, "t": int, "p": str, "q": str, "m": bool, "T": int}
DECODED_COLUMNS = (
    "message_seq",
    "reason",
    "bad_key",
    "symbol",
    "trade_id",
    "price",
    "quantity",
    "is_buyer_maker",
    "timestamp",
)


def _reject_constant(constant: str):
    raise ValueError(constant)


def decode_in_python(payload: str | None) -> tuple:
    null_fields = (None,) * len(KEY_TYPES)
    try:
        parsed = json.loads(payload, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return "not_json", None, *null_fields
    if not isinstance(parsed, dict):
        return "not_object", None, *null_fields
    for key, expected_type in KEY_TYPES.items():
        value = parsed.get(key)
        if value is not None and (
            type(value) is not expected_type
            or (expected_type is int and not -(2**63) <= value < 2**63)
        ):
            return "wrong_type", key, *null_fields
    return None if parsed.get("s") else "no_symbol", None, *map(parsed.get, KEY_TYPES)


def messages(spark, payloads):
    return create_df(
        spark,
        [
            Message(seq, "feed", at(600.999), payload)
            for seq, payload in enumerate(payloads)
        ],
    )


def assert_decoded_like_python(spark, payloads):
    expected = [
        (seq, *decode_in_python(payload)) for seq, payload in enumerate(payloads)
    ]
    assert_same_rows(
        decode_messages(messages(spark, payloads)).select(*DECODED_COLUMNS), expected
    )


def test_decoding_matches_python_on_json_edge_cases(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "pong",
            "{}",
            "[]",
            "{bad",
            "1 2",
            "]",
            "{'s':'A'}",
            '{"s":"A",}',
        ),
        *(
            VALID_MESSAGE,
            f" {VALID_MESSAGE}\t\r\n",
            f"{VALID_MESSAGE}\n",
            VALID_MESSAGE * 2,
            f"{VALID_MESSAGE},{VALID_MESSAGE}",
            f"{VALID_MESSAGE}]",
            f"{VALID_MESSAGE} x",
            f"[{VALID_MESSAGE}]",
        ),
        *(
            f"{VALID_MESSAGE},0]",
            f"\ufeff{VALID_MESSAGE}",
            f"\x0c{VALID_MESSAGE}",
            f'{{"data":{VALID_MESSAGE}}}',
            VALID_MESSAGE.replace('"s"', '"S"'),
        ),
        VALID_MESSAGE.replace('"M":true', '"s":"LAST"'),
        VALID_MESSAGE.replace('"M":true', '"\\u0073":7'),
        VALID_MESSAGE.replace('"E":5', '"t":"overruled"'),
        VALID_MESSAGE.replace('"M":true', '"x":{"a":1,"a":[{"s":2}]}'),
        VALID_MESSAGE.replace('"M":true', f'"note":"{"é通" * 100_000}"'),
        *[
            VALID_MESSAGE.replace("BTCUSDT", symbol)
            for symbol in ("", "\\u0042TC", 'a\\"b', "a\tb", "$1\\\\", "🪙 ")
        ],
        *[
            VALID_MESSAGE.replace('"t":1,', f'"t":{number},')
            for number in (
                2**63 - 1,
                2**63,
                -(2**63),
                "-0",
                "01",
                "1.0",
                "1e2",
                "+1",
                "NaN",
                "null",
                "true",
                '"5"',
            )
        ],
        '{"s":"A","T":"late","m":1}',
        *[
            VALID_MESSAGE.replace(old, new + "7" * 1200)
            for old, new in LONG_NUMBER_REPLACEMENTS
        ],
    ]
    assert_decoded_like_python(spark, payloads)


def test_decoding_matches_python_on_fuzzed_messages(spark):
    rng = random.Random(0)

    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        return (
            text[:start]
            + rng.choice(["", *'{}[]":,\\ .-e0stT', "null"])
            + text[start + rng.randrange(3) :]
        )

    assert_decoded_like_python(
        spark,
        [
            mutate(mutate(VALID_MESSAGE) if n % 2 else VALID_MESSAGE)
            for n in range(5000)
        ],
    )


_SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5)
_VALUES = st.recursive(
    _SCALARS, lambda children: st.lists(children, max_size=2), max_leaves=3
)
_OBJECTS = st.dictionaries(st.sampled_from("stpqmTSEM"), _VALUES)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(values=st.lists(_OBJECTS | _VALUES, min_size=10, max_size=40))
def test_decoding_matches_python_on_arbitrary_json_values(spark, values):
    assert_decoded_like_python(
        spark,
        [
            serialize(value)
            for value in values
            for serialize in (json.dumps, compact_json)
        ],
    )


def test_each_message_is_either_accepted_or_rejected(spark):
    feed = messages(
        spark,
        [
            VALID_MESSAGE,
            '{"s":"ETHUSDT"}',
            '{"result":null,"id":1}',
            '{"s":"ETHUSDT","p":1.5}',
        ],
    )
    accepted = [
        (0, "BTCUSDT", 1, "100.00", "1.0", False, 1780081740000, RECEIVED_AT),
        (1, "ETHUSDT", None, None, None, None, None, RECEIVED_AT),
    ]
    assert_same_rows(get_accepted_trades(feed), accepted)
    assert_same_rows(
        get_rejected_messages(feed).drop("feed", "value"),
        [(2, "no_symbol", None), (3, "wrong_type", "p")],
    )


def test_export_parsing_drops_incomplete_and_invalid_lines(spark):
    line = (
        '{"symbol":"A","trade_id":1,"price":2.5,"quantity":1.0,"is_buyer_maker":false,'
        '"timestamp":"2026-05-30 00:00:00.000","collected_at":"2026-05-30 00:10:00"}'
    )
    prices = [
        "7",
        "4e-05",
        "1E+2",
        "0.1234567890123456789012345",
        str(2**70),
        "9007199254740993",
    ]
    valid_lines = [
        f"{space}{line.replace('2.5', price)}"
        for price in prices
        for space in ("", " ")
    ]
    invalid_lines = [
        line.replace("2.5", price) for price in ('"2.5"', "null", "1e999", "NaN", ".5")
    ] + [
        line.replace("05-30 00:00:00.000", timestamp)
        for timestamp in (
            "02-30 00:00:00",
            "05-30T00:00:00",
            "05-30 24:00:00",
            "05-30 00:00:60",
            "05-30 00:00:00.5",
        )
    ]
    lines_df = create_df(
        spark,
        [(text,) for text in (*valid_lines, *invalid_lines, "", line[:-1], line * 2)],
        "line string",
    )
    actual = parse_valid_trades(lines_df).toArrow().to_pylist()
    assert Counter(Trade(**row) for row in actual) == {
        Trade("A", 1, float(price)): 2 for price in prices
    }


_DIGITS = st.builds(
    str.__mul__,
    st.sampled_from(["0", "1", "90"]),
    st.sampled_from([1, 17, 319, 320, 1200]),
)
_NUMBERS = st.builds(
    "{}{}{}".format,
    st.just("0") | _DIGITS.map("3{}".format),
    st.just("") | _DIGITS.map(".{}7".format),
    st.sampled_from(["", "e1200", "E-1200"]) | _DIGITS.map("e-{}".format),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    prices=st.lists(_NUMBERS, min_size=40, max_size=40),
    rng=st.randoms(use_true_random=False),
)
def test_export_parsing_is_independent_of_key_order_and_number_length(
    spark, prices, rng
):
    timestamp = '"2026-05-30 00:00:00"'
    lines = []
    for trade_id, price in enumerate(prices):
        values = ('"A"', trade_id, price, 1, "false", timestamp, timestamp)
        fields = [f'"{key}":{value}' for key, value in zip(Trade._fields, values)]
        lines += [
            ("{" + ",".join(ordering) + "}",)
            for ordering in (fields, rng.sample(fields, 7), fields[::-1])
        ]
    actual = (
        parse_valid_trades(create_df(spark, lines, "line string"))
        .select("trade_id", "price")
        .collect()
    )
    assert Counter(actual) == {
        (n, float(price)): 3
        for n, price in enumerate(prices)
        if float(price) < float("inf")
    }


def test_infers_field_types(spark):
    lines = [
        '{"a":1,"b":null,"c":{"inner":1}}',
        f'{{"a":{2**64},"b":null,"c":[1]}}',
        '{"a":1.0,"b":"1","A":true}',
        '{"a":"first","a":1e30,"n":null}',
        "{}",
        *("", "[1]", '{"a":1}{"a":1}', '{"a":'),
    ]
    expected = [
        ("a", "integer", 2, 0.4, True),
        ("a", "number", 2, 0.4, False),
        ("b", "null", 2, 0.4, False),
        ("b", "string", 1, 0.2, True),
        ("c", "array", 1, 0.2, True),
        ("c", "object", 1, 0.2, False),
        ("A", "boolean", 1, 0.2, True),
        ("n", "null", 1, 0.2, False),
    ]
    assert_same_rows(
        infer_field_types(
            create_df(spark, [(line,) for line in lines], "line string"), "line"
        ),
        expected,
    )


def with_layouts(spark, lines: list[str | None]):
    records = parse_records(
        create_df(spark, [(line,) for line in lines], "line string"),
        "line",
        EXPORT_FIELDS,
    )
    return records.select(
        "line", to_schema_template(col("line"), EXPORT_FIELDS).alias("layout")
    )


def test_records_differing_only_in_values_share_schema_template(spark):
    values = [
        ("A", 1, 1.5),
        ("", -(2**63), -0.0),
        ('é",\\"quantity":1\n\x01', 0, 1.25e-300),
    ]
    lines = [
        compact_json(dict(zip(("symbol", "trade_id", "price"), record)))
        for record in values
    ]
    assert {row.layout for row in with_layouts(spark, lines).collect()} == {
        '{"symbol":"","trade_id":0,"price":0.5}'
    }


def test_schema_templates_preserve_keys_and_types(spark):
    values = [
        "1",
        "-0",
        "01",
        "1.",
        "1.0",
        "1e5",
        "1.0E19",
        "1.0e999",
        "9" * 19,
        "true",
        "null",
        "NaN",
        "",
        " 1",
    ]
    values += [
        '"x"',
        '"x',
        '"\t"',
        r'"\q"',
        r'"\\"',
        r'"\",\"price\":1"',
        '{"price":1.5}',
        "[1]",
        "1}{",
        "1,",
    ]
    key_pairs = [
        ("symbol", "trade_id"),
        ("trade_id", "price"),
        ("price", "is_buyer_maker"),
        ("price", "price"),
    ]
    key_pairs += [("price", "symbol"), ("symbol", "venue")]
    lines = [
        f'{{"{a}":{first},"{b}":{second}}}'
        for a, b in key_pairs
        for first in values
        for second in values
    ]
    df = with_layouts(spark, [*lines, None, "", "{}", '{"symbol":"x""trade_id":1}'])
    assert sorted(infer_field_types(df, "layout").collect()) == sorted(
        infer_field_types(df, "line").collect()
    )
