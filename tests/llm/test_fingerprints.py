"""Test multiset fingerprints of synthetic texts against a Python reference, and check their algebraic properties."""

import hashlib
import math
import struct
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tapeline.llm.fingerprints import (
    combine_fingerprints,
    delete,
    fingerprint,
    from_hex,
    insert,
    likeness,
    to_hex,
)
from tests.builders import create_df
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, documents, make_prose
from tests.plans import get_physical_plan


def hex_by_loop(text: str | None) -> str:
    lanes = [0] * 128
    for paragraph in filter(None, (text or "").split("\n")):
        hash_words = struct.unpack(">8I", hashlib.sha256(paragraph.encode()).digest())
        weight = math.ceil(math.sqrt(len(paragraph)))
        vector = [
            *hash_words,
            *(
                weight if hash_words[lane % 8] >> lane // 8 & 1 else -weight
                for lane in range(120)
            ),
        ]
        lanes = [(total + term) % 2**32 for total, term in zip(lanes, vector)]
    return "".join(f"{lane:08x}" for lane in lanes)


def compare_pairs(spark, pairs: list[tuple], compare_fn) -> list:
    pairs_df = create_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    fingerprints_df = pairs_df.select(
        "doc_id", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return [
        row["result"]
        for row in by_id(
            fingerprints_df.select("doc_id", compare_fn("a", "b").alias("result"))
        )
    ]


def test_fingerprints_match_reference_without_python_udfs_or_shuffles(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(1, 60_000), "x" * 3_000_000]
    result_df = documents(spark, texts).select(
        "doc_id", to_hex(from_hex(to_hex(fingerprint("text")))).alias("digits")
    )
    assert [row["digits"] for row in by_id(result_df)] == list(map(hex_by_loop, texts))
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Exchange")
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    pairs = [
        ("a\nb\nc", "c\na\n\nb"),
        (None, ""),
        ("a\nb", "a\nb\nb"),
        ("a\nb", "ab"),
        ("a", "A"),
    ]
    assert compare_pairs(spark, pairs, lambda a, b: col(a) == col(b)) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_insert_and_delete_update_fingerprint_without_source_text(spark):
    text, delta = "one\ntwo\nthree\ntwo", "two\none"
    assert compare_pairs(spark, [(text, delta)], lambda a, b: to_hex(insert(a, b))) == [
        hex_by_loop(f"{text}\n{delta}")
    ]
    assert compare_pairs(spark, [(text, delta)], lambda a, b: to_hex(delete(a, b))) == [
        hex_by_loop("three\ntwo")
    ]


@pytest.mark.parametrize(
    "texts", [[], [make_prose(seed) for seed in range(20)]], ids=len
)
def test_combined_fingerprint_matches_concatenated_corpus(spark, texts):
    fingerprints_df = documents(spark, texts).select(fingerprint("text").alias("lanes"))
    assert fingerprints_df.agg(to_hex(combine_fingerprints("lanes"))).first()[
        0
    ] == hex_by_loop("\n".join(texts))


def test_likeness_estimates_overlap_fraction(spark):
    def make_overlapping_pair(seed: int) -> tuple[str, str]:
        return tuple(
            f"{make_prose(seed, 360)}\n{make_prose(seed + offset, 120)}"
            for offset in (100, 200)
        )

    related_scores = compare_pairs(
        spark, list(map(make_overlapping_pair, range(50))), likeness
    )
    unrelated_scores = compare_pairs(
        spark,
        [(make_prose(seed), make_prose(-seed - 1000)) for seed in range(50)],
        likeness,
    )
    assert mean(related_scores) == pytest.approx(0.75, abs=0.03)
    assert (
        0
        <= min(unrelated_scores)
        <= max(unrelated_scores)
        < 0.3
        < 0.6
        < min(related_scores)
    )
    assert compare_pairs(spark, [(None, ""), ("a", "a"), ("a", "")], likeness) == [
        1,
        1,
        0,
    ]
