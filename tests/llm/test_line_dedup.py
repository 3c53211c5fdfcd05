"""Test line-level deduplication of synthetic texts against a Python reference."""

import random
from collections import Counter

import numpy as np
import pytest

from tapeline.llm import line_dedup
from tapeline.llm.perfect_hash import CountTable
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    with_extra_columns,
)
from tests.plans import get_physical_plan

BROADCAST_AND_SHUFFLE = pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, -1], ids=["in place", "at the shards"]
)


def reference_line_dedup(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for _, text in rows]
    doc_counts = Counter(
        key for lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    filtered_lines = [
        [line for line in lines if doc_counts[normalize_line(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        (row[0], "\n".join(retained), len(lines), len(lines) - len(retained))
        for row, lines, retained in zip(rows, doc_lines, filtered_lines)
    ]


@pytest.mark.parametrize("size", [0, 1, 65, 50_000])
def test_hash_is_minimal_perfect_and_returns_zero_for_unknown_keys(size):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, (size, 2), np.uint64)
    counts = rng.integers(1, 300, size)
    keys[: size // 2, 0] = 7
    table = CountTable.deserialize(CountTable.build(keys, counts).serialize())
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.look_up(keys).tolist() == counts.tolist()
    assert not table.look_up(rng.integers(0, 2**64, (10_000, 2), np.uint64)).any()
    assert len(table.serialize()) <= 10.5 * size + 200


@BROADCAST_AND_SHUFFLE
def test_drops_lines_found_in_at_least_ten_documents(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 5000)
    rng = random.Random(0)
    line_variants = [
        "line {}",
        " LINE {}\r",
        "\tLine {} ",
        "line  {}",
        "lÍne {}",
        "\u00a0line {}",
        "",
        " ",
    ]
    texts = [
        "\n".join(rng.choice(line_variants).format(rng.randrange(60)) for _ in range(8))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["nine\nnine"] * 9,
        "\n".join(f"line {n}" for n in range(250_000)),
    ]
    rows = [*enumerate(texts), *[(None, "ten\n\nten")] * 10]
    docs_df = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "n_lines", "_asker"
    )
    index = line_dedup.index_lines(docs_df, keys_per_shard=40_000)
    assert index.shard_count == 7
    deduped_df = line_dedup.drop_common_lines(
        docs_df, index=index, max_broadcast_bytes=max_broadcast_bytes
    )
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows),
    )


@BROADCAST_AND_SHUFFLE
@pytest.mark.parametrize("texts", [[], [None, "alone"]])
def test_handles_input_without_common_lines(spark, texts, max_broadcast_bytes):
    deduped_df = line_dedup.drop_common_lines(
        documents(spark, texts), max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(deduped_df, reference_line_dedup(list(enumerate(texts))))


def test_small_index_lookup_avoids_shuffle(spark):
    deduped_df = line_dedup.drop_common_lines(
        documents(spark, ["a\nb", "A"]), min_documents=2
    )
    assert "Exchange" not in get_physical_plan(deduped_df)
    assert_same_rows(deduped_df, [(0, "b", 2, 1), (1, "", 1, 1)])
