"""Tests for near-duplicate detection on synthetic texts and edits, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm import minhash, near_duplicates
from tapeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tapeline.llm.set_links import merge_similar_components
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_prose,
    with_extra_columns,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(sets: list[set]) -> list[int]:
    components = list(range(len(sets)))
    for (left, a), (right, b) in combinations(enumerate(sets), 2):
        if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b), 1) and 7 * len(
            a & b
        ) >= 3 * (len(a) + len(b)):
            low, high = sorted((components[left], components[right]))
            components = [
                low if component == high else component for component in components
            ]
    return components


def reference_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    return [
        (n, len(shingle_sets[n]), component, n == component)
        for n, component in enumerate(reference_components(shingle_sets))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts() -> list[str | None]:
    """Return edited copies above, below and exactly at the similarity threshold, a chain of cumulative edits, and texts sharing a passage."""
    rng = random.Random(0)
    numbers = list(map(str, range(99)))
    edit_chain = [make_prose(2, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE  two",
        "ünï çödé İß ǅ",
        *edit_chain,
        *[make_prose(3)] * 40,
    ]
    texts += [
        apply_random_edits(make_prose(1, 100), rng.randint(2, 4), rng)
        for _ in range(150)
    ]
    texts += [
        make_prose(4, 80) + " " + make_prose(seed, rng.randint(8, 50))
        for seed in range(100, 160)
    ]
    texts += [
        " ".join(numbers[:44]),
        " ".join(numbers[:34]),
        " ".join(numbers[50:95]),
        " ".join(numbers[50:84]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("shingles_per_task", [2**20, 2000])
def test_groups_match_brute_force_regardless_of_task_size(
    spark, tangled_texts, shingles_per_task
):
    groups_df = find_near_duplicates(
        documents(spark, tangled_texts),
        SimilarityConfig(shingles_per_task=shingles_per_task),
    )
    assert_same_rows(groups_df, reference_duplicate_groups(tangled_texts))


def test_work_is_linear_for_large_duplicate_and_shared_template_groups(
    spark, monkeypatch
):
    rng = random.Random(0)
    group_sizes_per_call = []
    original_links = near_duplicates._links
    texts = [apply_random_edits(make_prose(1), 1, rng) for _ in range(600)] + [
        f"{make_prose(2, 84)} {make_prose(n, 20)}" for n in range(10, 610)
    ]

    def record_group_sizes(candidates_df, *args):
        group_sizes_per_call.append(
            [
                row["count"]
                for row in candidates_df.groupBy("star", "meeting").count().collect()
            ]
        )
        return original_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", record_group_sizes)
    groups_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingles_per_task=20_000)
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"),
        [(n, 0 if n < 600 else n) for n in range(1200)],
    )
    slice_sizes, block_sizes = group_sizes_per_call
    assert (
        max(slice_sizes) < 100
        and sum(slice_sizes) < 10 * len(texts)
        and not block_sizes
    )


def test_handles_long_texts_null_ids_and_duplicate_ids(spark):
    long_text = make_prose(1, 400_000)
    rows = [
        (2**63 - 1, long_text),
        (-(2**63), long_text + " end"),
        (5, long_text[: len(long_text) // 2] + make_prose(2, 200_000)),
    ]
    rows += [
        (None, "same"),
        (8, "same"),
        (8, "same"),
        (9, "same"),
        (9, "other"),
        (10, "other"),
    ]
    groups_df = find_near_duplicates(
        with_extra_columns(create_df(spark, rows, DOCUMENT_SCHEMA), "node", "kept")
    ).drop("n_shingles")
    expected = [
        (2**63 - 1, -(2**63), False),
        (-(2**63), -(2**63), True),
        (5, 5, True),
        (None, None, True),
    ]
    assert_same_rows(
        groups_df,
        [
            *expected,
            (8, 8, True),
            (8, 8, True),
            (9, 8, False),
            (9, 9, True),
            (10, 9, False),
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_prose(1)
    expected_rows = [
        (1, text),
        (4, None),
        (5, ""),
        (6, ""),
        (None, text),
        (7, make_prose(2)),
    ]
    docs = with_extra_columns(
        create_df(
            spark,
            [*expected_rows, (1, text), (2, text + " more"), (3, text)],
            DOCUMENT_SCHEMA,
        ),
        "_node",
        "count",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [(*row, *docs.columns[2:]) for row in expected_rows]
    )


def test_empty_input_produces_no_groups(spark):
    assert_same_rows(find_near_duplicates(documents(spark, [])), [])


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(size):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(60):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        full_signature, subset_signature = minhash.compute_signatures(
            [np.sort(hashes), np.sort(hashes[: size * 3 // 4])], 240
        )
        assert np.isin(full_signature, hashes).all()
        estimates.append((full_signature == subset_signature).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["a b", "", make_prose(1), "a b c d e f"]
    batch_signatures = minhash.compute_signatures(
        minhash.compute_shingle_sets(pa.array(texts), 5), 64
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            minhash.compute_signatures(
                minhash.compute_shingle_sets(pa.array([text]), 5), 64
            )
            == signature
        ).all()


def test_merge_similar_components_matches_brute_force():
    rng = random.Random(0)
    value_ranges = [
        range(start, start + 12) for start in [0] * 20 + list(range(6, 600, 12))
    ]
    sets = [
        set(rng.sample(rng.choice(value_ranges), rng.randint(5, 10)))
        for _ in range(400)
    ]
    components = merge_similar_components(
        [np.array(sorted(members), np.uint64) for members in sets],
        np.arange(len(sets)),
        75,
    )
    assert components.tolist() == reference_components(sets)
