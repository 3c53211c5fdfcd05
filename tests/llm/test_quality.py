"""Tests for the quality filters on synthetic prose and low-quality text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tapeline.llm import quality
from tests.builders import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_prose,
    with_extra_columns,
    split_words,
)
from tests.plans import get_physical_plan

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_by_loop(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (make_prose(seed, language=language), language)
        for seed in range(40)
        for language in ("en", "xx")
    ]
    rows += [
        ("spam " * 5000, "en"),
        (make_prose(50).replace(" ", "### "), "en"),
        (make_prose(51, 60), "rare"),
        (None, None),
    ]
    return quality.learn_references(
        create_df(spark, rows, "text string, lang string"), common_words=8
    )


def test_references_exclude_low_quality_texts_and_rare_languages(references):
    assert [reference.language for reference in references] == ["en", "xx"]
    counts = Counter(
        word.strip(".").lower()
        for seed in range(40)
        for word in split_words(make_prose(seed))
    )
    english = references[0]
    assert dict(zip(english.common_words, english.word_counts)) == {
        "": 0,
        **dict(counts.most_common(8)),
    }
    assert sum(english.word_counts) + english.other_words == 40 * 200
    assert sum(english.class_counts) == sum(len(make_prose(seed)) for seed in range(40))


def test_base_metrics_match_python_implementation(spark, references):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab #\n\t", k=rng.randrange(400))) for _ in range(100)),
    ]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    texts += [*map(" ".join, boundary_cases), make_prose(1, 30_000) * 14]
    results = by_id(quality.evaluate_quality(documents(spark, texts), references))
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in results] == list(
        map(base_by_loop, texts)
    )
    assert [row["base_failed"] for row in results[-5:-1]] == [True, False, False, True]
    assert not any(row["kept"] for row in results if row["base_failed"])


def test_keeps_prose_in_each_language_and_rejects_low_quality_text(spark, references):
    rng = random.Random(0)
    good_texts = [
        make_prose(seed, n_words, lang)
        for seed in range(100, 130)
        for n_words in (50, 900)
        for lang in ("en", "xx")
    ]
    good_texts.append(make_prose(200) + "\n" + make_prose(201, language="xx"))
    text = make_prose(300)
    bad_texts = [text.upper(), text.replace(" ", "$$$ "), text.replace(" ", " | ")]
    bad_texts.append(" ".join(word for word in split_words(text) if len(word) > 5))
    bad_texts.append(" ".join(map(str, rng.sample(range(10**6), 99))))
    results = by_id(
        quality.evaluate_quality(documents(spark, good_texts + bad_texts), references)
    )
    assert not any(row["base_failed"] for row in results)
    assert [row["kept"] for row in results] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert [row["reference_language"] for row in results[2:4]] == ["en", "xx"]


def test_short_texts_skip_distance_checks(spark, references):
    lenient_rules = quality.QualityRules(min_words=1)
    (row,) = by_id(
        quality.evaluate_quality(
            documents(spark, ["$$$ 123 ###"]), references, lenient_rules
        )
    )
    assert (row["kept"], row["character_distance"], row["word_distance"]) == (
        True,
        None,
        None,
    )


def test_jensen_shannon_distance():
    distances = quality.jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [1, 1]]), np.array([2, 0])
    )
    assert distances.tolist() == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_handles_duplicate_rows_and_column_name_collisions(spark, references):
    docs = with_extra_columns(documents(spark, [make_prose(1)]), "kept", "n_words")
    filtered_df = quality.evaluate_quality(docs.union(docs), references).filter("kept")
    assert [
        (row["n_words"], row["_fields"], row["dotted.name"])
        for row in by_id(filtered_df)
    ] == [(200, "_fields", "dotted.name")] * 2
    plan = get_physical_plan(filtered_df)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("texts", [[], [None, ""], [make_prose(1)]])
def test_only_base_rules_apply_without_references(spark, texts):
    docs = documents(spark, texts).withColumn("lang", lit("en"))
    assert quality.learn_references(docs) == []
    assert [row["kept"] for row in by_id(quality.evaluate_quality(docs, []))] == list(
        map(bool, texts)
    )


def test_invalid_utf8_bytes_count_as_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        lit(b"ab\xff c").cast("string").alias("text")
    )
    assert quality.evaluate_quality(invalid_utf8_df, []).select(
        "n_words", "word_chars"
    ).first() == (2, 4)
