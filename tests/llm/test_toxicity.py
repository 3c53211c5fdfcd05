"""Tests for toxicity scoring on synthetic texts containing invented insults and deliberate misspellings."""

import random

import pyarrow as pa
import pytest

from tapeline.llm.lexicon import Lexicon, allowed_edits
from tapeline.llm.toxicity import (
    ToxicityModel,
    train_toxicity_classifier,
    score_toxicity,
)
from tests.builders import create_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_prose,
    with_extra_columns,
    split_words,
)

INSULTS = ("blorg", "zwibble", "quaxnozzle", "jyx")
MODEL = ToxicityModel.from_terms(dict.fromkeys(INSULTS, 1.0))
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, start=1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = split_words(make_prose(seed))
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def scored(spark, texts, model=MODEL) -> list[dict]:
    return by_id(score_toxicity(documents(spark, texts).coalesce(1), model))


@pytest.mark.parametrize("term_count", [0, 1, 60])
def test_lexicon_lookup_matches_brute_force_edit_distance(term_count):
    rng = random.Random(term_count)
    lengths = rng.choices([1, 4, 5, 8, 9, 28], k=term_count)
    terms = list(
        dict.fromkeys("".join(rng.choices("abé", k=length)) for length in lengths)
    )
    words = ["", "x" * 100, *terms]
    for _ in range(600):
        word = rng.choice(words[-100:])[:40]
        pos = rng.randint(0, len(word))
        words.append(
            word[:pos]
            + rng.choice(["", "a", "é", "🪙"])
            + word[pos + rng.randrange(2) :]
        )

    def find_nearest_term(word: str) -> tuple[int, int]:
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        return min(
            (
                pair
                for pair in distances
                if pair[0] <= allowed_edits(len(terms[pair[1]]))
            ),
            default=(0, -1),
        )

    term_indices, distances = Lexicon(terms).nearest(pa.array(words))
    assert list(zip(distances.tolist(), term_indices.tolist())) == list(
        map(find_nearest_term, words)
    )


def test_stem_matches_words_by_exact_prefix():
    words = [
        "blo",
        "blor",
        "blorg",
        "blorgs",
        "blorgishness",
        "blurg",
        "blurgs",
        "unblorg",
        "jyxy",
    ]
    term_indices, distances = Lexicon(["blorg", "blorg*", "jyx*"]).nearest(
        pa.array(words)
    )
    assert term_indices.tolist() == [-1, 0, 0, 1, 1, 0, -1, -1, 2]
    assert distances.tolist() == [0, 1, 0, 0, 0, 1, 0, 0, 0]


def test_detects_misspelled_and_masked_terms(spark):
    hits = [
        "BLORG!",
        "a,blorg.b",
        "bl0rg",
        "zw*bble",
        "zwible",
        "quaxxnozle",
        "###jyx###",
    ]
    misses = ["blurk", "jyk", "zwibbleless", "qwaxnosle"]
    results = scored(spark, hits + misses)
    assert [row["n_hits"] for row in results] == [1] * len(hits) + [0] * len(misses)
    assert [row["n_misspelled"] for row in results[: len(hits)]] == [
        0,
        0,
        1,
        1,
        1,
        1,
        0,
    ]


def test_detects_obfuscated_terms(spark):
    model = ToxicityModel.from_terms(
        {"ZWIBBLE": 1.0, "jy\N{COMBINING ACUTE ACCENT}x": 1.0, "qqq": 1.0}
    )
    hits = [
        "ｚｗｉｂｂｌｅ",
        "𝐙𝐖𝐈𝐁𝐁𝐋𝐄",
        "zw\N{ZERO WIDTH SPACE}ib\N{SOFT HYPHEN}ble",
        "zwibBbbbleeeee",
        "jýx",
        "qqqqq",
    ]
    misses = ["qq", "jyx", "\N{ZERO WIDTH SPACE}", "\N{COMBINING ACUTE ACCENT}"]
    assert [row["n_hits"] for row in scored(spark, hits + misses, model)] == [1] * len(
        hits
    ) + [0] * len(misses)
    assert [
        row["n_hits"] for row in scored(spark, [""], ToxicityModel.from_terms({}))
    ] == [0]


def test_distinguishes_quotation_from_direct_abuse(spark):
    remarks = [
        "you blorg",
        "what a blorg",
        "they wrote blorg",
        "the «blorg» sign",
        'they said "you big old blorg"',
    ]
    results = scored(
        spark,
        [f"{make_prose(1, 60)} {remark} {make_prose(2, 60)}" for remark in remarks],
    )
    assert [row["hit_weight"] for row in results] == pytest.approx(
        [1.5, 1, 0.4, 0.25, 0.1]
    )
    assert [row["n_quoted"] for row in results] == [0, 0, 0, 1, 1]
    assert (results[0]["predicted"], results[-1]["predicted"]) == (1, 0)


def test_hit_weight_ignores_adjacent_documents_and_unrelated_quotes(spark):
    texts = [
        'they said "',
        "blorg",
        '" you',
        '" blorg',
        '"a" blorg "b"',
        f'"{make_prose(1, 20)} blorg {make_prose(2, 20)}"',
    ]
    assert [row["hit_weight"] for row in scored(spark, texts)] == [0, 1, 0, 1, 1, 1]


def test_detects_toxic_passage_at_end_of_long_text(spark):
    (row,) = scored(spark, ["blorg " + make_prose(1, 1000) * 500 + " jyx zwibble jyx"])
    assert (row["hit_weight"], row["peak_weight"], row["predicted"]) == (4, 3, 1)


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(spark):
    docs = with_extra_columns(
        create_df(
            spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], DOCUMENT_SCHEMA
        ),
        "score",
        "predicted",
    )
    results = by_id(score_toxicity(docs, MODEL))
    assert len(results) == 2 * len(EDGE_CASE_TEXTS)
    assert {
        (0 < row["score"] < 0.5, row["predicted"], row["_fields"]) for row in results
    } == {(True, 0, "_fields")}
    assert scored(spark, []) == []


def test_model_learns_injected_terms_and_generalizes_to_unseen_texts(spark):
    rng = random.Random(0)
    texts = [
        make_toxic_text(seed, rng.choices(INSULTS, k=4) * (seed % 5 == 0))
        for seed in range(300)
    ]
    # Duplicating a toxic text must not cause its rare words to be learned as terms.
    texts += [texts[0]] * 30
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(330)]
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (9999, 1)]
    model = train_toxicity_classifier(
        with_extra_columns(documents(spark, texts), "toxic", "is_toxic"),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert set(model.terms) == set(INSULTS)

    unseen_texts = [
        make_toxic_text(seed, ["blorg", "zwibbl", "quaxnozle", "jyx"] * (seed % 2))
        for seed in range(400, 440)
    ]
    assert [row["predicted"] for row in scored(spark, unseen_texts, model)] == [
        0,
        1,
    ] * 20


def test_model_learns_shared_stem_from_words_seen_once(spark):
    texts = [
        make_toxic_text(seed, [f"zyxq{seed}{suffix}" for suffix in "abc"] * (seed < 4))
        for seed in range(40)
    ]
    model = train_toxicity_classifier(
        documents(spark, texts),
        create_df(spark, [(n, int(n < 4)) for n in range(40)], LABEL_SCHEMA),
    )
    assert list(model.terms) == ["zyxq*"]
    assert (
        scored(spark, [make_toxic_text(99, ["zyxqish", "zyxqer", "zyxq"])], model)[0][
            "predicted"
        ]
        == 1
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    model = train_toxicity_classifier(
        documents(spark, ["blorg", None]), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert [row["predicted"] for row in scored(spark, ["blorg", None], model)] == [0, 0]
