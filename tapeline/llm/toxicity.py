"""Score text toxicity using fuzzy lexicon matching and context weighting.

Each hit takes its term's weight at the matched edit distance. The weight is scaled down inside a short quotation
or near a reporting cue, and up near a second-person cue. A logistic regression maps a text's total hit weight, peak
passage weight and weight per 100 words to a probability. Both the lexicon and the regression can be trained on labels.
"""

import math
import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from tapeline.llm.batches import (
    Words,
    as_bytes,
    lengths_to_offsets,
    fields,
    mix64,
    map_chunks,
    apply_arrow_udf,
    sanitize_utf8,
)
from tapeline.llm.columns import with_struct_fields
from tapeline.llm.lexicon import STEM_WILDCARD, MAX_EDITS, MAX_TERM_LETTERS, Lexicon
from tapeline.llm.logistic import TrainingExamples, fit_logistic, sigmoid
from tapeline.operators.joins import join_lookup
from tapeline.scratch import materialize

MAX_TRAINING_ROWS = 50_000
MAX_TERMS = 2_000
STEM_LETTERS = range(4, 9)
# Minimum fraction of toxic occurrences. Stems need a higher one because they also match words unseen in training.
MIN_WORD_PURITY = 0.5
MIN_STEM_PURITY = 0.8

QUOTATION_MARKS = '"“”„«»'
# Symbols used to mask a letter inside a word.
MASKING_SYMBOLS = "*@$!#"
# Cue words in English, German, French and Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "calling",
        "quoted",
        "word",
        "term",
        "slur",
        "insult",
    ),
    *(
        "sagte",
        "schrieb",
        "nannte",
        "wort",
        "dit",
        "écrit",
        "mot",
        "dijo",
        "escribió",
        "llamó",
        "palabra",
    ),
)
ADDRESSING_WORDS = (
    "you",
    "your",
    "yourself",
    "bist",
    "dich",
    "seid",
    "toi",
    "vous",
    "eres",
    "sois",
    "tú",
)

# Default weight at each edit distance, relative to an exact match. Training may lower these per term.
_SPELLING_WEIGHTS = (1.0, 0.8, 0.6)
_FEATURES = ("hit_weight", "peak_weight", "weight_per_100_words")
_REPEATED_LETTER = re.compile(r"(?<=.)([^\W\d])\1{2,}")


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to a hit's weight based on its context. Distances are in words."""

    quoted: float = 0.25
    reported: float = 0.4
    addressed: float = 1.5
    cue_distance: int = 4
    longest_quotation: int = 30
    passage: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase terms with a weight per edit distance, and a logistic regression on log1p-transformed features."""

    terms: Mapping[str, tuple[float, ...]] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (2.0, 2.0, 1.0)
    intercept: float = -4.0
    context: ContextWeights = ContextWeights()

    @classmethod
    def from_terms(
        cls, weights: Mapping[str, float], context: ContextWeights = ContextWeights()
    ) -> "ToxicityModel":
        """Build a model from curated terms, where a clearly abusive term has weight 1 and `stem*` is a prefix match."""
        weighted_terms = zip(
            _normalize_spellings(pa.array(list(weights), pa.string())).to_pylist(),
            weights.values(),
        )
        terms = {
            term: tuple(weight * factor for factor in _SPELLING_WEIGHTS)
            for term, weight in weighted_terms
        }
        return cls(terms, context=context)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 based only on `text`, a `predicted` label (score >= 0.5) and diagnostic columns.

    The diagnostics are `n_hits`, its subsets `n_misspelled` and `n_quoted`, and the features `hit_weight`,
    `peak_weight` and `weight_per_100_words`. Null or empty text has no hits and gets the lowest score. Text is never
    truncated, duplicate rows are scored independently, and no shuffle is needed.
    """
    lexicon = Lexicon(list(model.terms))
    weights = np.array(list(model.terms.values())).reshape(-1, MAX_EDITS + 1)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features = _extract_features(_tokens(texts), lexicon, weights, model.context)
        scores = sigmoid(
            model.intercept
            + model.coefficients @ np.log1p([features[name] for name in _FEATURES])
        )
        return fields(
            score=scores, predicted=(scores >= 0.5).astype(np.int32), **features
        )

    feature_schema = ", ".join(f"{name} double" for name in _FEATURES)
    schema = f"score double, predicted int, n_hits long, n_misspelled long, n_quoted long, {feature_schema}"
    return with_struct_fields(
        docs, apply_arrow_udf(score_batch, schema, sanitize_utf8("text"))
    )


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    min_llr: float = 8.0,
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `max_rows` labelled ids are sampled by hash. Null labels are dropped, and an id with conflicting labels
    counts as toxic. A word becomes a term if it occurs mostly in toxic documents, with a log-likelihood ratio of at
    least `min_llr` against the base rate. Stems qualify in the same way on the pooled counts of their words,
    excluding the largest toxic count. The top `max_terms` are kept. If either class has no examples, the model
    classifies everything as non-toxic.
    """
    sampled_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = materialize(
        join_lookup(
            docs.select("doc_id", sanitize_utf8("text").alias("text")),
            sampled_labels,
            ["doc_id"],
        )
    )
    doc_freqs = materialize(_document_frequencies(examples))
    terms = _select_terms(doc_freqs, max_terms, min_llr)
    if not terms:
        return ToxicityModel(context=context)
    return _calibrate(
        ToxicityModel(_weigh_spellings(terms, doc_freqs), context=context), examples
    )


def _tokens(texts: pa.Array) -> Words:
    """Split texts into normalized words without punctuation. Each quotation mark becomes a separate `"` token."""
    spaced = pc.replace_substring_regex(texts, f"[{QUOTATION_MARKS}]", ' " ')
    words = Words.of(
        pc.replace_substring_regex(
            spaced, rf'[^\pL\pN\pM\p{{Cf}} "{MASKING_SYMBOLS}]+ ?', " "
        )
    )
    normalized = pc.ascii_trim(
        _normalize_spellings(words.vocabulary), MASKING_SYMBOLS
    ).dictionary_encode()
    return replace(
        words,
        vocabulary=normalized.dictionary,
        codes=normalized.indices.to_numpy()[words.codes],
    )


def _normalize_spellings(words: pa.Array) -> pa.Array:
    """Normalize obfuscated spellings that would exceed a term's maximum edit distance.

    Remove invisible characters, apply NFKC normalization (full-width and styled letters, accents), convert to
    lowercase, and collapse runs of three or more identical letters inside a word to two.
    """
    lines = "\n".join(
        pc.replace_substring_regex(words, r"\p{Cf}+", "").to_numpy(zero_copy_only=False)
    )
    normalized = _REPEATED_LETTER.sub(
        r"\1\1", unicodedata.normalize("NFKC", lines).lower()
    )
    return pa.array(normalized.split("\n")[: len(words)], words.type)


def _extract_features(
    words: Words, lexicon: Lexicon, weights: np.ndarray, context: ContextWeights
) -> dict[str, np.ndarray]:
    term_ids, distances = lexicon.nearest(words.vocabulary)
    word_weights = np.zeros(len(term_ids))
    word_weights[term_ids >= 0] = weights[
        term_ids[term_ids >= 0], distances[term_ids >= 0]
    ]
    hits = np.flatnonzero((word_weights > 0)[words.codes])
    text_indices = words.owners[hits]
    text_offsets = lengths_to_offsets(words.counts)
    starts = text_offsets[text_indices]
    ends = text_offsets[text_indices + 1]

    def find_positions(cues: tuple[str, ...]) -> np.ndarray:
        is_cue = pc.is_in(words.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(is_cue[words.codes])

    def is_near(
        cues: tuple[str, ...], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        window = np.maximum(left - context.cue_distance, starts), np.minimum(
            right + context.cue_distance + 1, ends
        )
        cues_before_start, cues_before_end = np.searchsorted(
            find_positions(cues), window
        )
        return cues_before_end > cues_before_start

    quote_positions = np.append(find_positions(('"',)), len(words.codes))
    next_quote = np.searchsorted(quote_positions, hits)
    opening = quote_positions[next_quote - 1]
    closing = quote_positions[next_quote]
    is_quoted = (next_quote - np.searchsorted(quote_positions, starts)) % 2 == 1
    is_quoted &= (closing < ends) & (closing - opening - 1 <= context.longest_quotation)
    is_reported = is_near(
        REPORTING_WORDS,
        np.where(is_quoted, opening, hits),
        np.where(is_quoted, closing, hits),
    )
    is_addressed = is_near(ADDRESSING_WORDS, hits, hits) & ~is_quoted
    hit_weights = word_weights[words.codes[hits]] * np.where(
        is_quoted, context.quoted, 1
    )
    hit_weights *= np.select(
        [is_addressed, is_reported], [context.addressed, context.reported], 1
    )

    text_count = len(words.counts)
    prefix_sums = np.append(0, np.cumsum(np.rint(hit_weights * 2**20)))
    peaks = np.zeros(text_count)
    passage_ends = np.searchsorted(hits, np.minimum(hits + context.passage, ends))
    np.maximum.at(
        peaks, text_indices, (prefix_sums[passage_ends] - prefix_sums[:-1]) / 2**20
    )
    totals = np.bincount(text_indices, hit_weights, text_count).astype(float)
    return {
        "n_hits": np.bincount(text_indices, minlength=text_count),
        "n_misspelled": np.bincount(
            text_indices[distances[words.codes[hits]] > 0], minlength=text_count
        ),
        "n_quoted": np.bincount(text_indices[is_quoted], minlength=text_count),
        **dict(
            zip(_FEATURES, (totals, peaks, 100 * totals / np.maximum(words.counts, 1)))
        ),
    }


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the `clean` documents and the independent `toxic` documents that contain each `word`.

    Duplicates of one toxic text would make all its rare words look abusive. A word has the same neighbours in every
    duplicate, so the toxic count is the effective number of distinct neighbourhoods.
    """

    def count_occurrences(texts: pa.Array, is_toxic: pa.Array) -> pa.StructArray:
        words = _tokens(texts)
        _, first_positions = np.unique(
            words.owners * len(words.vocabulary) + words.codes, return_index=True
        )
        in_toxic = is_toxic.to_numpy(zero_copy_only=False)[
            words.owners[first_positions]
        ]
        clean_codes, clean_counts = np.unique(
            words.codes[first_positions[~in_toxic]], return_counts=True
        )
        toxic_positions = first_positions[in_toxic]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
        )
        text_offsets = lengths_to_offsets(words.counts)
        text_indices = words.owners[toxic_positions]
        prev_hashes = hashes[
            words.codes[np.maximum(toxic_positions - 1, text_offsets[text_indices])]
        ]
        next_hashes = hashes[
            words.codes[
                np.minimum(toxic_positions + 1, text_offsets[text_indices + 1] - 1)
            ]
        ]
        neighbourhoods = (mix64(mix64(prev_hashes) + next_hashes) >> 48).astype(
            np.int32
        )
        return fields(
            word=words.vocabulary.take(
                np.concatenate([clean_codes, words.codes[toxic_positions]])
            ),
            neighbourhood=np.concatenate(
                [np.full(len(clean_codes), -1, np.int32), neighbourhoods]
            ),
            count=np.concatenate(
                [clean_counts, np.ones(len(toxic_positions), np.int64)]
            ),
        )

    count = col("count").cast("double")
    is_clean = col("neighbourhood") < 0
    toxic = when(~is_clean, count)
    return (
        map_chunks(
            examples.select("text", "is_toxic"),
            count_occurrences,
            "word string, neighbourhood int, count long",
        )
        .filter(F.length("word").between(1, MAX_TERM_LETTERS))
        .groupBy("word", "neighbourhood")
        .agg(F.sum("count").alias("count"))
        .groupBy("word")
        .agg(
            F.sum(when(is_clean, count)).alias("clean"),
            (F.sum(toxic) ** 2 / F.sum(toxic * toxic)).alias("toxic"),
        )
        .fillna(0.0)
    )


def _select_terms(
    doc_freqs: DataFrame, max_terms: int, min_llr: float
) -> dict[str, float]:
    """Return terms by descending log-likelihood ratio, each with a conservative estimate of P(toxic | term)."""
    total_toxic, total_clean = doc_freqs.agg(
        F.sum(F.round("toxic")), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic = col("toxic")
    clean = col("clean")

    def compute_class_llr(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * (log(count / (toxic + clean)) - math.log(expected_rate))
        ).otherwise(0.0)

    llr = F.round(
        compute_class_llr(toxic, base_rate) + compute_class_llr(clean, 1 - base_rate), 6
    )
    prefixes = [
        when(F.length("word") >= length, F.left("word", lit(length)))
        for length in STEM_LETTERS
    ]
    stems = (
        doc_freqs.withColumn("stem", explode(array_compact(array(*prefixes))))
        .groupBy(concat("stem", lit(STEM_WILDCARD)).alias("word"))
        .agg(F.sum(clean).alias("clean"), (F.sum(toxic) - F.max(toxic)).alias("toxic"))
    )
    min_purity = when(col("word").endswith(STEM_WILDCARD), MIN_STEM_PURITY).otherwise(
        MIN_WORD_PURITY
    )
    top_terms = (
        doc_freqs.unionByName(stems)
        .filter(
            (toxic > greatest(min_purity, lit(base_rate)) * (toxic + clean))
            & (llr >= min_llr)
        )
        .orderBy(llr.desc(), "word")
        .limit(max_terms)
    )
    return dict(
        top_terms.select(
            "word", F.round((toxic - 1) / (toxic + clean + 2), 6)
        ).collect()
    )


def _weigh_spellings(
    terms: dict[str, float], doc_freqs: DataFrame
) -> dict[str, tuple[float, ...]]:
    """Compute each term's weight per edit distance, zeroing distances whose matches are mostly in clean documents."""
    lexicon = Lexicon(list(terms))

    def match_terms(words: pa.Array) -> pa.StructArray:
        term_ids, distances = lexicon.nearest(words)
        return fields(term=term_ids, distance=distances)

    fuzzy_match_stats = (
        with_struct_fields(
            doc_freqs,
            apply_arrow_udf(match_terms, "term long, distance long", col("word")),
        )
        .filter(col("distance") > 0)
        .groupBy("term", "distance")
        .agg((F.sum("toxic") + 1) / (F.sum("toxic") + F.sum("clean") + 1))
    )
    weights = np.outer(list(terms.values()), _SPELLING_WEIGHTS)
    for term_id, distance, toxic_rate in fuzzy_match_stats.collect():
        weights[term_id, distance] *= max(0, round(2 * toxic_rate - 1, 6))
    return dict(zip(terms, map(tuple, np.minimum.accumulate(weights, axis=1).tolist())))


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    doc_features = (
        score_toxicity(examples, model)
        .groupBy("doc_id", "is_toxic")
        .max(*_FEATURES)
        .drop("doc_id")
    )
    table = np.array(sorted(doc_features.collect()), float)
    features = np.log1p(table[:, 1:])
    rows, columns = np.nonzero(features)
    # Constrain coefficients to be non-negative so that more abuse never lowers a score.
    coefficients, intercept = fit_logistic(
        TrainingExamples(rows, columns, features[rows, columns], table[:, 0]),
        len(_FEATURES),
        1e-4,
        non_negative=True,
    )
    return replace(
        model, coefficients=tuple(coefficients.tolist()), intercept=intercept
    )
