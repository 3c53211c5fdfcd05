"""Quality filtering based on how far a document's character and word distributions are from a language reference.

Each document is summarized by two histograms, one over character classes and one over a language's most common
words. Both are compared with the language's reference using the Jensen-Shannon distance. The first detects symbol
noise and all-caps text; the second detects menus, keyword lists and other text without function words.
"""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
    when,
)

from tapeline.llm.batches import (
    Words,
    as_bytes,
    code_points,
    count_pairs,
    fields,
    map_chunks,
    apply_arrow_udf,
    sanitize_utf8,
)
from tapeline.llm.columns import with_struct_fields
from tapeline.scratch import materialize

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
# Words are lowercased and trimmed of these characters before counting. A punctuation-only word becomes "".
PUNCTUATION = string.punctuation + "¿¡«»“”„‘’–—…•"
# Texts above this symbol-to-word ratio are excluded so that symbol noise does not skew the references.
MAX_SYMBOLS_PER_REFERENCE_WORD = 0.1

_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}
_RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference_language string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Sampling noise alone puts short texts far from any reference. Each distance is therefore checked only from a
    minimum length, and its threshold is relaxed by `noise_allowance` times the divergence expected from sampling.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.33
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's counts of each of `CHARACTER_CLASSES`, punctuation-only words, common words and all other words."""

    language: str
    class_counts: tuple[int, ...]
    common_words: tuple[str, ...]
    word_counts: tuple[int, ...]
    other_words: int


def learn_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 24,
    min_reference_words: int = 1000,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Count characters and words per `lang` over every `text` that passes the base rules and has few symbols.

    A null `lang` is treated as "". A language gets a reference if it has at least `min_reference_words` and is among
    the `max_languages` largest, which bounds the data sent to tasks. Documents in other languages are still evaluated.
    Ties in word frequency are broken alphabetically. Empty input produces no references.
    """
    counts = map_chunks(
        docs.select(
            sanitize_utf8("text").alias("text"), sanitize_utf8("lang").alias("lang")
        ),
        lambda texts, languages: _count_by_language(texts, languages, rules),
        "language string, kind string, item string, count long",
    )
    is_empty_word = (col("kind") == "word") & (col("item") == "")
    rank_window = Window.partitionBy("language", "kind").orderBy(desc("count"), "item")
    top_items = materialize(
        counts.groupBy(
            "language",
            when(is_empty_word, "marks").otherwise(col("kind")).alias("kind"),
            "item",
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= max(common_words, len(CHARACTER_CLASSES)))
    )
    top_languages = (
        top_items.groupBy("language")
        .agg(
            F.sum(when(col("kind") == "total", col("count"))).alias("words"),
            sort_array(collect_list(struct("rank", "kind", "item", "count"))).alias(
                "items"
            ),
        )
        .where(col("words") >= min_reference_words)
        .orderBy(desc("words"), "language")
        .limit(max_languages)
    )
    references = []
    for language, total, items in top_languages.collect():
        classes = {item: count for _, kind, item, count in items if kind == "class"}
        words = {"": sum(count for _, kind, _, count in items if kind == "marks")}
        words |= {
            item: count
            for rank, kind, item, count in items
            if kind == "word" and rank <= common_words
        }
        class_counts = tuple(classes.get(name, 0) for name in CHARACTER_CLASSES)
        references.append(
            LanguageReference(
                language,
                class_counts,
                tuple(words),
                tuple(words.values()),
                total - sum(words.values()),
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag for each `text`, without a shuffle.

    - `n_words`, `word_chars`: number of words, split on ASCII whitespace, and their total length in code points.
    - `n_symbols`: characters in `SYMBOLS`. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated word trigram, including its first occurrence.
    - `base_failed`: the text has too few words or too many repeated words.
    - `reference_language`, `character_distance`, `word_distance`: the best-matching reference, regardless of the row's
      language label, and the distances to it, from 0 to 1. A distance is null if the text is too short to compare.
    - `kept`: the text passes the base rules and both distance checks.

    A null text is treated as empty and fails the base rules. Without references, only the base rules apply. Texts are
    never truncated, duplicate rows are evaluated independently, and ties go to the first reference.
    """
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            lambda texts: _compute_quality_metrics(texts, references, rules),
            _RESULT,
            sanitize_utf8("text"),
        ),
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `counts` and the `reference` histogram."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    return np.sqrt(
        np.clip(_entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2, 0, 1)
    )


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _char_class_index(character: str) -> int:
    category = unicodedata.category(character)
    name = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(
        "space"
        if character in WHITE_SPACE
        else "symbol" if character in SYMBOLS else name
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    char_codes, lengths = code_points(texts)
    class_lookup = np.bincount(char_codes)
    distinct_codes = np.flatnonzero(class_lookup)
    class_lookup[distinct_codes] = [
        _char_class_index(chr(code)) for code in distinct_codes
    ]
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    return count_pairs(
        text_indices, class_lookup[char_codes], (len(texts), len(CHARACTER_CLASSES))
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    codes = words.codes
    text_indices = words.owners
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Factorize bigrams first so that the exact (text, trigram) key fits in 64 bits.
    bigrams, _ = pd.factorize(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams, _ = pd.factorize(bigrams[is_repeated] * vocab_size + codes[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _normalize_vocabulary(words: Words) -> pa.DictionaryArray:
    return pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, PUNCTUATION)
    ).dictionary_encode()


def _count_by_language(
    texts: pa.Array, languages: pa.Array, rules: QualityRules
) -> pa.StructArray:
    words = Words.of(texts)
    labels = languages.dictionary_encode()
    terms = _normalize_vocabulary(words)
    label_ids = labels.indices.to_numpy().astype(np.int64)
    class_counts = _count_char_classes(texts)
    is_eligible = ~_fails_base_rules(words.counts, _count_repeated_words(words), rules)
    is_eligible &= (
        class_counts[:, CHARACTER_CLASSES.index("symbol")]
        <= MAX_SYMBOLS_PER_REFERENCE_WORD * words.counts
    )

    sums = np.zeros((len(labels.dictionary), len(CHARACTER_CLASSES) + 1), np.int64)
    np.add.at(
        sums,
        label_ids[is_eligible],
        np.column_stack([class_counts, words.counts])[is_eligible],
    )
    summed_labels, summed_items = np.nonzero(sums)

    pair_keys = (
        label_ids[words.owners] * len(terms.dictionary)
        + terms.indices.to_numpy()[words.codes]
    )
    pair_keys, counts = np.unique(
        pair_keys[is_eligible[words.owners]], return_counts=True
    )
    word_labels, word_items = np.divmod(pair_keys, len(terms.dictionary))

    items = np.concatenate([summed_items, sums.shape[1] + word_items])
    return fields(
        language=labels.dictionary.take(np.concatenate([summed_labels, word_labels])),
        kind=pa.array(["class"] * len(CHARACTER_CLASSES) + ["total", "word"]).take(
            np.minimum(items, sums.shape[1])
        ),
        item=pa.concat_arrays(
            [pa.array([*CHARACTER_CLASSES, ""], texts.type), terms.dictionary]
        ).take(items),
        count=np.concatenate([sums[summed_labels, summed_items], counts]),
    )


def _compare_to_reference(
    counts: np.ndarray,
    reference: tuple[int, ...],
    threshold: float,
    min_length: int,
    noise_allowance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distance (NaN if the text is too short) and its ratio to the noise-adjusted threshold."""
    lengths = counts.sum(axis=1)
    distances = np.where(
        lengths >= max(min_length, 1),
        jensen_shannon_distance(counts, np.array(reference)),
        np.nan,
    )
    # Expected divergence of a sample of this length drawn from the reference distribution.
    noise = (len(reference) - 1) / (8 * np.log(2) * np.maximum(lengths, 1))
    return distances, np.nan_to_num(distances) / np.sqrt(
        threshold**2 + noise_allowance * noise
    )


def _compute_quality_metrics(
    texts: pa.Array, references: list[LanguageReference], rules: QualityRules
) -> pa.StructArray:
    words = Words.of(texts)
    class_counts = _count_char_classes(texts)
    n_repeated = _count_repeated_words(words)
    base_failed = _fails_base_rules(words.counts, n_repeated, rules)

    vocab = {word: None for reference in references for word in reference.common_words}
    word_to_id = {word: word_id for word_id, word in enumerate(vocab)}
    word_ids = (
        pc.index_in(_normalize_vocabulary(words), pa.array(list(vocab), texts.type))
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    text_indices = words.owners[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]

    best_ratios = np.full(len(texts), np.inf if references else 0.0)
    best_languages = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    for reference in references:
        n_common = len(reference.common_words)
        bin_indices = np.full(len(vocab), n_common)
        bin_indices[[word_to_id[word] for word in reference.common_words]] = np.arange(
            n_common
        )
        histograms = count_pairs(
            text_indices, bin_indices[word_ids], (len(texts), n_common + 1)
        )
        histograms[:, n_common] = words.counts - histograms[:, :n_common].sum(axis=1)
        char_distances, char_ratios = _compare_to_reference(
            class_counts,
            reference.class_counts,
            rules.max_character_distance,
            rules.min_characters_to_compare,
            rules.noise_allowance,
        )
        word_distances, word_ratios = _compare_to_reference(
            histograms,
            (*reference.word_counts, reference.other_words),
            rules.max_word_distance,
            rules.min_words_to_compare,
            rules.noise_allowance,
        )
        max_ratios = np.maximum(char_ratios, word_ratios)
        is_better = max_ratios < best_ratios
        best_ratios[is_better], best_languages[is_better] = (
            max_ratios[is_better],
            reference.language,
        )
        distances[:, is_better] = char_distances[is_better], word_distances[is_better]

    return fields(
        n_words=words.counts,
        word_chars=class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("space")],
        n_symbols=class_counts[:, CHARACTER_CLASSES.index("symbol")],
        n_dup_lines=np.fromiter(map(_count_duplicate_lines, as_bytes(texts)), np.int64),
        n_repeat_words=n_repeated,
        base_failed=base_failed,
        kept=~base_failed & (best_ratios <= 1),
        reference_language=pa.array(best_languages, pa.string()),
        character_distance=pa.array(distances[0], from_pandas=True),
        word_distance=pa.array(distances[1], from_pandas=True),
    )
