"""Classify URLs with explicit rules, falling back to a logistic regression on hashed character n-grams.

Parsing, features, rules and scores are built-in expressions, so filtering a table is one scan without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeline.functions.columns import ColumnOrName
from tapeline.llm.columns import (
    ascii_lower,
    nested_literal,
    let,
    null_to_empty,
    with_struct_fields,
)
from tapeline.llm.logistic import TrainingExamples, fit_logistic

NGRAM_SIZES = (3, 4, 5)
FEATURES = 2**16
MAX_TRAINING_ROWS = 20_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket. Its fixed size lets it be embedded in the plan."""

    weights: tuple[float, ...]
    intercept: float

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        weights = nested_literal(list(self.weights), "array<double>")

        def compute_logit(features: Column) -> Column:
            total = aggregate(
                features, lit(0.0), lambda acc, feature: acc + weights[feature]
            )
            return total / sqrt(greatest(F.size(features), lit(1)))

        host_logit, path_logit = (
            let(features, compute_logit)
            for features in _hashed_ngram_features(host, path, len(self.weights))
        )
        return 1 / (1 + exp(-(self.intercept + host_logit + path_logit)))


def host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host runs from the first `://` to `/`, `?` or `#`, and the path is the remainder up to `?` or `#`.
    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return ascii_lower(host), path


def train_url_model(
    labelled_urls: DataFrame,
    num_features: int = FEATURES,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 1e-5,
) -> UrlModel:
    """Train a model on `url` and `blocked`, using at most `max_rows` distinct rows sampled by hash.

    Unlabelled rows are dropped. With no training rows, the model allows every URL.
    """
    sampled_urls = (
        labelled_urls.select(
            null_to_empty("url").alias("url"), col("blocked").cast("int")
        )
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_rows)
    )
    rows = sampled_urls.select(
        "blocked", *_hashed_ngram_features(*host_and_path("url"), num_features)
    ).collect()
    if not rows:
        return UrlModel((0.0,), -1.0)
    feature_indices = [
        np.array(indices, np.int64)
        for _, *url_features in rows
        for indices in url_features
    ]
    sizes = np.array([len(indices) for indices in feature_indices])
    examples = TrainingExamples(
        rows=np.repeat(np.arange(len(feature_indices)) // 2, sizes),
        columns=np.concatenate(feature_indices),
        values=1 / np.sqrt(np.repeat(sizes, sizes)),
        labels=np.array([row.blocked for row in rows]),
    )
    weights, intercept = fit_logistic(examples, num_features, penalty)
    return UrlModel(tuple(weights.round(4).tolist()), intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the model's `score`, the `rule` that matches `url`, if any, and the `verdict`.

    The matching rule with the longest host plus path takes precedence, and block rules win ties. Every row is
    checked against every rule, so this scales to a few hundred rules. If none matches, a score of at least
    `threshold` blocks the URL. A null or malformed URL has an empty host and path and is scored on the intercept
    alone. URLs are never truncated, and duplicate rows are classified independently.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    def build_result(rule: Column, score: Column) -> Column:
        verdict = coalesce(
            rule["verdict"], when(score >= threshold, "block").otherwise("allow")
        )
        return struct(
            concat(rule["host"], rule["path"]).alias("rule"),
            verdict.alias("verdict"),
            score.alias("score"),
        )

    rules_array = nested_literal(
        [asdict(rule) for rule in sorted_rules],
        "array<struct<verdict string, host string, path string>>",
    )
    matched_rule = get(F.filter(rules_array, matches_url), 0)
    return with_struct_fields(
        pages.withColumns(dict(zip(("host", "path"), host_and_path("url")))),
        let(
            matched_rule,
            lambda rule: let(
                model.score(host, path), lambda score: build_result(rule, score)
            ),
        ),
    )


def _hashed_ngram_features(
    host: Column, path: Column, num_features: int
) -> tuple[Column, Column]:
    """Return the distinct hashed n-grams of the host and of the path. The two overlap only on hash collisions."""

    def hash_ngrams(salt: str, part: Column) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."))
                for size in NGRAM_SIZES
            )
        )
        return array_distinct(
            transform(
                ngrams, lambda ngram: pmod(F.hash(lit(salt), ngram), lit(num_features))
            )
        )

    return hash_ngrams("host", host), hash_ngrams("path", lower(path))
