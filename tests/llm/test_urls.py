"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest

from tapeline.llm.logistic import TrainingExamples, fit_logistic, sigmoid
from tapeline.llm.urls import UrlModel, UrlRule, classify_urls, train_url_model
from tests.builders import create_df
from tests.llm.texts import by_id, with_extra_columns
from tests.plans import get_physical_plan

LABELLED_URL_SCHEMA = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel((0.0,), 5.0)


def collect_url_verdicts(spark, urls, model=BLOCK_ALL_MODEL, rules=()) -> list[dict]:
    pages = with_extra_columns(
        create_df(spark, list(enumerate(urls)), "page_id long, url string"),
        "host",
        "verdict",
    )
    return by_id(classify_urls(pages, model, rules), "page_id")


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        subdomain, path = (
            "".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(2)
        )
        subdomain = subdomain + "-jackpot" * (i % 6 == 0)
        path = path + "-warez" * (i % 6 == 1)
        rows.append((f"https://{subdomain}.example.org/{path}", i % 6 < 2))
    return rows


def test_parses_hosts_and_paths(spark):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.com/a": ("", ""),
        "HTTP://WWW.Éxample.COM/A/b?x=/y#z": ("www.Éxample.com", "/A/b"),
        "x://me@host:80?next=http://other/": ("me@host:80", ""),
        "a?b://c#d/e": ("c", ""),
        ":///line\nbreak": ("", "/line\nbreak"),
        "x://h/" + "🪙a" * 100_000: ("h", "/" + "🪙a" * 100_000),
    }
    assert [
        (row["host"], row["path"])
        for row in collect_url_verdicts(spark, [*expected] * 2)
    ] == [*expected.values()] * 2
    assert collect_url_verdicts(spark, []) == []


def test_longest_matching_rule_overrides_model(spark):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "a.com", "/en/"),
        UrlRule("allow", "www.a.com", "/en/"),
    ]
    rules += [UrlRule("allow", "b.org", "/"), UrlRule("block", "org", "/xy")]
    expected = {
        "x://a.com/en/1": ("a.com/en/", "block"),
        "x://m.a.com/en/": ("a.com/en/", "block"),
        "x://x.WWW.a.com/en/1": ("www.a.com/en/", "allow"),
        "x://aa.com/en/1": ("com/", "allow"),
        "x://a.com/EN/1": ("com/", "allow"),
        "x://b.org/xyz": ("org/xy", "block"),
        "x://a.com": (None, "block"),
        "x://telecom/": (None, "block"),
    }
    assert [
        (row["rule"], row["verdict"])
        for row in collect_url_verdicts(spark, expected, rules=rules)
    ] == [*expected.values()]


def test_model_learns_host_and_path_features_and_generalizes_to_unseen_urls(spark):
    training_df = create_df(
        spark,
        [*make_labelled_urls(0, 600), (None, False), ("x://unlabelled/", None)],
        LABELLED_URL_SCHEMA,
    )
    model, (urls, blocked) = train_url_model(training_df, max_rows=500), zip(
        *make_labelled_urls(1, 300)
    )
    assert [
        row["verdict"] == "block"
        for row in collect_url_verdicts(spark, [*urls, None], model)
    ] == [*blocked, False]
    assert model == train_url_model(training_df.repartition(3), max_rows=500)
    plan = get_physical_plan(classify_urls(training_df, model))
    assert "Python" not in plan and "Exchange" not in plan


def test_model_trained_without_labels_allows_all_urls(spark):
    assert (
        collect_url_verdicts(
            spark,
            ["x://jackpot/"],
            train_url_model(create_df(spark, [], LABELLED_URL_SCHEMA)),
        )[0]["verdict"]
        == "allow"
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)
    examples = TrainingExamples(*np.nonzero(features), features.ravel(), labels)
    weights, intercept = fit_logistic(examples, 2, penalty=0)
    assert [*weights, intercept] == pytest.approx([2, -1, 0.5], abs=0.06)
    assert fit_logistic(examples, 2, penalty=0, non_negative=True)[0][1] == 0
