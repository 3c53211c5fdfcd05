"""Tests for tiled correlations and large-star/small-star clustering, checked against pandas and pure Python."""

import random
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from tapeline.operators.components import connected_components
from tapeline.operators.correlation import (
    compute_pairwise_correlations,
    cluster_symbols,
)
from tests.builders import at, create_df
from tests.comparison import assert_same_rows

RETURNS_SCHEMA = "minute timestamp, symbol string, log_return double"


@pytest.mark.parametrize("tile_symbols", [512, 3])
def test_correlations_use_pairwise_complete_observations(spark, tile_symbols):
    rng = np.random.default_rng(0)
    returns_pdf = pd.DataFrame(
        rng.normal(0, 0.01, (60, 9)),
        [at(7200 * n) for n in range(60)],
        list("abcdefgＡ🪙"),
    )
    returns_pdf["a"] += returns_pdf["b"]
    returns_pdf = returns_pdf.mask(
        rng.random(returns_pdf.shape) < np.linspace(0, 0.7, 9)
    )
    # Make `c` constant only where `f` is non-null, so it has zero variance over their overlap.
    returns_pdf.loc[returns_pdf["f"].notna(), "c"] = 0.1
    expected = []
    for left, right in combinations(returns_pdf.columns, 2):
        overlap_pdf = returns_pdf[[left, right]].dropna()
        if len(overlap_pdf) >= 10:
            has_variance = overlap_pdf.nunique().min() > 1
            expected.append(
                (
                    left,
                    right,
                    len(overlap_pdf),
                    (
                        overlap_pdf[left].corr(overlap_pdf[right])
                        if has_variance
                        else None
                    ),
                )
            )

    returns_df = create_df(
        spark,
        [(*key, value) for key, value in returns_pdf.stack().items()],
        RETURNS_SCHEMA,
    )
    assert_same_rows(
        compute_pairwise_correlations(returns_df, tile_symbols=tile_symbols), expected
    )


def test_connected_components_on_long_chain_and_sparse_graph(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(60), 60))) + [
        tuple(rng.sample(range(100, 200), 2)) for _ in range(55)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [(node, min(component)) for node, component in component_by_node.items()]
    assert_same_rows(
        connected_components(create_df(spark, edges + edges[:5], "a long, b long")),
        expected,
    )


def test_clusters_are_transitive_and_include_isolated_symbols(spark):
    pairs = [
        ("a", "c", 0.6),
        ("b", "c", 0.9),
        ("a", "b", 0.1),
        ("c", "d", 0.59),
        ("a", "e", None),
    ]
    correlations_df = create_df(
        spark, pairs, "symbol_a string, symbol_b string, correlation double"
    )
    clusters_df = cluster_symbols(
        create_df(spark, [(symbol,) for symbol in "abcde"], "symbol string"),
        correlations_df,
    )
    expected = [
        ("a", "a", 3, 1),
        ("b", "a", 3, 1),
        ("c", "a", 3, 2),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]
    assert_same_rows(clusters_df, expected)
