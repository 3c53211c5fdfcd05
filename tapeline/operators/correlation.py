"""Pairwise return correlations and correlation-based clustering of symbols.

A self-join on minute would emit every symbol pair for every minute. Instead, the minute-by-symbol matrix
is split into tiles of bounded size, and each tile's pairwise moments are computed by matrix multiplication.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tapeline.functions.times import DAY, bucket_number
from tapeline.operators.components import connected_components
from tapeline.scratch import materialize

TILE_SYMBOLS = 512
TILE_SPAN = 2 * DAY

# A centred sum of squares below this fraction of the raw sum is rounding error, so the returns are treated as constant.
_NOISE_TOLERANCE = 1e-13

_MOMENT_SCHEMA = (
    "symbol_a string, symbol_b string, minutes long, mean_a double, mean_b double, "
    "squares_a double, squares_b double, noise_a double, noise_b double, products double"
)


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute the count, means and centred sums over the shared minutes of each symbol pair assigned to this tile."""
    pivoted = tile.pivot(index="minute", columns="symbol", values="log_return")
    symbols = pivoted.columns.to_numpy()
    valid_mask = pivoted.notna().to_numpy(dtype=float)
    medians = pivoted.median().to_numpy()
    centred = np.nan_to_num(pivoted.to_numpy() - medians)

    counts = valid_mask.T @ valid_mask
    sums = centred.T @ valid_mask
    raw_squares = (centred**2).T @ valid_mask
    raw_products = centred.T @ centred
    means = sums / np.maximum(counts, 1)
    squares = raw_squares - sums * means

    # Off-diagonal tiles emit only cross-group pairs; within-group pairs come from each group's diagonal tile.
    group_ids = tile.groupby("symbol")["group"].first().to_numpy()
    is_diagonal_tile = tile["group"].iat[0] == tile["partner"].iat[0]
    a, b = np.nonzero(
        np.triu(counts, 1) * (is_diagonal_tile | (group_ids[:, None] != group_ids))
    )
    return pd.DataFrame(
        {
            "symbol_a": symbols[a],
            "symbol_b": symbols[b],
            "minutes": counts[a, b].astype("int64"),
            "mean_a": medians[a] + means[a, b],
            "mean_b": medians[b] + means[b, a],
            "squares_a": squares[a, b],
            "squares_b": squares[b, a],
            "noise_a": _NOISE_TOLERANCE * raw_squares[a, b],
            "noise_b": _NOISE_TOLERANCE * raw_squares[b, a],
            "products": raw_products[a, b] - sums[a, b] * means[b, a],
        }
    )


def compute_pairwise_correlations(
    returns: DataFrame, min_minutes: int = 10, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over the minutes in which both have a return.

    Pairs with fewer than `min_minutes` shared minutes are omitted. The correlation is null for constant returns.
    """
    returns = materialize(returns.select("symbol", "minute", "log_return"))
    num_groups = max(
        1,
        math.ceil(
            returns.agg(approx_count_distinct("symbol")).first()[0] / tile_symbols
        ),
    )
    moments = (
        returns.select(
            "symbol",
            "log_return",
            unix_seconds("minute").alias("minute"),
            bucket_number("minute", TILE_SPAN).alias("period"),
            pmod(xxhash64("symbol"), lit(num_groups)).alias("group"),
            explode(sequence(lit(0), lit(num_groups - 1))).alias("partner"),
        )
        .groupBy("period", least("group", "partner"), greatest("group", "partner"))
        .applyInPandas(_compute_tile_moments, _MOMENT_SCHEMA)
    )

    # Merge the per-tile moments using the parallel variance formula of Chan, Golub and LeVeque.
    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    offsets = {
        f"offset_{suffix}": col(f"mean_{suffix}")
        - F.min(f"mean_{suffix}").over(pair_window)
        for suffix in "ab"
    }

    def merge_moments(moment_col: str, left: str, right: str) -> Column:
        count = col("minutes")
        x = col(f"offset_{left}")
        y = col(f"offset_{right}")
        between_tiles = F.sum(count * x * y) - F.sum(count * x) * F.sum(
            count * y
        ) / F.sum(count)
        return F.sum(moment_col) + between_tiles

    squares_a = merge_moments("squares_a", "a", "a")
    squares_b = merge_moments("squares_b", "b", "b")
    both_have_variance = (squares_a > F.sum("noise_a")) & (squares_b > F.sum("noise_b"))
    pearson = merge_moments("products", "a", "b") / (sqrt(squares_a) * sqrt(squares_b))
    return (
        moments.withColumns(offsets)
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum("minutes").alias("shared_minutes"),
            when(
                both_have_variance, greatest(lit(-1.0), least(lit(1.0), pearson))
            ).alias("correlation"),
        )
        .where(col("shared_minutes") >= min_minutes)
    )


def cluster_symbols(
    symbols: DataFrame, correlations: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Cluster `symbols` into connected components, using correlations of at least `threshold` as edges.

    Each cluster is labelled with its first symbol in sort order. Isolated symbols form singleton clusters.
    """
    edges = materialize(
        correlations.where(col("correlation") >= threshold).select(
            "symbol_a", "symbol_b"
        )
    )
    degrees = (
        edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .count()
    )
    members = connected_components(edges).toDF("symbol", "cluster")
    cluster_sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    return symbols.join(
        members.join(cluster_sizes, "cluster").join(degrees, "symbol"), "symbol", "left"
    ).select(
        "symbol",
        coalesce("cluster", "symbol").alias("cluster"),
        coalesce("size", lit(1)).alias("cluster_size"),
        zeroifnull("count").alias("links"),
    )
