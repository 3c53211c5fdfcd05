"""Estimate the common market factor as the first principal component of all symbols' minute returns.

Uses subspace iteration. Each iteration multiplies a small set of trial vectors by the sparse returns matrix and
then by its transpose, tiled by day and symbol block. The trial vectors are stored as a DataFrame with one row per
symbol. Only their Gram matrix is collected to the driver, so driver memory does not limit the number of symbols.
A single iteration is exact if there are no more symbols than trial vectors (`directions`).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    pandas_udf,
    pmod,
    sequence,
    transform,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tapeline.functions.times import DAY, bucket_number
from tapeline.scratch import materialize

DIRECTIONS = 256
SYMBOLS_PER_BLOCK = 2048
# Convergence threshold for the eigenvector's residual norm, relative to its eigenvalue.
TOLERANCE = 1e-5

_TILE_KEYS = ("day", "block")


def factor_loadings(
    returns: DataFrame,
    directions: int = DIRECTIONS,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute each symbol's factor `loading` and the factor's explained variance ratio.

    Uses all minutes in which any symbol has a return, treating missing returns as zero. The loadings have unit
    norm and a non-negative sum. If the total variance is zero, there is no factor and both columns are null.
    """
    log_return = col("log_return")
    returns = materialize(
        returns.select(
            "symbol",
            unix_seconds("minute").alias("minute"),
            bucket_number("minute", DAY).alias("day"),
            log_return,
        )
    )
    num_minutes = returns.select("minute").distinct().count()

    # A series is constant if its returns are all equal and either cover every minute or are zero like the gaps.
    is_constant = (F.min(log_return) == F.max(log_return)) & (
        (count("*") == num_minutes) | (F.max(log_return) == 0)
    )
    sum_squares = when(is_constant, 0.0).otherwise(
        F.sum(log_return * log_return) - F.sum(log_return) ** 2 / num_minutes
    )
    symbol_stats = materialize(
        returns.groupBy("symbol").agg(
            count("*").alias("return_count"),
            F.sum(log_return).alias("total"),
            sum_squares.alias("squares"),
        )
    )
    num_symbols, total_sum_squares = symbol_stats.agg(
        count("*"), zeroifnull(F.sum("squares"))
    ).first()
    loading = variance_share = lit(None).cast("double")
    if total_sum_squares > 0:
        num_blocks = math.ceil(num_symbols / symbols_per_block)
        tiles = returns.withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        symbol_stats, loading, factor_sum_squares = _first_principal_component(
            tiles, symbol_stats, num_minutes, directions
        )
        variance_share = lit(min(1.0, factor_sum_squares / total_sum_squares))
    return symbol_stats.select(
        "symbol",
        "return_count",
        loading.alias("loading"),
        variance_share.alias("variance_share"),
    )


def _first_principal_component(
    tiles: DataFrame, symbol_stats: DataFrame, num_minutes: int, rank: int
) -> tuple[DataFrame, Column, float]:
    """Return the per-symbol DataFrame, the first component's loading column, and its centred sum of squares."""
    initial_vector = transform(
        sequence(lit(1), lit(rank)), lambda i: xxhash64("symbol", i) / 2.0**63
    )
    trial_vectors = symbol_stats.withColumn("vector", initial_vector)
    while True:
        projections = _multiply_returns_matrix(
            tiles, trial_vectors.select("symbol", "vector"), "symbol", "minute"
        )
        images = _multiply_returns_matrix(
            tiles, projections, "minute", "symbol"
        ).withColumnRenamed("vector", "image")
        # The remaining steps use only linear combinations of these columns, so their Gram matrix is sufficient.
        augmented_vector = concat("vector", "image", array("total", lit(1.0)))
        augmented_df = materialize(
            trial_vectors.join(images, "symbol")
            .withColumn("vector", augmented_vector)
            .drop("image")
        )
        gram = _compute_gram_matrix(augmented_df)
        trial, raw_image, totals, ones = np.split(
            np.eye(2 * rank + 2), [rank, 2 * rank, 2 * rank + 1], axis=1
        )
        image = raw_image - totals @ (totals.T @ gram @ trial) / num_minutes

        basis = _orthonormalizer(trial.T @ gram @ trial)
        eigenvalues, eigenvectors = np.linalg.eigh(
            basis.T @ trial.T @ gram @ image @ basis
        )
        top_eigenvector = basis @ eigenvectors[:, -1:]
        top_eigenvalue = float(eigenvalues[-1])
        residual = (image - top_eigenvalue * trial) @ top_eigenvector
        # Centring can cause catastrophic cancellation. Allow for that error, since more iterations cannot reduce it.
        rounding_error = 1e-14 * (abs(residual).T @ abs(gram) @ abs(residual)).item()
        if (residual.T @ gram @ residual).item() <= (
            TOLERANCE * top_eigenvalue
        ) ** 2 + rounding_error:
            sign = -1 if (ones.T @ gram @ trial @ top_eigenvector).item() < 0 else 1
            return (
                augmented_df,
                _multiply_by_matrix("vector", sign * trial @ top_eigenvector)[0],
                top_eigenvalue,
            )
        next_basis = image @ _orthonormalizer(image.T @ gram @ image)
        trial_vectors = augmented_df.withColumn(
            "vector", _multiply_by_matrix("vector", next_basis)
        )
        rank = next_basis.shape[1]


def _orthonormalizer(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes columns with this Gram matrix, dropping dependent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > 1e-12 * eigenvalues[-1]
    return eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])


def _sum_vectors_by_key(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.groupBy(key).agg(
        vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias("vector")
    )


def _multiply_returns_matrix(
    tiles: DataFrame, vectors: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    """Multiply each return by the `vector` matching its `join_key`, and sum the products by `group_key`."""

    def multiply_tile(tile: pd.DataFrame, tile_vectors: pd.DataFrame) -> pd.DataFrame:
        returns = tile.pivot(
            index=group_key, columns=join_key, values="log_return"
        ).fillna(0.0)[tile_vectors[join_key]]
        return pd.DataFrame(
            {
                group_key: returns.index,
                "vector": list(returns.to_numpy() @ np.stack(tile_vectors["vector"])),
            }
        )

    replicated = (
        tiles.select(*_TILE_KEYS, join_key)
        .distinct()
        .join(vectors, join_key)
        .toDF(join_key, "tile_day", "tile_block", "vector")
    )
    schema = f"{group_key} {tiles.schema[group_key].dataType.simpleString()}, vector array<double>"
    cogrouped = tiles.groupBy(*_TILE_KEYS).cogroup(
        replicated.groupBy("tile_day", "tile_block")
    )
    return _sum_vectors_by_key(
        cogrouped.applyInPandas(multiply_tile, schema), group_key
    )


def _compute_gram_matrix(df: DataFrame) -> np.ndarray:
    def multiply_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch["vector"])
            yield pd.DataFrame(
                {
                    "column": np.arange(matrix.shape[1]),
                    "vector": list(matrix.T @ matrix),
                }
            )

    partial_grams = df.select("vector").mapInPandas(
        multiply_batches, "column long, vector array<double>"
    )
    return np.stack(
        _sum_vectors_by_key(partial_grams, "column")
        .toArrow()
        .sort_by("column")["vector"]
        .to_numpy()
    )


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    def multiply(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vectors) @ matrix))

    return pandas_udf(multiply, "array<double>")(vector_col)
