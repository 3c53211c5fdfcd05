"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tapeline.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by the component's smallest node."""
    endpoints = edge_list.toDF("a", "b").filter(col("a") != col("b"))
    edges = endpoints.select(
        greatest("a", "b").alias("larger"), least("a", "b").alias("smaller")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    roots = edges.select("smaller", "smaller").distinct()
    return edges.union(roots).toDF("node", "component")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    # Deriving the join key from an aggregate forces a separate shuffle, which Spark needs to split skewed joins on hubs.
    return (
        edges.groupBy("larger")
        .agg(F.max("larger"), F.min("smaller"))
        .drop("larger")
        .toDF(node_col, "smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(_get_min_neighbours(edges, "smaller"), "smaller", "left").select(
        "larger", coalesce("smallest", "smaller").alias("smaller")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("smaller") == col("smallest"), col("larger")).otherwise(
        col("smaller")
    )
    return (
        edges.join(_get_min_neighbours(edges, "larger"), "larger")
        .select(source_node.alias("larger"), col("smallest").alias("smaller"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["larger", "smaller"], "role", "node")
    has_parent = bool_or(col("role") == "larger")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), has_parent.alias("points")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()
