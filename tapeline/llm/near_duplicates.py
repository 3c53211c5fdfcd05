"""Near-duplicate detection: connected components of a graph that links texts with similar shingle sets.

1. Compute a MinHash signature for each text. Texts with identical shingle sets are collapsed to one representative.
2. Hash each signature band to an LSH bucket. A bucket generates candidate edges only from its smallest id, the centre,
   to its other members, so each document has at most one edge per band. The edges of a centre form a star graph.
3. Verify each star against the full shingle sets in one task. Two members can match even if neither matches the centre,
   so unmatched members are also tried as centres. The task emits only a spanning forest.
4. Split stars that are too large for one task into slices, replicating the centre to each. If the members end up in
   several components, compare those outside the largest component with the rest, block by block. Members that share
   too few shingles with other components are pruned first, which excludes outlier edits and template-only overlap.

Every pair that shares a bucket is therefore resolved exactly, with no cap on candidates. Only the bucketing is
probabilistic: with the default bands, a pair exactly at the threshold has a false negative rate of about 2e-6.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tapeline.functions.columns import integer_divide
from tapeline.llm.batches import fields, map_chunks, sanitize_utf8
from tapeline.llm.columns import null_to_empty, unique_column_name
from tapeline.llm.minhash import band_keys, compute_shingle_sets, compute_signatures
from tapeline.llm.set_links import merge_similar_components
from tapeline.operators.components import connected_components
from tapeline.operators.joins import join_lookup
from tapeline.scratch import materialize

# A node id is the document id followed by 18 digits of the text hash, to distinguish different texts with the same id.
_NODE_TYPE = "decimal(38,0)"
_ID_FACTOR = 10**18
# Fixed per-row overhead, measured in shingles. It also bounds the number of rows compared in one task.
_SHINGLES_PER_ROW = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold, LSH banding parameters and per-task shingle budget."""

    shingle_words: int = 5
    min_jaccard_percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    shingles_per_task: int = 2**20


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own id.
    Null texts and texts without words never match. Neither do rows with a null id, which are kept with a null
    component. Identical rows get the same result; rows that share only an id are evaluated separately. Texts are
    never truncated, the threshold is inclusive, and other columns are ignored.
    """
    return _assign_components(docs, similarity).select(
        "doc_id",
        "n_shingles",
        _doc_id("component").alias("component_id"),
        col("doc_id").eqNullSafe(_doc_id("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each group of near duplicates.

    If that row has exact duplicates, one copy is kept. Rows with a null id or no shingles are all kept.
    """
    node_col = unique_column_name(docs, "node")
    keep_col = unique_column_name(docs, "stays")
    duplicate_nodes = materialize(
        _assign_components(docs, similarity)
        .filter(isnotnull("node") & (col("n_shingles") > 0))
        .groupBy(
            col("node").alias(node_col),
            (col("node") == col("component")).alias(keep_col),
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    keyed_docs = docs.withColumn(node_col, _node())
    unique_docs = join_lookup(
        keyed_docs, duplicate_nodes.select(node_col), [node_col], "left_anti"
    )
    # Identical rows are rare. Sizing their lookup separately avoids a second shuffle of all texts.
    repeated_docs = join_lookup(
        keyed_docs,
        duplicate_nodes.filter(keep_col).select(node_col),
        [node_col],
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates([node_col])).drop(node_col)


def _node() -> Column:
    text_hash = pmod(xxhash64(null_to_empty("text")), lit(_ID_FACTOR))
    return (col("doc_id").cast("decimal(19,0)") * _ID_FACTOR + text_hash).cast(
        _NODE_TYPE
    )


def _doc_id(node: str) -> Column:
    return integer_divide(col(node) - pmod(node, lit(_ID_FACTOR)), _ID_FACTOR)


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `node`, `n_shingles` and `component` (the smallest node in its component)."""
    texts = docs.select(
        col("doc_id").cast("long"),
        _node().alias("node"),
        sanitize_utf8("text").alias("text"),
    )
    minhashes = materialize(_compute_minhashes(texts, similarity))
    duplicate_digests = (
        minhashes.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("node").alias("representative"), count("*").alias("rows"))
        .filter(col("rows") > 1)
        .drop("rows")
    )
    nodes = join_lookup(minhashes, duplicate_digests, ["digest"], "left").withColumn(
        "representative", coalesce("representative", "node")
    )
    members = _star_members(
        nodes.filter(isnotnull("digest") & (col("node") == col("representative")))
    )
    components = _verify_candidates(members, texts, similarity).withColumnRenamed(
        "node", "representative"
    )
    return join_lookup(nodes, components, ["representative"], "left").select(
        "doc_id",
        "node",
        "n_shingles",
        coalesce("component", "representative").alias("component"),
    )


def _compute_minhashes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_chunk(
        doc_ids: pa.Array, nodes: pa.Array, chunk: pa.Array
    ) -> pa.StructArray:
        shingle_sets = compute_shingle_sets(chunk, similarity.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        keys = band_keys(
            compute_signatures(
                shingle_sets, similarity.bands * similarity.rows_per_band
            ),
            similarity.bands,
        )
        is_unmatchable = (sizes == 0) | nodes.is_null().to_numpy(zero_copy_only=False)
        return fields(
            doc_id=doc_ids,
            node=nodes,
            n_shingles=sizes,
            digest=pa.array(
                list(map(xxhash.xxh3_128_digest, shingle_sets)),
                pa.binary(),
                mask=is_unmatchable,
            ),
            buckets=pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * similarity.bands, keys.ravel()
            ),
        )

    schema = f"doc_id long, node {_NODE_TYPE}, n_shingles long, digest binary, buckets array<long>"
    return map_chunks(texts, hash_chunk, schema)


def _star_members(representatives: DataFrame) -> DataFrame:
    """Return one row per (`star`, `node`) with the node's `weight`. A star is identified by its centre's id."""
    weight = col("n_shingles") + _SHINGLES_PER_ROW
    bucketed = representatives.select(
        "doc_id", "node", weight.alias("weight"), explode("buckets").alias("bucket")
    )
    centres = (
        bucketed.groupBy("bucket")
        .agg(F.min("doc_id").alias("star"), count("*").alias("rows"))
        .filter(col("rows") > 1)
        .drop("rows")
    )
    return materialize(
        join_lookup(bucketed, centres, ["bucket"])
        .select("star", "node", "weight")
        .distinct()
    )


def _verify_candidates(
    members: DataFrame, all_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` that has a verified match."""
    candidate_texts = join_lookup(
        all_texts, members.select("node").distinct(), ["node"], "left_semi"
    )
    texts = candidate_texts.select("node", "text").dropDuplicates(["node"])

    slice_counts = members.groupBy("star").agg(
        ceil(F.sum("weight") / similarity.shingles_per_task).alias("slices")
    )
    members = join_lookup(members, slice_counts, ["star"])
    assigned_slice = array(pmod(xxhash64("star", "node"), "slices"))
    all_slices = sequence(lit(0).cast("long"), col("slices") - 1)
    sliced_members = members.select(
        "star",
        explode(
            when(_doc_id("node") == col("star"), all_slices).otherwise(assigned_slice)
        ).alias("meeting"),
        "node",
        col("node").alias("component"),
    )
    components = connected_components(_links(sliced_members, texts, similarity))

    split_star_members = members.filter(col("slices") > 1)
    if split_star_members.isEmpty():
        return components
    labeled_members = join_lookup(
        split_star_members, components, ["node"], "left"
    ).withColumn("component", coalesce("component", "node"))
    texts = materialize(texts)
    remaining = _find_remaining_candidates(
        materialize(labeled_members), texts, similarity
    )
    return connected_components(
        components.union(
            _links(_build_block_pairs(remaining, similarity), texts, similarity)
        )
    )


def _links(
    meetings: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components that have matching texts within a (`star`, `meeting`) comparison group."""

    def verify_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("component").combine_chunks()
        encoded = group["component"].chunk(0).dictionary_encode()
        old_ids = encoded.indices.to_numpy()
        shingle_sets = compute_shingle_sets(
            group["text"].chunk(0), similarity.shingle_words
        )
        new_ids = merge_similar_components(
            shingle_sets, old_ids, similarity.min_jaccard_percent
        )
        merged, rows = np.unique(old_ids[old_ids != new_ids], return_index=True)
        return pa.table(
            {
                "a": encoded.dictionary.take(merged),
                "b": encoded.dictionary.take(new_ids[old_ids != new_ids][rows]),
            }
        )

    with_texts = meetings.join(texts.hint("merge"), "node").drop("node")
    return materialize(
        with_texts.groupBy("star", "meeting").applyInArrow(
            verify_group, f"a {_NODE_TYPE}, b {_NODE_TYPE}"
        )
    )


def _find_remaining_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-component stars that share enough shingles with other components to possibly match."""
    spans_components = (F.min("component") != F.max("component")).alias("is_mixed")
    multi_component_stars = (
        members.groupBy("star").agg(spans_components).filter("is_mixed").select("star")
    )
    members = join_lookup(members, multi_component_stars, ["star"])

    def list_shingles(
        nodes: pa.Array, components: pa.Array, chunk: pa.Array
    ) -> pa.StructArray:
        shingle_sets = compute_shingle_sets(chunk, similarity.shingle_words)
        shingles = pa.array(
            [shingle_set.view(np.int64) for shingle_set in shingle_sets],
            pa.list_(pa.int64()),
        )
        return fields(node=nodes, component=components, shingles=shingles)

    member_texts = (
        members.select("node", "component").distinct().join(texts.hint("merge"), "node")
    )
    schema = f"node {_NODE_TYPE}, component {_NODE_TYPE}, shingles array<long>"
    shingles = map_chunks(
        member_texts.select("node", "component", "text"), list_shingles, schema
    ).select("node", "component", explode("shingles").alias("shingle"))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(spans_components)
        .filter("is_mixed")
        .select("shingle")
    )
    overlaps = (
        join_lookup(shingles, shared_shingles, ["shingle"])
        .groupBy("node")
        .agg(count("*").alias("shared"))
    )
    n_shared = col("shared")
    size = col("weight") - _SHINGLES_PER_ROW

    def can_reach_threshold(other_size: Column) -> Column:
        return 100 * n_shared >= similarity.min_jaccard_percent * (
            size + other_size - n_shared
        )

    # The Jaccard upper bound assumes a match with only the shared shingles. Tighten it with the star's minimum set size.
    candidates = materialize(
        join_lookup(members, overlaps, ["node"]).filter(can_reach_threshold(n_shared))
    )
    min_sizes = candidates.groupBy("star").agg(F.min(size).alias("smallest"))
    return join_lookup(candidates, min_sizes, ["star"]).filter(
        can_reach_threshold(col("smallest"))
    )


def _build_block_pairs(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash each star's candidates into blocks and generate all block pairs, except within its largest component."""
    component_weights = candidates.groupBy("star", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = (
        component_weights.groupBy("star")
        .agg(
            max_by("component", "weight").alias("main"),
            ceil(F.max("weight") / similarity.shingles_per_task).alias("main_blocks"),
            ceil(
                (F.sum("weight") - F.max("weight")) / similarity.shingles_per_task
            ).alias("outer_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )
    is_main = col("component") == col("main")
    n_outer = col("outer_blocks")
    node_hash = xxhash64("node")
    n_blocks = n_outer + col("main_blocks")
    block = when(is_main, n_outer + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, n_outer)
    )
    other_blocks = sequence(
        lit(0).cast("long"), when(is_main, n_outer).otherwise(n_blocks) - 1
    )
    pair_ids = transform(
        other_blocks,
        lambda other: least(block, other) * n_blocks + greatest(block, other),
    )
    return join_lookup(candidates, block_counts, ["star"]).select(
        "star", explode(pair_ids).alias("meeting"), "node", "component"
    )
