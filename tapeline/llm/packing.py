"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. The pieces are shuffled into groups of a few thousand, and
each group is partitioned into sequences of nearly equal length by multiway differencing (Karmarkar and Karp, 1982).
The remaining imbalance, about one short piece, is reduced by swapping pieces of similar length between sequences.
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tapeline.llm.batches import lengths_to_offsets, fields, mix64
from tapeline.llm.columns import let, unique_column_name, with_struct_fields
from tapeline.llm.token_ids import ID_BYTES, packed_id, token_count
from tapeline.scratch import materialize
from tapeline.session import get_shuffle_partitions

SEQUENCE_TOKENS = 4096
PIECES_PER_GROUP = 8192
MAX_GROUPS_PER_TASK = 16
# Minimum relative increase in a group's sequence count after an overflow, to keep the number of retries low.
MIN_GROWTH = 0.003
# A piece is packed alone if less than this fraction of pieces fit beside it, as balancing would cause an overflow.
MIN_FITTING_SHARE = 0.01
REBALANCE_STEPS = 32


def split_into_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int | None = None
) -> DataFrame:
    """Append `end_id`, if given, to each row's packed `token_ids` and split them into full pieces and a remainder.

    Returns one row per piece with its `token_ids`, its `start` and `length` in the document, and `doc_tokens`.
    Null `token_ids` are treated as empty. An empty document produces no rows unless `end_id` is given.
    """
    suffix = b"" if end_id is None else packed_id(end_id)

    def split_ids(ids: Column) -> Column:
        n_tokens = token_count(ids)
        return transform(
            when(
                n_tokens > 0, sequence(lit(0).cast("long"), n_tokens - 1, lit(capacity))
            ),
            lambda start: struct(
                substring(
                    ids, (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
                ).alias("token_ids"),
                start.alias("start"),
                least(n_tokens - start, lit(capacity)).alias("length"),
                n_tokens.alias("doc_tokens"),
            ),
        )

    pieces = let(concat(coalesce("token_ids", lit(b"")), lit(suffix)), split_ids)
    piece_col = unique_column_name(docs, "piece")
    piece_fields = {
        name: col(piece_col)[name]
        for name in ("token_ids", "start", "length", "doc_tokens")
    }
    return (
        docs.withColumn(piece_col, explode(pieces))
        .withColumns(piece_fields)
        .drop(piece_col)
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    keys: Sequence[str] = ("doc_id", "start", "token_ids"),
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` so that no sequence exceeds `capacity`.

    Every `length` must be between 1 and `capacity`. Pieces are contiguous from offset 0; sequence ids are unique but
    not consecutive. Pieces are partitioned and sorted by `keys`, so reruns and task retries are deterministic. Null
    and duplicate keys are allowed: each row gets its own position. The input is materialized once to a scratch table
    and shuffled once.
    """
    pieces = materialize(pieces)
    n_groups = math.ceil(pieces.count() / group_size)
    n_partitions = max(
        1,
        min(n_groups, get_shuffle_partitions(pieces.sparkSession)),
        n_groups // MAX_GROUPS_PER_TASK,
    )

    def pack_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        next_id = 0
        for lengths in _rebatch(batches, group_size):
            sequence_ids, offsets = bin_pack(lengths, capacity)
            yield fields(sequence_id=next_id + sequence_ids, offset=offsets)
            next_id += int(sequence_ids.max()) + 1

    pack_udf = arrow_udf(
        pack_partition, "sequence_id long, offset long"
    ).asNondeterministic()
    # Sort by hash so that every group gets a mix of long and short pieces.
    shuffled = pieces.repartition(n_partitions, *keys).sortWithinPartitions(
        xxhash64(*keys), *keys, "length"
    )
    base_id = shiftleft(spark_partition_id().cast("long"), 32)
    return with_struct_fields(shuffled, pack_udf("length")).withColumn(
        "sequence_id", base_id + col("sequence_id")
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `token_ids` padded to `capacity`, `n_tokens` excluding padding, and `pieces`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "token_ids"))
    )
    concatenated_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_BYTES, lit(packed_id(pad_id))).alias(
                "token_ids"
            ),
            "n_tokens",
            transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def bin_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin (sequence) id and its offset within that bin.

    Differencing starts from a lower bound on the number of bins and retries with more until none overflows.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    is_short = capacity - lengths >= np.quantile(
        lengths, MIN_FITTING_SHARE, method="lower"
    )
    sizes = lengths[is_short]
    n_bins = max(
        math.ceil(sizes.sum() / capacity), np.count_nonzero(2 * sizes > capacity)
    )
    assignments = np.empty(len(sizes), np.int64)
    while True:
        for bin_id, (_, members) in enumerate(
            partition_balanced(sizes.tolist(), n_bins)
        ):
            assignments[members] = bin_id
        assignments = rebalance_subsets(sizes, assignments, capacity)
        overflow = np.maximum(np.bincount(assignments, sizes) - capacity, 0).sum()
        if not overflow:
            break
        n_bins += math.ceil(max(overflow / capacity, n_bins * MIN_GROWTH))

    bin_ids = n_bins + np.cumsum(~is_short) - 1
    bin_ids[is_short] = assignments
    order = np.argsort(bin_ids, kind="stable")
    starts = lengths_to_offsets(lengths[order])
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = (
        starts[:-1] - starts[np.searchsorted(bin_ids[order], bin_ids[order])]
    )
    return bin_ids, offsets


def partition_balanced(sizes: list[int], n_subsets: int) -> list[tuple[int, list[int]]]:
    """Split items into at most `n_subsets` subsets with nearly equal sums, returned as (sum, item indices) pairs.

    Each item starts as its own partial partition. The two partitions with the widest spread of subset sums are
    merged, pairing the largest subsets of one with the smallest of the other, until one partition remains. Each
    partition stores only its non-empty subsets, in a heap, so the cost of a merge scales with the smaller side.
    """
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_sum, larger), (_, _, other_max_sum, smaller) = heappop(
            queue
        ), heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The largest subsets on each side pair with empty ones. The rest pair with each other in opposite order.
        n_merges = max(0, len(larger) + len(smaller) - n_subsets)
        smaller.sort()
        for i in reversed(range(n_merges)):
            total, members = heappop(larger)
            members += smaller[i][1]
            smaller[i] = (total + smaller[i][0], members)
        for subset in smaller:
            heappush(larger, subset)
        max_sum = max(max_sum, other_max_sum, max(smaller)[0])
        min_sum = larger[0][0] if len(larger) == n_subsets else 0
        heappush(queue, (min_sum - max_sum, tiebreaker, max_sum, larger))
    return queue[0][3] if queue else []


def rebalance_subsets(
    sizes: np.ndarray, assignments: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items in over-capacity subsets with slightly shorter ones and return the updated `assignments`.

    Each step samples swap candidates, and each subset applies at most one swap: the one that best balances the two
    sums. Sampling uses hashes of a counter, so task retries are deterministic.
    """
    assignments = assignments.copy()
    size_order = np.argsort(sizes, kind="stable")
    for step in range(REBALANCE_STEPS):
        loads = np.bincount(assignments, sizes)
        longer = np.flatnonzero(loads[assignments] > capacity)
        if not len(longer):
            break
        longer = np.resize(longer, len(sizes))
        # A swap helps only if the item sizes differ by less than the subset sums do.
        max_deltas = loads[assignments[longer]] - loads.min()
        start, end = np.searchsorted(
            sizes[size_order], [sizes[longer] - max_deltas, sizes[longer]]
        )
        random_ints = mix64(
            np.arange(step * len(longer), (step + 1) * len(longer), dtype=np.uint64)
        ).view(np.int64)
        shorter = size_order[start + random_ints % np.maximum(end - start, 1)]

        deltas = sizes[longer] - sizes[shorter]
        gains = deltas * (
            loads[assignments[longer]] - loads[assignments[shorter]] - deltas
        )
        gain_order = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]
        swaps = np.column_stack([longer, shorter])[gain_order]
        is_best = np.zeros(swaps.shape, bool)
        is_best.flat[np.unique(assignments[swaps], return_index=True)[1]] = True
        swaps = swaps[is_best.all(axis=1)]
        assignments[swaps] = assignments[swaps[:, ::-1]]
    return assignments


def _rebatch(batches: Iterator[pa.Array], batch_size: int) -> Iterator[np.ndarray]:
    """Regroup the input into arrays of `batch_size` values. The last array also includes the remainder."""
    buffer = np.empty(0, np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch.fill_null(0).to_numpy()])
        while len(buffer) >= 2 * batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if len(buffer):
        yield buffer
