"""Tests for sequence packing on synthetic token IDs, using a dense Karmarkar-Karp reference and an exact round trip."""

import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from tapeline.llm import packing
from tests.builders import create_df, group_by
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.test_tokens import packed
from tests.llm.texts import with_extra_columns

TOKENIZED_SCHEMA = "doc_id long, token_ids binary"


def reference_differencing_sums(sizes: list[int], num_subsets: int) -> list[int]:
    partitions = [[0] * (num_subsets - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [total for total in partitions[0] if total]


def assert_gapless(pieces: list[dict], capacity: int) -> None:
    for sequence_pieces in group_by(
        pieces, lambda piece: piece["sequence_id"]
    ).values():
        spans = sorted(
            (piece["offset"], piece["offset"] + piece["length"])
            for piece in sequence_pieces
        )
        assert [start for start, _ in spans] == [0, *(end for _, end in spans[:-1])]
        assert spans[-1][1] <= capacity


@pytest.mark.parametrize("count", [2, 3, 7, 50])
def test_sparse_differencing_matches_dense_reference(count):
    for seed in range(20):
        sizes = random.Random(seed).sample(range(1, 10**12), 30)
        subsets = packing.partition_balanced(sizes, count)
        assert sorted(total for total, _ in subsets) == reference_differencing_sums(
            sizes, count
        )
        assert all(
            total == sum(sizes[index] for index in indices)
            for total, indices in subsets
        )
        assert sorted(index for _, indices in subsets for index in indices) == list(
            range(30)
        )


@pytest.mark.parametrize(
    ("lengths", "fills"),
    [
        ([8, 7, 6, 5, 4], [15, 15]),
        ([15, 15], [15, 15]),
        ([8] * 3, [8] * 3),
        ([5] * 6, [15, 15]),
        ([1], [1]),
    ],
)
def test_bin_pack_adds_sequences_only_on_overflow(lengths, fills):
    sequence_ids, _ = packing.bin_pack(np.array(lengths), 15)
    assert sorted(np.bincount(sequence_ids, lengths)) == fills


def test_bin_pack_adds_sequence_when_no_swap_resolves_overflow():
    sequence_ids, _ = packing.bin_pack(np.array([6] * 5), 15)
    assert sorted(np.bincount(sequence_ids)) == [1, 2, 2]


def test_rebalancing_leaves_negligible_padding():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.4, 0.9, 8000)
        .astype(np.int64)
        .clip(150, 4096)
    )
    sequence_ids, _ = packing.bin_pack(lengths, 4096)
    token_counts = np.bincount(sequence_ids, lengths)
    assert token_counts.max() <= 4096 and token_counts.mean() > 0.995 * 4096


def test_rebalancing_never_widens_range_of_subset_sums():
    for rng in np.random.default_rng(0).spawn(200):
        sizes, assignments = rng.integers(1, 40, 24), rng.permutation(24) % 6
        before, after = (
            np.bincount(subset_ids, sizes)
            for subset_ids in (
                assignments,
                packing.rebalance_subsets(sizes, assignments, 80),
            )
        )
        assert before.min() <= after.min() <= after.max() <= before.max()


def test_bin_pack_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 15"):
        packing.bin_pack(np.array([3, 16]), 15)


def test_token_ids_round_trip_through_padded_sequences(spark):
    rng = random.Random(0)
    lengths = [
        0,
        62,
        63,
        64,
        127,
        50_000,
        *(int(rng.expovariate(1 / 14)) for _ in range(1500)),
    ]
    docs = [
        (doc_id, packed(rng.choices(range(3, 2**32), k=length)))
        for doc_id, length in enumerate(lengths)
    ]
    docs += [(None, packed([7])), (None, None), *[(-1, packed([8, 9]))] * 600]
    pieces_df = packing.split_into_pieces(
        with_extra_columns(create_df(spark, docs, TOKENIZED_SCHEMA), "offset", "start"),
        capacity=64,
        end_id=2,
    )
    layout_df = packing.assign_pieces_to_sequences(
        pieces_df, capacity=64, group_size=128
    )
    layout = layout_df.toArrow()
    assert_gapless(layout.to_pylist(), 64)
    assert set(layout["dotted.name"].to_pylist()) == {"dotted.name"}
    assert_same_table(
        packing.assign_pieces_to_sequences(
            pieces_df.repartition(3), capacity=64, group_size=128
        ),
        layout,
    )
    assert_same_table(
        layout_df.filter("length < 9").coalesce(1),
        layout.filter(pc.field("length") < 9),
    )

    sequences = (
        packing.assemble_sequences(layout_df, capacity=64, pad_id=1)
        .toArrow()
        .to_pylist()
    )
    piece_counts = Counter()
    for sequence in sequences:
        ids = sequence["token_ids"]
        assert ids[4 * sequence["n_tokens"] :] == packed(
            [1] * (64 - sequence["n_tokens"])
        )
        for offset, length, doc_id, start in map(dict.values, sequence["pieces"]):
            piece_counts[doc_id, start, ids[4 * offset : 4 * (offset + length)]] += 1
    docs_with_eos = [(doc_id, (ids or b"") + packed([2])) for doc_id, ids in docs]
    assert piece_counts == Counter(
        (doc_id, pos // 4, ids[pos : pos + 256])
        for doc_id, ids in docs_with_eos
        for pos in range(0, len(ids), 256)
    )
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.97 * 64 * len(
        sequences
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, b"")]])
def test_input_without_token_ids_produces_no_pieces(spark, docs):
    assert_same_rows(
        packing.assign_pieces_to_sequences(
            packing.split_into_pieces(create_df(spark, docs, TOKENIZED_SCHEMA))
        ),
        [],
    )
