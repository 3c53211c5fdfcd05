"""Byte-level byte-pair encoding (BPE) and decoding from a rank table, matching the output of tiktoken.

Texts are pre-tokenized with a regex, and the distinct pieces in a chunk are bucketed by length. Each bucket is a
padded matrix of token ids. At each step, every row merges its leftmost lowest-ranked pair; the matrix is then
compacted by dropping one column and any finished rows. Pairs are looked up in an open-addressing hash table.

Token ids are packed into one binary value as little-endian uint32, the format that training data loaders read.
"""

import base64
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tapeline.errors import BadDataError
from tapeline.functions.columns import ColumnOrName, as_column
from tapeline.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    apply_arrow_udf,
    concat_ranges,
    sanitize_utf8,
)
from tapeline.llm.token_ids import pack_ids, unpack_ids

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is O(n^2) for a piece of n bytes. Longer pieces use an equivalent heap-based algorithm.
MAX_MATRIX_WIDTH = 512

# Sentinel used both for row padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max


class PairTable:
    """A linear-probing hash table that maps a token pair to the rank of the merged token."""

    def __init__(self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._ranks = np.full(2**self._bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left_ids, right_ids)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = ranks[is_inserted]
            keys = keys[~is_inserted]
            ranks = ranks[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def _locate(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left_ids.astype(np.int64) << 32 | right_ids).ravel()
        return keys, (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. The result has the same shape as `left_ids`."""
        keys, slots = self._locate(left_ids, right_ids)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._ranks[slots].reshape(left_ids.shape)


class BytePairCodec:
    """A BPE tokenizer that uses ranks as token ids. The vocabulary is loaded once and shipped in the task closure."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._pattern = dict(ranks), pattern
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a local `.tiktoken` file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text of any length as packed token ids, with no special tokens. Null or empty text yields no ids."""
        return apply_arrow_udf(self.encode_texts, "binary", sanitize_utf8(text))

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode packed token ids to bytes. Null yields empty bytes; an out-of-vocabulary id fails the job."""
        return apply_arrow_udf(self.decode_ids, "binary", as_column(token_ids))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode one chunk of texts. This is the Arrow kernel for `encode`."""
        matches = list(
            map(
                regex.compile(self._pattern).findall,
                texts.to_numpy(zero_copy_only=False),
            )
        )
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        ids, starts, lengths = self._encode_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        text_offsets = lengths_to_offsets(lengths[piece_indices])[
            lengths_to_offsets([len(parts) for parts in matches])
        ]
        return pack_ids(
            ids[concat_ranges(starts[piece_indices], lengths[piece_indices])],
            text_offsets,
        )

    def decode_ids(self, token_ids: pa.Array) -> pa.Array:
        """Decode one chunk of packed token ids. This is the Arrow kernel for `decode`."""
        ids, text_offsets = unpack_ids(token_ids)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        if tokens.null_count:
            raise BadDataError(
                f"token id {ids[pc.index(tokens.is_null(), True).as_py()]} is not in the vocabulary"
            )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(text_offsets, tokens),
            pa.scalar(b"", tokens.type),
        )
        return joined.cast(pa.binary())

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat token id buffer, with the start offset and token count of each piece."""
        sizes = pc.binary_length(pieces).to_numpy()
        starts = lengths_to_offsets(sizes)[:-1]
        lengths = np.ones(len(pieces), np.int64)
        ids = self._byte_ids[np.frombuffer(b"".join(as_bytes(pieces)), np.uint8)]

        # A piece found in the vocabulary is encoded as one token, even if merging would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        widths = np.where(vocab_ids >= 0, 0, _bucket_widths(sizes))
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full((len(bucket), width), _NO_RANK, np.int32)
            matrix[np.arange(width) < sizes[bucket, None]] = ids[
                concat_ranges(starts[bucket], sizes[bucket])
            ]
            for rows, merged in self._merge_rows(matrix):
                finished = bucket[rows]
                is_token = merged != _NO_RANK
                lengths[finished] = is_token.sum(axis=1)
                ids[concat_ranges(starts[finished], lengths[finished])] = merged[
                    is_token
                ]
        for index in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            merged = self._merge_long_piece(pieces[index].as_py())
            ids[starts[index] : starts[index] + len(merged)], lengths[index] = (
                merged,
                len(merged),
            )
        return ids, starts, lengths

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding the original indices and token ids of rows as they finish."""
        original_indices = np.arange(len(matrix))
        # Column c holds the rank of the token pair at columns (c, c + 1).
        ranks = np.full(matrix.shape, _NO_RANK, np.int32)
        ranks[:, :-1] = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while True:
            merge_cols = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(ranks)), merge_cols]
            can_merge = merged_ids != _NO_RANK
            if not can_merge.all():
                yield original_indices[~can_merge], matrix[~can_merge]
                if not can_merge.any():
                    return
                original_indices = original_indices[can_merge]
                matrix = matrix[can_merge]
                ranks = ranks[can_merge]
                merge_cols = merge_cols[can_merge]
                merged_ids = merged_ids[can_merge]

            rows = np.arange(len(matrix))
            last_col = matrix.shape[1] - 2
            in_prefix = np.arange(last_col + 1) <= merge_cols[:, None]
            matrix = np.where(in_prefix, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(in_prefix, ranks[:, :-1], ranks[:, 1:])
            matrix[rows, merge_cols] = merged_ids
            next_ids = np.where(
                merge_cols < last_col,
                matrix[rows, np.minimum(merge_cols + 1, last_col)],
                _NO_RANK,
            )
            ranks[rows, merge_cols] = self._pairs.ranks(merged_ids, next_ids)
            rows = rows[merge_cols > 0]
            prev_cols = merge_cols[rows] - 1
            ranks[rows, prev_cols] = self._pairs.ranks(
                matrix[rows, prev_cols], merged_ids[rows]
            )

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        # Tokens are indexed by start offset; `ends` is 0 at offsets that no longer start a token.
        ranks, size = self._ranks, len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (ranks[piece[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if piece[i : i + 2] in ranks
        ]
        heapify(heap)

        def push_candidate(start: int, end: int) -> None:
            if (rank := ranks.get(piece[start:end])) is not None:
                heappush(heap, (rank, start, end))

        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if 0 < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start > 0:
                    push_candidate(prev_starts[start], end)
                if end < size:
                    push_candidate(start, ends[end])
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _bucket_widths(sizes: np.ndarray) -> np.ndarray:
    """Round sizes up to three significant bits, which keeps padding below 20% of each row."""
    step = 2 ** np.maximum(np.frexp(sizes)[1] - 3, 0)
    return -(-sizes // step) * step
