"""Compute shingle sets and their MinHash signatures, one chunk of texts at a time.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the hash range is
split into bins, and each bin keeps its minimum. Empty bins are filled by optimal densification
(Shrivastava, 2017), so the probability that two texts collide in a bin equals their Jaccard similarity, even for
short texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapeline.llm.batches import Words, as_bytes, lengths_to_offsets, mix64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_size` words.

    ASCII letters are lowercased. A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )
    # Zero-pad each text so that short texts still form one full shingle.
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * words.owners] = word_hashes[
        words.codes
    ]
    shingle_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
    shingle_hashes = mix64(shingle_hashes)
    starts = lengths_to_offsets(words.counts + shingle_size)[:-1]
    stops = starts + np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _sorted_distinct(shingle_hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def compute_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return a MinHash signature of length `n_bins` for each sorted shingle set. An empty set yields all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    flat_indices = np.repeat(np.arange(len(shingle_sets)) * n_bins, sizes) + _bin_index(
        hashes, n_bins
    )
    is_minimum = np.diff(flat_indices, prepend=-1) > 0
    signatures = np.zeros(len(shingle_sets) * n_bins, np.uint64)
    is_filled = np.zeros(len(shingle_sets) * n_bins, bool)
    signatures[flat_indices[is_minimum]], is_filled[flat_indices] = (
        hashes[is_minimum],
        True,
    )

    # Densify: each empty bin copies the first filled bin in a probe sequence that depends only on its bin index.
    rows, columns = np.divmod(
        np.flatnonzero(~is_filled & np.repeat(sizes > 0, n_bins)), n_bins
    )
    rows = rows * n_bins
    probe_seeds = np.arange(n_bins, dtype=np.uint64)
    while len(rows):
        probe_seeds += np.uint64(n_bins)
        source_indices = rows + _bin_index(mix64(probe_seeds), n_bins)[columns]
        found = is_filled[source_indices]
        signatures[rows[found] + columns[found]] = signatures[source_indices[found]]
        rows, columns = rows[~found], columns[~found]
    return signatures.reshape(len(shingle_sets), n_bins)


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(n_bins)) >> 32).astype(np.int64)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key for each band of each signature. Different bands have different keys."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys + row)
    return keys.view(np.int64)
