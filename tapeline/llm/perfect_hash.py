"""Counts of 128-bit keys in two flat arrays, indexed by a minimal perfect hash (Limasset et al., 2017).

The hash is a cascade of bit vectors. Each key sets a bit in the first level where it has no collision, and its slot
is the rank of that bit (the number of set bits before it). This takes about four bits per key. The keys are not
stored: a 64-bit fingerprint in each slot is used to reject unknown keys.
"""

from dataclasses import dataclass

import numpy as np

from tapeline.llm.batches import lengths_to_offsets, mix64

BITS_PER_KEY_AND_LEVEL = 2
_WORD = np.dtype("<u8")


@dataclass(frozen=True)
class CountTable:
    """A read-only map from keys to counts. Each key is a row of two uint64 values; the second is the fingerprint."""

    level_bits: np.ndarray
    words: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build a table from distinct `keys`, storing `counts` in the smallest dtype that fits."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        pending = np.arange(len(keys))
        order = np.empty(0, np.int64)
        while len(pending):
            n_bits = -(-BITS_PER_KEY_AND_LEVEL * len(pending) // 64) * 64
            positions = _hash_slots(keys[pending], len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            is_collision_free = levels[-1][positions]
            order = np.concatenate(
                [
                    order,
                    pending[is_collision_free][
                        np.argsort(positions[is_collision_free])
                    ],
                ]
            )
            pending = pending[~is_collision_free]
        return cls(
            np.array([len(level) for level in levels], _WORD),
            np.packbits(
                np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
            ).view(_WORD),
            keys[order, 1].astype(_WORD),
            counts[order].astype(np.min_scalar_type(counts.max(initial=0))),
        )

    def serialize(self) -> bytes:
        """Serialize the table as a header of four sizes followed by the four arrays."""
        header = np.array(
            [
                len(self.level_bits),
                len(self.words),
                len(self.counts),
                self.counts.itemsize,
            ],
            _WORD,
        )
        return b"".join(
            part.tobytes()
            for part in (
                header,
                self.level_bits,
                self.words,
                self.fingerprints,
                self.counts,
            )
        )

    @classmethod
    def deserialize(cls, data: bytes) -> "CountTable":
        """Load a table from the output of `serialize`. The arrays are zero-copy views of `data`."""
        n_levels, n_words, n_keys, count_bytes = np.frombuffer(data, _WORD, 4).tolist()
        prefix = np.frombuffer(data, _WORD, 4 + n_levels + n_words + n_keys)
        counts = np.frombuffer(data, f"<u{count_bytes}", offset=prefix.nbytes)
        return cls(*np.split(prefix[4:], [n_levels, n_levels + n_words]), counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.level_bits.tolist()):
            word, bit = np.divmod(
                level_offset + _hash_slots(keys[pending], level, n_bits), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & bit_mask != 0
            slots[pending[is_set]] = (
                word_ranks[word] + np.bitwise_count(self.words[word] & bit_mask - 1)
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_bits
        return slots

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key. Unknown keys return 0, with a false positive rate of 1 in 2^64."""
        slots = self.slots(keys)
        counts = np.zeros(len(keys), np.int64)
        found = np.flatnonzero(slots >= 0)
        found = found[self.fingerprints[slots[found]] == keys[found, 1]]
        counts[found] = self.counts[slots[found]]
        return counts


def _hash_slots(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(n_bits)
    ).astype(np.int64)
