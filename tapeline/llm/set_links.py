"""Link the shingle sets within a single task by exact Jaccard similarity."""

import numpy as np

from tapeline.llm.batches import lengths_to_offsets, concat_ranges

_WORD_BITS = 64


def merge_similar_components(
    sets: list[np.ndarray], components: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the `components` of sets whose Jaccard similarity is at least `min_percent` percent.

    A merged component takes the smallest of the component ids. The first set is compared with all others, which
    resolves a group of near-duplicates in one pass. This is then repeated for each set outside the largest component.
    """
    overlaps, components = _OverlapCounter(sets), components.copy()
    sizes = overlaps.sizes

    def merge_neighbours(pivot: int) -> None:
        intersection_sizes = overlaps.with_set(pivot)
        is_similar = 100 * intersection_sizes >= min_percent * (
            sizes + sizes[pivot] - intersection_sizes
        )
        merge_mask = np.zeros(components.max() + 1, bool)
        merge_mask[components[is_similar]] = merge_mask[components[pivot]] = True
        components[merge_mask[components]] = merge_mask.argmax()

    merge_neighbours(0)
    is_outside_largest = components != np.bincount(components).argmax()
    min_union_sizes = sizes + np.maximum(sizes.min() - overlaps.shared_sizes, 0)
    for candidate in np.flatnonzero(
        is_outside_largest
        & (100 * overlaps.shared_sizes >= min_percent * min_union_sizes)
    ):
        merge_neighbours(candidate)
    return components


class _OverlapCounter:
    """Computes the intersection size of one set with every other set.

    Frequent elements are stored in a bit matrix and rare ones in an inverted index. Either way, an element adds
    at most one operation per 64 sets to a comparison. Elements that occur in only one set are skipped.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(elements)
        self._owners = set_ids[order]
        _, self._starts, self._holders = np.unique(
            elements[order], return_index=True, return_counts=True
        )
        element_ids = np.empty(len(elements), np.int64)
        element_ids[order] = np.repeat(np.arange(len(self._starts)), self._holders)

        is_shared = self._holders > 1
        is_dense = is_shared & (self._holders * _WORD_BITS > len(sets))
        self.shared_sizes = np.bincount(
            set_ids[is_shared[element_ids]], minlength=len(sets)
        )

        in_matrix = is_dense[element_ids]
        word, bit = np.divmod(
            (np.cumsum(is_dense) - 1)[element_ids[in_matrix]], _WORD_BITS
        )
        self._bits = np.zeros((-(-is_dense.sum() // _WORD_BITS), len(sets)), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (word, set_ids[in_matrix]),
            np.uint64(1) << bit.astype(np.uint64),
        )

        in_inverted_index = (is_shared & ~is_dense)[element_ids]
        self._listed = element_ids[in_inverted_index]
        self._listed_borders = lengths_to_offsets(
            np.bincount(set_ids[in_inverted_index], minlength=len(sets))
        )

    def with_set(self, set_id: int) -> np.ndarray:
        sparse_ids = self._listed[
            self._listed_borders[set_id] : self._listed_borders[set_id + 1]
        ]
        postings = self._owners[
            concat_ranges(self._starts[sparse_ids], self._holders[sparse_ids])
        ]
        dense_counts = np.bitwise_count(self._bits & self._bits[:, set_id, None]).sum(
            axis=0, dtype=np.int64
        )
        return dense_counts + np.bincount(postings, minlength=len(self.sizes))
