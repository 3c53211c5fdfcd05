"""Fuzzy matching of words against the terms of a lexicon.

Each word has a Levenshtein automaton that accepts strings within a small edit distance of it. The automaton
traverses a trie of the terms, and a branch is pruned as soon as no state is active. States are stored as one bit
vector per edit count (Wu and Manber, 1992), so a batch of words can traverse the trie together, one level per step.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm.batches import lengths_to_offsets, code_points, concat_ranges

# Minimum term lengths that allow one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)
MAX_TERM_LETTERS = 28
STEM_WILDCARD = "*"

_WORDS_PER_TRAVERSAL = 2048


def allowed_edits(term_length: np.ndarray | int) -> np.ndarray:
    """Return the maximum edit distance allowed for a term of the given length."""
    return np.searchsorted(EDIT_LENGTH_THRESHOLDS, term_length, "right")


def _match_bounds(term: str) -> tuple[int, int, int]:
    """Return a term's maximum edit distance and the minimum and maximum length of a matching word."""
    if term.endswith(STEM_WILDCARD):
        return 0, len(term) - 1, MAX_TERM_LETTERS + MAX_EDITS
    edits = int(allowed_edits(len(term)))
    return edits, len(term) - edits, len(term) + edits


class Lexicon:
    """A trie of distinct terms, stored in breadth-first order so that each node's children are contiguous.

    A term that ends in `STEM_WILDCARD` is a stem, which matches words by exact prefix.
    """

    def __init__(self, terms: Sequence[str]):
        stripped_terms = {term: term.removesuffix(STEM_WILDCARD) for term in terms}
        if not all(
            0 < len(stripped) <= MAX_TERM_LETTERS
            for stripped in stripped_terms.values()
        ):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        full_term_ids = {
            term: i for i, term in enumerate(terms) if stripped_terms[term] == term
        }
        stem_ids = {
            stripped_terms[term]: i
            for i, term in enumerate(terms)
            if stripped_terms[term] != term
        }
        term_bounds = {term: _match_bounds(term) for term in terms}
        self._term_count = len(terms)
        self._alphabet = np.array(sorted({0, *map(ord, "".join(terms))}))

        nodes = []
        queue = deque([("", sorted(terms, key=stripped_terms.get))])
        while queue:
            prefix, subtree_terms = queue.popleft()
            by_prefix = groupby(
                subtree_terms, lambda term: stripped_terms[term][: len(prefix) + 1]
            )
            children = [
                (child_prefix, list(group))
                for child_prefix, group in by_prefix
                if child_prefix != prefix
            ]
            edits, min_lengths, max_lengths = zip(
                *[term_bounds[term] for term in subtree_terms] or [(0, 0, 0)]
            )
            terminal_ids = full_term_ids.get(prefix, -1), stem_ids.get(prefix, -1)
            nodes.append(
                (
                    ord(prefix[-1:] or "\0"),
                    len(children),
                    *terminal_ids,
                    max(edits),
                    min(min_lengths),
                    max(max_lengths),
                )
            )
            queue.extend(children)
        char_codes, self._child_counts, self._terms, self._stems, *node_bounds = (
            np.array(nodes).T.copy()
        )
        self._edits, self._min_letters, self._max_letters = node_bounds
        self._letters = np.searchsorted(self._alphabet, char_codes)
        self._first_children = 1 + lengths_to_offsets(self._child_counts)[:-1]

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, per word, the index of the nearest term within its allowed edits (or -1) and the edit distance.

        Ties are broken by the lowest term index.
        """
        lengths = pc.utf8_length(words).to_numpy()
        candidate_ids = np.flatnonzero(
            (lengths >= self._min_letters[0]) & (lengths <= self._max_letters[0])
        )
        no_match = (MAX_EDITS + 1) * self._term_count
        best_scores = np.full(len(words), no_match)
        for start in range(0, len(candidate_ids), _WORDS_PER_TRAVERSAL):
            batch_ids = candidate_ids[start : start + _WORDS_PER_TRAVERSAL]
            for matched_ids, term_ids, distances in self._descend(
                words.take(batch_ids)
            ):
                np.minimum.at(
                    best_scores,
                    batch_ids[matched_ids],
                    distances * self._term_count + term_ids,
                )
        distances, term_ids = np.divmod(best_scores, max(self._term_count, 1))
        return np.where(best_scores < no_match, term_ids, -1), np.where(
            best_scores < no_match, distances, 0
        )

    def _descend(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
        """Yield the word indices, term indices and edit distances of the matches at each level of the trie."""
        char_codes, lengths = code_points(words)
        letter_ids = np.minimum(
            np.searchsorted(self._alphabet, char_codes), len(self._alphabet) - 1
        )
        char_word_ids = np.repeat(np.arange(len(words)), lengths)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        # Bit i + 1 of a mask is set if the word has that letter at position i.
        masks = np.zeros(len(words) * len(self._alphabet), np.uint32)
        bits = np.where(
            self._alphabet[letter_ids] == char_codes, 2 << positions, 0
        ).astype(np.uint32)
        np.bitwise_or.at(masks, char_word_ids * len(self._alphabet) + letter_ids, bits)
        accept_masks = (1 << lengths).astype(np.uint32)

        # Bit i of states[e] is set if the word's first i letters are within e edits of the node's prefix.
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), 2 ** (edits + 1) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        depth = 0
        while len(word_ids):
            depth += 1
            child_counts = self._child_counts[nodes]
            word_ids, nodes = np.repeat(word_ids, child_counts), concat_ranges(
                self._first_children[nodes], child_counts
            )
            prev_states = [np.repeat(state, child_counts) for state in states]
            match_masks = masks[word_ids * len(self._alphabet) + self._letters[nodes]]
            states = [prev_states[0] << 1 & match_masks]
            for same_edits, fewer_edits in zip(prev_states[1:], prev_states):
                states.append(
                    same_edits << 1 & match_masks
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )

            active = np.flatnonzero(
                np.concatenate(states)[
                    self._edits[nodes] * len(nodes) + np.arange(len(nodes))
                ]
            )
            word_lengths = lengths[word_ids[active]]
            active_nodes = nodes[active]
            active = active[
                (word_lengths >= self._min_letters[active_nodes])
                & (word_lengths <= self._max_letters[active_nodes])
            ]
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )

            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            distances = sum(
                state[terminals] & accept_masks[word_ids[terminals]] == 0
                for state in states
            )
            is_match = distances <= allowed_edits(depth)
            yield word_ids[terminals[is_match]], self._terms[
                nodes[terminals[is_match]]
            ], distances[is_match]
            is_stem_match = (self._stems[nodes] >= 0) & (states[0] != 0)
            yield word_ids[is_stem_match], self._stems[nodes[is_stem_match]], 0
