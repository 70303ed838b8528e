"""Signature trees over token sets, with a dual-tree traversal to find similar pairs.

Each leaf encodes one set as a bitmap. Each internal node stores the bitwise OR and AND of its
descendants' bitmaps and their minimum and maximum set size. For a pair of nodes, the ORs give an
upper bound on the overlap between their sets and the ANDs give a lower bound, so entire blocks of
pairs can be pruned or accepted without being visited.
"""

from dataclasses import dataclass

import numpy as np

from filmloom.llm.ragged import Ragged

FANOUT = 4
WORDS_PER_BATCH = 2**17


@dataclass(frozen=True)
class Level:
    """The nodes at one depth of a tree, from left to right."""

    in_any: np.ndarray
    in_all: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level by merging each group of ``FANOUT`` nodes into one."""
        group_starts = np.arange(0, len(self.smallest), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.in_any, group_starts),
            np.bitwise_and.reduceat(self.in_all, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def _build_leaf_level(sets: Ragged, sizes: np.ndarray, vocabulary: np.ndarray) -> Level:
    bit_indices = np.minimum(vocabulary.searchsorted(sets.values), len(vocabulary) - 1)
    in_vocabulary = vocabulary[bit_indices] == sets.values
    bit_indices = bit_indices[in_vocabulary]
    bitmaps = np.zeros((len(sets), len(vocabulary) // 64 + 1), np.uint64)
    flat_indices = (
        sets.row_numbers()[in_vocabulary] * bitmaps.shape[1] + bit_indices // 64
    )
    np.add.at(
        bitmaps.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return Level(bitmaps, bitmaps, sizes, sizes)


def _common_bits(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(i), np.int64)
    batch_size = WORDS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[i[batch]] & right[j[batch]]).sum(axis=1)
    return counts


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)


def similar_pairs(
    left: Ragged,
    left_sizes: np.ndarray,
    right: Ragged,
    right_sizes: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a boolean matrix of the left/right pairs with Jaccard similarity >= ``percent``.

    A row may omit tokens unique to its set, but its size must include them. Each token present on
    both sides gets a dedicated bit, so at the leaves both bounds equal the exact overlap.
    """
    vocabulary = np.intersect1d(left.values, right.values)
    if not len(vocabulary):
        return np.zeros((len(left), len(right)), bool)
    levels = [
        (
            _build_leaf_level(left, left_sizes, vocabulary),
            _build_leaf_level(right, right_sizes, vocabulary),
        )
    ]
    while max(len(level.smallest) for level in levels[-1]) > 1:
        levels.append(tuple(level.parents() for level in levels[-1]))

    undecided = np.ones((1, 1), bool)
    accepted = np.zeros((1, 1), bool)
    for a, b in reversed(levels):
        parent_indices = np.ix_(
            *(np.arange(len(level.smallest)) // FANOUT for level in (a, b))
        )
        undecided = undecided[parent_indices]
        accepted = accepted[parent_indices]
        i, j = np.nonzero(undecided)
        max_overlap = _common_bits(a.in_any, b.in_any, i, j)
        min_overlap = (
            max_overlap
            if a.in_all is a.in_any
            else _common_bits(a.in_all, b.in_all, i, j)
        )
        max_overlap = np.minimum(max_overlap, np.minimum(a.largest[i], b.largest[j]))
        min_size_sum = np.maximum(a.smallest[i], max_overlap) + np.maximum(
            b.smallest[j], max_overlap
        )
        all_similar = _meets_jaccard_threshold(
            min_overlap, a.largest[i] + b.largest[j], percent
        )
        accepted[i, j] = all_similar
        undecided[i, j] = (
            _meets_jaccard_threshold(max_overlap, min_size_sum, percent) & ~all_similar
        )
    return accepted


def min_reachable_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id reachable from each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        min_left_ids = np.where(adjacency, left_ids[:, None], sentinel).min(axis=0)
        right_ids = np.minimum(right_ids, min_left_ids)
        new_left_ids = np.minimum(
            left_ids, np.where(adjacency, right_ids, sentinel).min(axis=1)
        )
        if np.array_equal(new_left_ids, left_ids):
            return left_ids, right_ids
        left_ids = new_left_ids
