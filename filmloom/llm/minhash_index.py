"""Size-partitioned MinHash index for containment search over short items.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
that contains it. Items are therefore partitioned by size, and documents are split into overlapping
windows of about twice that size. A containment threshold then gives a lower bound on the per-hash
collision probability between an item and some window, which determines how many hash functions
the partition needs.
"""

import math
from dataclasses import dataclass

import numpy as np

from filmloom.llm.ragged import Ragged, mix64, sizes_to_offsets, concat_ranges
from filmloom.llm.words import shingles

MIN_STRIDE = 4
FILTER_BITS_PER_ITEM = 6


def _hash_multipliers(n: int) -> np.ndarray:
    """Return ``n`` odd multipliers, each defining a pseudorandom permutation of 32-bit hashes."""
    return mix64(np.arange(n)).astype(np.uint32) | 1


@dataclass(frozen=True)
class SizePartition:
    """MinHash signatures for items with at most ``stride`` shingles of ``width`` words.

    Each array has one row per hash function. ``minima`` holds the sorted MinHash values and
    ``owners`` the corresponding item indices. ``filters`` is a bitmap of their low bits, which
    avoids the binary search for nearly all windows. ``fewest`` is the minimum number of shingles
    a text needs to contain any of the items.
    """

    width: int
    stride: int
    fewest: int
    minima: np.ndarray
    owners: np.ndarray
    filters: np.ndarray

    @classmethod
    def build(
        cls,
        shingle_sets: Ragged,
        items: np.ndarray,
        width: int,
        stride: int,
        percent: int,
        miss: float,
    ) -> "SizePartition":
        """Index ``items`` with a false negative rate of ``miss`` at ``percent`` containment."""
        shingle_sets = shingle_sets.take(items)
        min_size = int(shingle_sets.sizes.min())
        min_shingles = math.ceil(min_size * percent / 100)
        # A collision requires the item's minimum hash to come from a shared shingle and to also be
        # the minimum of the enclosing window.
        collision_prob = percent / 100 * min_size / (2 * stride + min_size)
        n_hashes = math.ceil(math.log(miss) / math.log(1 - collision_prob))
        values = shingle_sets.values.astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * m, shingle_sets.offsets[:-1])
                for m in _hash_multipliers(n_hashes)
            ]
        )
        filters = np.zeros(
            (n_hashes, 2 ** (len(items).bit_length() + FILTER_BITS_PER_ITEM)), bool
        )
        np.put_along_axis(filters, minhashes % filters.shape[1], True, axis=1)
        order = minhashes.argsort(axis=1)
        item_indices = items.astype(np.int32)[order]
        minhashes = np.take_along_axis(minhashes, order, axis=1)
        return cls(width, stride, min_shingles, minhashes, item_indices, filters)

    def candidates(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item indices where a window and an item share a MinHash value."""
        # A window spans two blocks. Each text is padded with a block repeating its last shingle.
        n_blocks = np.where(
            texts.sizes >= self.fewest, (texts.sizes - 1) // self.stride + 2, 0
        )
        text_indices = np.repeat(np.arange(len(texts)), n_blocks)
        starts = texts.offsets[text_indices] + self.stride * concat_ranges(0, n_blocks)
        last_positions = texts.offsets[text_indices + 1] - 1
        positions = np.minimum(starts + np.arange(self.stride)[:, None], last_positions)
        blocks = texts.values.astype(np.uint32)[positions]

        n_hashes, n_slots = self.filters.shape
        block_mins = np.empty((n_hashes, len(starts)), np.uint32)
        permuted = np.empty_like(blocks)
        for row, multiplier in zip(block_mins, _hash_multipliers(n_hashes)):
            np.multiply(blocks, multiplier, out=permuted).min(axis=0, out=row)
        signatures = np.minimum(block_mins[:, :-1], block_mins[:, 1:])

        candidate_texts, candidate_items = [], []
        is_same_text = text_indices[:-1] == text_indices[1:]
        for signature, minhashes, item_indices, bitmap in zip(
            signatures, self.minima, self.owners, self.filters
        ):
            windows = np.flatnonzero(
                bitmap.take(signature & (n_slots - 1)) & is_same_text
            )
            match_starts = minhashes.searchsorted(signature[windows])
            n_items = minhashes.searchsorted(signature[windows], "right") - match_starts
            if n_items.any():
                candidate_texts.append(np.repeat(text_indices[windows], n_items))
                candidate_items.append(
                    item_indices[concat_ranges(match_starts, n_items)]
                )
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *candidate_texts]), np.concatenate(
            [empty, *candidate_items]
        )


class ContainmentIndex:
    """Index for finding items with at least ``percent`` of their distinct shingles in a text."""

    def __init__(
        self, item_words: Ragged, shingle_words: int, percent: int, miss: float
    ):
        self._percent = percent
        self._widths = np.minimum(item_words.sizes, shingle_words)
        by_width = {
            w: shingles(item_words, w).distinct()
            for w in set(self._widths.tolist()) - {0}
        }
        rows = [
            by_width[w][i] if w else item_words[i]
            for i, w in enumerate(self._widths.tolist())
        ]
        self.sets = Ragged(
            np.concatenate([np.zeros(0, np.uint64), *rows]),
            sizes_to_offsets(np.array([len(row) for row in rows], np.int64)),
        )
        strides = np.maximum(2 ** np.frexp(self.sets.sizes - 1)[1], MIN_STRIDE)
        partition_keys = np.column_stack([self._widths, strides])
        self._partitions = [
            SizePartition.build(
                self.sets,
                np.flatnonzero((partition_keys == key).all(axis=1)),
                *key,
                percent,
                miss
            )
            for key in np.unique(partition_keys[self._widths > 0], axis=0).tolist()
        ]

    def search(self, text_words: Ragged) -> np.ndarray:
        """Return a (text index, item index, exact shared shingle count) row for each match."""
        matches = [np.zeros((0, 3), np.int64)]
        for width in {partition.width for partition in self._partitions}:
            texts = shingles(text_words, width)
            pairs = [
                part.candidates(texts)
                for part in self._partitions
                if part.width == width
            ]
            pair_keys = np.unique(
                np.hstack([text * len(self.sets) + item for text, item in pairs])
            )
            text_indices, item_indices = np.divmod(pair_keys, len(self.sets))
            candidate_texts, group_starts = np.unique(text_indices, return_index=True)
            for text, items in zip(
                candidate_texts, np.split(item_indices, group_starts[1:])
            ):
                item_sets = self.sets.take(items)
                n_shared = item_sets.where(np.isin(item_sets.values, texts[text])).sizes
                rows = np.column_stack([np.full(len(items), text), items, n_shared])
                matches.append(rows[100 * n_shared >= self._percent * item_sets.sizes])
        return np.concatenate(matches)
