"""Recompression of word sequences, used to compute an anchor hash for each window of words.

Two kinds of step shorten a sequence. Run compression replaces each run of equal symbols with one
symbol. Pair compression randomly partitions the alphabet into left and right symbols and merges
each adjacent left-right pair. New symbols are hashes of the content they replace, so they are
consistent across tasks without a shared dictionary.

Whether two adjacent symbols merge depends only on those two symbols. Every occurrence of a window
therefore compresses to the same symbols, except at its boundaries; this shared part is its core.
The window's anchor is the hash of the last adjacent pair to survive in its core, so identical
windows always have the same anchor.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from filmloom.llm.ragged import GOLDEN_GAMMA, Ragged, mix64
from filmloom.llm.words import window_starts

PAIR_STEPS_PER_RUN_STEP = 6


@dataclass(frozen=True)
class CompressionStep:
    """The result of one compression step.

    ``symbols`` and ``firsts`` are indexed by output symbol, and the other fields by input symbol.
    """

    symbols: np.ndarray
    firsts: np.ndarray
    parents: np.ndarray
    may_join_left: np.ndarray
    may_join_right: np.ndarray


def compress_runs(symbols: np.ndarray) -> CompressionStep:
    """Replace each run of equal symbols with a hash of the symbol and the run length."""
    is_start = np.append(True, symbols[1:] != symbols[:-1])
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(symbols))
    compressed = symbols[starts]
    runs = np.flatnonzero(lengths > 1)
    compressed[runs] = mix64(compressed[runs] ^ mix64(lengths[runs]))
    all_true = np.ones(len(symbols), bool)
    return CompressionStep(
        compressed, starts, np.cumsum(is_start) - 1, all_true, all_true
    )


def compress_pairs(symbols: np.ndarray, seed: int) -> CompressionStep:
    """Replace each adjacent left-right pair of symbols with a hash of the pair."""
    is_left = (symbols >> (seed % 64)) & 1 == 1
    is_start = np.append(True, ~is_left[:-1] | is_left[1:])
    starts = np.flatnonzero(is_start)
    pair_ends = np.flatnonzero(~is_start)
    parents = np.cumsum(is_start) - 1
    compressed = symbols[starts]
    compressed[parents[pair_ends]] = mix64(
        symbols[pair_ends - 1] * GOLDEN_GAMMA + symbols[pair_ends]
    )
    return CompressionStep(compressed, starts, parents, ~is_left, is_left)


def window_anchors(words: Ragged, width: int) -> Ragged:
    """Return the anchor hash of every window of ``width`` words, in text order."""
    windows = window_starts(words, width)
    anchors = np.empty(len(windows.values), np.uint64)
    symbols = words.values
    word_offsets = np.arange(len(words.values) + 1)
    # The core of window ``pending[i]`` spans symbols ``first[i]`` to ``last[i]``, inclusive.
    pending = np.arange(len(anchors))
    first = windows.values
    last = windows.values + width - 1
    for iteration in count():
        if not len(pending):
            return Ragged(anchors, windows.offsets)
        is_pair_step = iteration % (PAIR_STEPS_PER_RUN_STEP + 1)
        step = (
            compress_pairs(symbols, iteration)
            if is_pair_step
            else compress_runs(symbols)
        )
        new_first = (step.parents + step.may_join_left)[first]
        new_last = (step.parents - step.may_join_right)[last]

        has_pair = new_first < new_last
        finished = np.flatnonzero(~has_pair)
        active = np.flatnonzero(has_pair)
        first_pair = first[finished]
        last_pair = last[finished] - 1
        pair_lengths = word_offsets[2:] - word_offsets[:-2]
        longer_pair = np.where(
            pair_lengths[first_pair] >= pair_lengths[last_pair], first_pair, last_pair
        )
        anchors[pending[finished]] = mix64(
            symbols[longer_pair] * GOLDEN_GAMMA + symbols[longer_pair + 1]
        )

        pending = pending[active]
        first = new_first[active]
        last = new_last[active]
        symbols = step.symbols
        word_offsets = np.append(word_offsets[step.firsts], word_offsets[-1])
