"""Split batches of texts into words and word shingles with deterministic 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
WHITESPACE_CHARS = "\t\n\v\f\r"
# No-break spaces, guillemets, the General Punctuation block, and CJK spaces and punctuation.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}\x{AB}\x{BB}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str, uppercase: str = "") -> bytes:
    """Build a byte table that maps ``separators`` to spaces and ``uppercase`` to lowercase."""
    replacements = " " * len(separators) + uppercase.lower()
    return bytes.maketrans((separators + uppercase).encode(), replacements.encode())


PRESERVE_CASE_TABLE = _build_translation_table(WHITESPACE_CHARS)
ASCII_LOWERCASE_TABLE = _build_translation_table(
    WHITESPACE_CHARS, string.ascii_uppercase
)
STRIP_PUNCTUATION_TABLE = _build_translation_table(
    WHITESPACE_CHARS + string.punctuation
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the words by text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE
    ) -> "Words":
        """Apply ``translation_table`` and split on spaces. A null text has no words."""
        raw = Ragged.from_binary(texts)
        data = np.frombuffer(
            raw.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[raw.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, raw.offsets), raw.offsets
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Split into lowercase words without punctuation, preserving character positions."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        )
        return cls.split(cleaned, STRIP_PUNCTUATION_TABLE)

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Treat each text as a single word, including its whitespace."""
        raw = Ragged.from_binary(texts)
        data = np.append(raw.values, np.full(8, SPACE, np.uint8))
        return cls(
            data,
            raw.offsets[:-1],
            raw.offsets[1:],
            np.arange(len(raw) + 1),
            raw.offsets,
        )

    def hashes(self) -> Ragged:
        """Hash each word by summing its 8-byte chunks, each mixed with its position."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_offsets = sizes_to_offsets(n_chunks)
        byte_offsets = np.repeat(self.starts - 8 * chunk_offsets[:-1], n_chunks)
        byte_offsets += np.arange(0, 8 * len(byte_offsets), 8)
        bytes_left = np.repeat(self.ends, n_chunks) - byte_offsets
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunk_hashes = mix64(
            uint64_view[byte_offsets] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        prefix_sums = np.zeros(len(chunk_hashes) + 1, np.uint64)
        np.cumsum(mix64(chunk_hashes + bytes_left.view(np.uint64)), out=prefix_sums[1:])
        return Ragged(np.diff(prefix_sums[chunk_offsets]), self.offsets)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` with single spaces, returning one value per text."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = Ragged(self.data, bounds).to_binary()
        word_indices = np.flatnonzero(mask)
        word_lists = pa.LargeListArray.from_arrays(
            np.searchsorted(word_indices, self.offsets),
            words_and_gaps.take(2 * word_indices),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))

    def character_spans(self, row: int) -> np.ndarray:
        """Return the start and end offset, in code points, of each word in the text at ``row``."""
        word_slice = slice(self.offsets[row], self.offsets[row + 1])
        start, end = self.text_starts[row : row + 2]
        char_offsets = sizes_to_offsets(self.data[start:end] & 0xC0 != 0x80)
        return char_offsets[
            np.column_stack([self.starts[word_slice], self.ends[word_slice]]) - start
        ]


def window_starts(words: Ragged, width: int) -> Ragged:
    """Return the start index in ``words.values`` of each text's windows of ``width`` words."""
    n_windows = np.maximum(words.sizes - width + 1, 0)
    return Ragged(
        concat_ranges(words.offsets[:-1], n_windows), sizes_to_offsets(n_windows)
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every sliding window of ``width`` words, in text order."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = words.values[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[offset : offset + n_windows]
    starts = window_starts(words, width)
    return Ragged(mix64(hashes[starts.values]), starts.offsets)


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingles.

    A non-empty text with fewer than ``width`` words is padded to produce one shingle.
    """
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    return shingles(
        Ragged(padded, words.offsets + sizes_to_offsets(pad_sizes)), width
    ).distinct()
