"""Detect license notices and license texts in documents using Dice similarity on word bigrams.

The Dice coefficient of a passage's bigram set P and a template's bigram set T is
2|P & T| / (|P| + |T|). To reach a threshold d, both |P| and |P & T| must be at least
|T| d / (2 - d), and |P| must be at most |T| (2 - d) / d. The lower bound prunes nearly all
templates at the document level, and the upper bound limits the passages compared with the rest.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, lit, try_element_at

from filmloom.llm.batches import map_texts, select_text_columns
from filmloom.llm.license_texts import CATEGORIES, TEMPLATES, LicenseTemplate
from filmloom.llm.ragged import Ragged, sizes_to_offsets
from filmloom.llm.words import Words, shingles

MIN_DICE = 0.8
FLOAT_TOLERANCE = 1e-9


class _CandidateMatch(NamedTuple):
    """A match over bigrams ``[start, end)``; ``merit`` is shared minus differing bigram count."""

    merit: int
    dice: float
    template: int
    start: int
    end: int


class _TemplateIndex:
    """Per-template bigram sets, with an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        self._templates = list(templates)
        self._min_dice = np.maximum(
            [template.min_dice for template in templates], min_dice
        )
        texts = pa.array([template.text for template in templates], pa.string())
        bigrams = shingles(Words.normalised(texts).hashes(), 2)
        self._sets = bigrams.distinct()
        if not self._sets.sizes.all():
            raise ValueError("A licence template needs at least two words")
        min_size_ratio = self._min_dice / (2 - self._min_dice)
        self._fewest = np.ceil(self._sets.sizes * min_size_ratio - FLOAT_TOLERANCE)
        self._longest = (bigrams.sizes / min_size_ratio + FLOAT_TOLERANCE).astype(int)
        self._known, posting_sizes = np.unique(self._sets.values, return_counts=True)
        postings = self._sets.row_numbers()[self._sets.values.argsort()]
        self._owners = Ragged(postings, sizes_to_offsets(posting_sizes))

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the non-overlapping license matches for each text."""
        words = Words.normalised(texts)
        bigrams = shingles(words.hashes(), 2)
        is_candidate = self._overlaps(bigrams) >= self._fewest
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = [
                candidate
                for template_idx in np.flatnonzero(is_candidate[row])
                for candidate in self._passages(bigrams[row], template_idx)
            ]
            spans = words.character_spans(row)
            matches[row] = [
                (
                    *self._templates[template_idx][:2],
                    dice,
                    spans[start, 0],
                    spans[end, 1],
                )
                for _, dice, template_idx, start, end in _remove_overlaps(
                    candidates, len(spans)
                )
            ]
        return matches

    def _overlaps(self, bigrams: Ragged) -> np.ndarray:
        """Count the distinct bigrams that each text shares with each template."""
        is_indexed = pc.is_in(pa.array(bigrams.values), pa.array(self._known))
        indexed = bigrams.where(is_indexed.to_numpy(zero_copy_only=False)).distinct()
        postings = self._owners.take(self._known.searchsorted(indexed.values))
        overlaps = np.zeros((len(bigrams), len(self._sets)), np.int64)
        np.add.at(
            overlaps,
            (np.repeat(indexed.row_numbers(), postings.sizes), postings.values),
            1,
        )
        return overlaps

    def _passages(
        self, bigrams: np.ndarray, template_idx: int
    ) -> Iterator[_CandidateMatch]:
        """Yield the best match starting at each run of template bigrams, if it is similar enough."""
        template_set = self._sets[template_idx]
        max_length = self._longest[template_idx]
        hits = (
            template_set[template_set.searchsorted(bigrams) % len(template_set)]
            == bigrams
        )
        positions = np.flatnonzero(hits)
        window_hits = positions.searchsorted(positions + max_length) - np.arange(
            len(positions)
        )
        is_run_start = np.diff(positions, prepend=-2) > 1
        for start in positions[
            is_run_start & (window_hits >= self._fewest[template_idx])
        ].tolist():
            window = slice(start, start + max_length)
            is_new = np.zeros(len(bigrams[window]), bool)
            is_new[np.unique(bigrams[window], return_index=True)[1]] = True
            n_shared = np.cumsum(is_new & hits[window])
            size_sum = np.cumsum(is_new) + len(template_set)
            # Break ties by the last end position, since a template may end on a repeated bigram.
            last = (
                len(n_shared)
                - 1
                - int((hits[window] * n_shared / size_sum)[::-1].argmax())
            )
            if (dice := 2 * n_shared[last] / size_sum[last]) >= self._min_dice[
                template_idx
            ] - FLOAT_TOLERANCE:
                score = 3 * n_shared[last] - size_sum[last]
                yield _CandidateMatch(
                    score, dice, template_idx, start, start + last + 1
                )


def _remove_overlaps(
    candidates: Sequence[_CandidateMatch], n_words: int
) -> list[_CandidateMatch]:
    covered, selected = np.zeros(n_words, bool), []
    for candidate in sorted(candidates, key=lambda m: (-m.merit, -m.dice, m.template)):
        if not covered[candidate.start : candidate.end].any():
            covered[candidate.start : candidate.end] = True
            selected.append(candidate)
    return sorted(selected, key=lambda m: m.start)


def find_licenses(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add a ``matches`` array of ``license``, ``category``, ``dice``, ``start`` and ``end``.

    Matching ignores case, punctuation and line breaks. Offsets are in code points, and ``end`` is
    exclusive. When matches overlap, the one with the highest count of shared minus differing
    bigrams is kept; ties go to the higher Dice score, then the earlier template. No shuffle is
    required.

    Null or empty texts have no matches. Duplicate rows and null IDs are preserved, and ``matches``
    replaces any column of the same name in ``keep``.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    index = _TemplateIndex(templates, min_dice)
    match_schema = "struct<license: string, category: string, dice: double, start: long, end: long>"
    return map_texts(
        select_text_columns(docs, keep),
        lambda batch: [index.search(batch["text"])],
        f"matches array<{match_schema}>",
        keep,
    )


def strictest_category(matches: Column) -> Column:
    """Return the most restrictive license category, or null if there are no matches."""
    matched_categories = array_intersect(lit(list(CATEGORIES)), matches["category"])
    return try_element_at(matched_categories, lit(-1))
