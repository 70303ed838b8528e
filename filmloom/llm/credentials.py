"""Detect credentials in text, including multi-part credentials whose parts appear close together.

Strong matches, such as an access key or a long value assigned to a password, are always reported.
Weak matches (a username, short password, bare 40-character key or host) are too common for that.
They are reported only when linked to a complementary match in the same paragraph: a secret links
to an identifier or an endpoint, and vice versa.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filmloom.functions.names import quoted
from filmloom.llm.batches import map_texts, select_text_columns

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE_CHARS = 200
PLACEHOLDER = "[REDACTED]"
SLICE_BYTES = 2**22


class Detector(NamedTuple):
    """A regex rule for one kind of credential part. Its matches are leftmost and non-overlapping.

    A match counts if its ``value`` group has at least ``min_chars`` characters, and its span is
    that of the ``part`` group. Either falls back to the whole match if the group is not defined.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    min_chars: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

# Order matters: it breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_chars=12,
    ),
    Detector("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, True, r"[0-9a-f]{16,}"),
    Detector(
        "short_secret",
        SECRET,
        False,
        rf"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)_?key){_ASSIGNMENT_PATTERN}"
        r"""(?P<part>[^\s"',;\[<]{4,})""",
    ),
    Detector("url_password", SECRET, False, r"://[^\s:/@]+:(?P<part>[^\s/@\[]+)@"),
    Detector("bare_key", SECRET, False, r"[A-Za-z0-9+/]{40,}"),
    Detector("session_key_id", IDENTIFIER, False, r"\bASIA[A-Z0-9]{16}\b"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i:user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}"
        r"(?P<part>[A-Za-z0-9_.@-]{2,})",
    ),
    Detector("url_user", IDENTIFIER, False, r"://(?P<part>[^\s:/@\[]+):[^\s/@]+@"),
    Detector(
        "url_host", ENDPOINT, False, rf"://(?:[^\s/@]+@)?(?P<part>{_HOST_PATTERN})"
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?i:host(?:_?name)?|server){_ASSIGNMENT_PATTERN}(?P<part>{_HOST_PATTERN})",
    ),
)
_PATTERNS = [re.compile(detector.pattern, re.ASCII) for detector in DETECTORS]
# A text with neither a strong match nor a secret cannot produce spans, so it can be skipped.
_PREFILTER_PATTERN = "|".join(
    re.sub(r"\(\?P<\w+>", "(?:", detector.pattern)
    for detector in DETECTORS
    if detector.strong or detector.role == SECRET
)
_MIXED_ALNUM_PATTERN = re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])")
_PARAGRAPH_BREAK_PATTERN = re.compile(r"\n[ \t\r]*\n")


def find_credentials(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    max_distance: int = MAX_LINK_DISTANCE_CHARS,
) -> DataFrame:
    """Return each row's credential ``spans``: ``kind``, ``start``, ``end`` and a ``linked`` flag.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by
    ``DETECTORS`` order. Two matches are linked if they are at most ``max_distance`` characters
    apart with no blank line between them. A weak match inside a strong one is not reported
    separately. Links never cross documents, so no shuffle is needed.

    Null or empty text has no spans. Duplicate rows and null ids are preserved, and the output
    column replaces any ``keep`` column with the same name.
    """

    def scan_batch(batch: pa.RecordBatch) -> Sequence:
        spans_by_row = _scan(batch["text"], max_distance)
        return [[spans_by_row.get(row, []) for row in range(len(batch))]]

    schema = (
        "spans array<struct<kind: string, start: long, end: long, linked: boolean>>"
    )
    return map_texts(
        select_text_columns(docs, keep), scan_batch, schema, keep, SLICE_BYTES
    )


def redact_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE_CHARS
) -> DataFrame:
    """Replace each run of overlapping or adjacent credential spans in ``text`` with a placeholder.

    All rows and columns are otherwise unchanged, including null texts.
    """

    def redact_batch(batch: pa.RecordBatch) -> Sequence:
        texts = batch["text"]
        spans_by_row = _scan(texts, max_distance)
        redacted = [
            _redact_spans(texts[row].as_py(), spans)
            for row, spans in spans_by_row.items()
        ]
        replace_mask = np.isin(np.arange(len(texts)), list(spans_by_row))
        return [
            pc.replace_with_mask(texts, replace_mask, pa.array(redacted, texts.type))
        ]

    return map_texts(
        docs, redact_batch, "text string", docs.columns, SLICE_BYTES
    ).select(*map(quoted, docs.columns))


def _scan(texts: pa.Array, max_distance: int) -> dict[int, list[tuple]]:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    return {
        row: _detect_spans(texts[row].as_py(), max_distance)
        for row in candidate_rows.to_pylist()
    }


def _find_candidates(text: str) -> np.ndarray:
    """Return a sorted array with one (start, detector index, end) row per candidate match."""
    candidates = []
    for detector_idx, (detector, pattern) in enumerate(zip(DETECTORS, _PATTERNS)):
        value_group, part_group = (
            pattern.groupindex.get(name, 0) for name in ("value", "part")
        )
        for match in pattern.finditer(text):
            is_plain_word = (
                detector.kind == "bare_key" and not _MIXED_ALNUM_PATTERN.match(match[0])
            )
            if len(match[value_group]) >= detector.min_chars and not is_plain_word:
                candidates.append(
                    (match.start(part_group), detector_idx, match.end(part_group))
                )
    return np.array(sorted(candidates), np.int64).reshape(-1, 3)


def _detect_spans(text: str, max_distance: int) -> list[tuple]:
    candidates = _find_candidates(text)
    is_strong = np.array(
        [DETECTORS[detector_idx].strong for detector_idx in candidates[:, 1]], bool
    )
    is_secret = np.array(
        [DETECTORS[detector_idx].role == SECRET for detector_idx in candidates[:, 1]],
        bool,
    )
    # Offset each paragraph by more than max_distance so that links cannot cross paragraphs.
    paragraph_breaks = [
        match.start() for match in _PARAGRAPH_BREAK_PATTERN.finditer(text)
    ]
    offsets = np.searchsorted(paragraph_breaks, candidates[:, 0]) * (max_distance + 1)
    starts = candidates[:, 0] + offsets
    ends = candidates[:, 2] + offsets

    def interval_semi_join(
        mask: np.ndarray, max_start: np.ndarray, min_end: np.ndarray
    ) -> np.ndarray:
        """Semi-join against the masked intervals in one sweep, without enumerating pairs."""
        running_max_end = np.maximum.accumulate(np.append(-np.inf, ends[mask]))
        return running_max_end[starts[mask].searchsorted(max_start, "right")] >= min_end

    is_distinct = is_strong | ~interval_semi_join(is_strong, starts, ends)
    near_secret, near_non_secret = (
        interval_semi_join(
            is_distinct & role_mask, ends + max_distance, starts - max_distance
        )
        for role_mask in (is_secret, ~is_secret)
    )
    linked = np.where(is_secret, near_non_secret, near_secret)
    reported = is_distinct & (is_strong | linked)
    return [
        (DETECTORS[detector_idx].kind, start, end, is_linked)
        for (start, detector_idx, end), is_linked in zip(
            candidates[reported].tolist(), linked[reported].tolist()
        )
    ]


def _redact_spans(text: str, spans: Sequence[tuple]) -> str:
    segments, cursor = [], 0
    for span_idx, (_, start, end, _) in enumerate(spans):
        if start > cursor or not span_idx:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])
