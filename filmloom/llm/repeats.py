"""Remove text spans that already appear in an earlier document.

Recompression assigns each word window a high-level anchor symbol, shared by several neighbouring
windows. The first shuffle finds the anchors unique to one document, whose windows cannot be
duplicates. Only the remaining candidate windows are shuffled, to find the first document containing
each. Both shuffles are plain aggregations that emit one document per key, so a span may occur in
any number of documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode

from filmloom.llm.batches import map_texts
from filmloom.llm.ragged import Ragged, mix64
from filmloom.llm.recompression import window_anchors
from filmloom.llm.words import Words, shingles, window_starts
from filmloom.workspace import frees_its_steps, materialize

WINDOW_WORDS = 13


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans
    as word indices ``start`` and ``end`` (exclusive), and the remaining words joined by single
    spaces as ``text``. Words are split on ASCII whitespace without normalisation, and windows are
    compared by 64-bit hash. Duplicates are detected on the original input, before any removal.

    A null text has no words. Duplicates within a document, or across rows with the same id, are
    kept. A row with a null id is not deduplicated and causes no removals from other rows.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words")
    flagged_docs = _flag_candidate_windows(docs.select("doc_id", "text"), window_words)
    first_occurrences = materialize(_find_first_occurrences(flagged_docs, window_words))

    def remove_spans(batch: pa.RecordBatch) -> Sequence:
        words = Words.split(batch["text"])
        hashes = words.hashes()
        is_candidate = _get_candidate_mask(batch)
        is_first = _isin_per_row(
            shingles(hashes, window_words).where(is_candidate), batch["firsts"]
        )
        duplicate_starts = window_starts(hashes, window_words).values[is_candidate][
            ~is_first
        ]
        span_ends = np.zeros(len(hashes.values), np.int64)
        span_ends[duplicate_starts] = duplicate_starts + window_words
        is_removed = np.maximum.accumulate(span_ends) > np.arange(len(span_ends))
        n_removed = hashes.where(is_removed).sizes
        return (
            hashes.sizes,
            n_removed,
            _marked_word_spans(is_removed, hashes.offsets),
            words.joined(~is_removed),
        )

    spans_type = "array<struct<start: long, end: long>>"
    schema = f"n_words long, n_removed long, removed {spans_type}, text string"
    return map_texts(
        flagged_docs.join(first_occurrences, "doc_id", "left"), remove_spans, schema
    )


@frees_its_steps
def _flag_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Add ``suspects``, a mask with one byte per window, set if another document has its anchor."""

    def compute_anchors(batch: pa.RecordBatch) -> Ragged:
        return window_anchors(Words.split(batch["text"]).hashes(), width)

    def list_distinct_anchors(batch: pa.RecordBatch) -> Sequence:
        return [compute_anchors(batch).distinct().to_lists()]

    def flag_candidates(batch: pa.RecordBatch) -> Sequence:
        anchors = compute_anchors(batch)
        has_id = np.repeat(
            batch["doc_id"].is_valid().to_numpy(zero_copy_only=False), anchors.sizes
        )
        is_candidate = has_id & ~_isin_per_row(anchors, batch["private"])
        return [Ragged(is_candidate.view(np.uint8), anchors.offsets).to_binary()]

    unique_anchors = materialize(
        map_texts(
            texts.where("doc_id IS NOT NULL"),
            list_distinct_anchors,
            "anchors array<long>",
        )
        .select("doc_id", explode("anchors").alias("anchor"))
        .groupBy("anchor")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_rows"))
        .where("n_rows = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("anchor").alias("private"))
    )
    return map_texts(
        texts.join(unique_anchors, "doc_id", "left"),
        flag_candidates,
        "suspects binary",
        texts.columns,
    )


def _get_candidate_mask(batch: pa.RecordBatch) -> np.ndarray:
    return Ragged.from_binary(batch["suspects"], bool).values


def _find_first_occurrences(flagged_docs: DataFrame, width: int) -> DataFrame:
    """Collect into ``firsts`` each ``doc_id``'s candidate windows that no smaller id contains."""

    def list_candidate_windows(batch: pa.RecordBatch) -> Sequence:
        windows = shingles(Words.split(batch["text"]).hashes(), width)
        return [windows.where(_get_candidate_mask(batch)).to_lists()]

    return (
        map_texts(flagged_docs, list_candidate_windows, "windows array<long>")
        .select("doc_id", explode("windows").alias("window"))
        .groupBy("window")
        .agg(F.min("doc_id").alias("doc_id"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("window").alias("firsts"))
    )


def _isin_per_row(hashes: Ragged, lookup_lists: pa.Array) -> np.ndarray:
    """Return a mask of the hashes that appear in the lookup list of the same row."""
    probe_keys, lookup_keys = (
        pa.array(side.values + np.repeat(mix64(np.arange(len(side))), side.sizes))
        for side in (hashes, Ragged.from_lists(lookup_lists))
    )
    return pc.is_in(probe_keys, lookup_keys).to_numpy(zero_copy_only=False)


def _marked_word_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each text's spans of consecutive words for which ``mask`` is true."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    span_offsets = starts.searchsorted(offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)
