"""Test recompression consistency, and repeated span removal against a brute-force reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm.recompression import compress_pairs, compress_runs, window_anchors
from filmloom.llm.repeats import remove_repeated_spans
from filmloom.llm.words import Words
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def sliding_windows(words, width):
    return list(zip(*(words[start:] for start in range(width))))


def test_identical_runs_and_pairs_compress_to_same_symbol():
    runs = compress_runs(np.array([7, 7, 8, 7, 7, 9, 7, 7, 7], np.uint64)).symbols
    assert runs[[1, 3]].tolist() == [8, 9] and runs[0] == runs[2] != runs[4]
    pairs = compress_pairs(
        np.array([1, 2, 2, 1, 1, 2, 3, 2], np.uint64), seed=0
    ).symbols
    assert pairs[[1, 2]].tolist() == [2, 1] and pairs[0] == pairs[3] != pairs[4]


@pytest.mark.parametrize("width", [2, 3, 13, 50])
def test_equal_windows_have_equal_anchors_in_any_context(width):
    rng = random.Random(width)
    passage = generate_text(rng, 200, ["a", "a", "b", "c"])
    texts = [apply_random_edits(rng, passage, 3) for _ in range(40)] + [
        "a " * 99,
        "b " + "a b " * 70,
    ]
    anchor_by_window = {}
    for batch in (texts, texts[::-1], texts[3:4]):
        anchors = window_anchors(Words.split(pa.array(batch)).hashes(), width)
        for text, row in zip(batch, anchors):
            for window, anchor in zip(
                sliding_windows(text.split(), width), row, strict=True
            ):
                assert anchor_by_window.setdefault(window, anchor) == anchor


def test_anchors_are_sparse_and_rarely_collide():
    rng = random.Random(14)
    texts = pa.array([generate_text(rng, 20_000) for _ in range(2)])
    anchors_a, anchors_b = window_anchors(Words.split(texts).hashes(), 13)
    assert (
        len(set(anchors_a)) < 0.5 * len(anchors_a)
        and np.isin(anchors_a, anchors_b).mean() < 0.1
    )


def remove_repeats_brute_force(rows, width):
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(split_words(text), width):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            start + n
            for start, window in enumerate(sliding_windows(words, width))
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
            for n in range(width)
        }
        span_bounds = sorted(removed_positions ^ {pos + 1 for pos in removed_positions})
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), list(
            itertools.batched(span_bounds, 2)
        ), deduplicated_text


@pytest.mark.parametrize("width", [3, 13])
def test_removed_spans_match_brute_force(spark, large_inputs, width):
    rng = random.Random(15)
    passages = [generate_text(rng, size) for size in (12, 13, 14, 60)] + [
        "la " * 20,
        "a b " * 9,
    ]
    texts = [
        "\n".join(
            [generate_text(rng, rng.randrange(20)), *rng.choices(passages, k=n % 3)]
        )
        for n in range(90)
    ]
    texts += [generate_text(rng, 300, "ab") for _ in range(5)]
    texts += [
        apply_random_edits(rng, passages[3], 2),
        passages[3].upper(),
        f"{generate_text(rng, 20)} " * 2,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeated_spans(make_documents_df(spark, rows), width)
    assert_same_rows(result_df, remove_repeats_brute_force(rows, width))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
