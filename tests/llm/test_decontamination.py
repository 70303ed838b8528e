"""Test the MinHash search against a brute-force comparison of every item with every document."""

import random
import re
from pathlib import Path

import pytest

from filmloom.llm.decontamination import drop_contaminated, find_leaks
from filmloom.session import temporary_settings
from filmloom.workspace import materialize, get_shared_dir
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import make_df
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text):
    return re.findall(r"\w+", (text or "").lower())


def make_shingles(words, width):
    return set(zip(*(words[start:] for start in range(width))))


def find_leaks_brute_force(text, items, percent):
    doc_shingles = {
        width: make_shingles(split_normalized_words(text), width)
        for width in range(1, 6)
    }
    leaks = []
    for item_id, item in set(items):
        if width := min(len(split_normalized_words(item)), 5):
            item_shingles = make_shingles(split_normalized_words(item), width)
            if 100 * len(item_shingles & doc_shingles[width]) >= percent * len(
                item_shingles
            ):
                leaks.append(
                    (
                        item_id,
                        len(item_shingles & doc_shingles[width]),
                        len(item_shingles),
                    )
                )
    return sorted(leaks, key=lambda leak: (leak[0] is not None, leak))


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, 10**7), (50, 15_000)])
def test_leaks_match_brute_force(spark, percent, block_bytes):
    rng = random.Random(percent)
    items = [
        (n, generate_text(rng, rng.choice([3, 5, 6, 14, 20, 21, 60, 300])))
        for n in range(40)
    ]
    items += [
        items[0],
        (40, None),
        (41, ""),
        (42, "?!"),
        (None, generate_text(rng, 20)),
    ]
    items.append((43, "over and " * 40))
    rows = make_edge_case_rows()
    for i, (_, item) in enumerate(items * 3):
        leaked = apply_random_edits(rng, item or "", i % 3)
        leaked = leaked.replace(" ", ",\n").replace("é", "É") if i % 2 else leaked
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 7, 2000])) for _ in range(2)
        )
        rows.append((i, f"{prefix} “{leaked}” {suffix}"))
    expected = [
        (doc_id, find_leaks_brute_force(text, items, percent)) for doc_id, text in rows
    ]
    assert sum(bool(leaks) for _, leaks in expected) > 60

    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        benchmark_df,
        percent=percent,
        block_bytes=block_bytes,
    )
    assert_same_rows(leaks_df, expected)


def test_detects_non_contiguous_and_very_long_items(spark):
    rng = random.Random(2)
    question, answer, long_text = (
        generate_text(rng, size) for size in (20, 20, 70_000)
    )
    items = [(1, f"{question} {answer}"), (2, long_text), (3, "la " * 100_000)]
    rows = [
        (1, f"{answer} {generate_text(rng, 9_000)} {question}"),
        (2, long_text),
        (3, "la " * 9),
    ]
    docs_df = make_documents_df(spark, rows + [(0, generate_text(rng, 9))] * 3_000)
    leaks_df = find_leaks(docs_df, make_df(spark, BENCHMARK_SCHEMA, items)).where(
        "size(leaks) > 0"
    )
    assert_same_rows(
        leaks_df.select("doc_id", "leaks.item_id"), [(n, [n]) for n in (1, 2, 3)]
    )


def test_drop_contaminated_preserves_all_columns(spark):
    item = "which of these rivers is the longest one"
    docs_df = make_documents_df(
        spark, [(1, f"Quiz: {item.upper()}?"), (2, "which of these"), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, [(7, item)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, docs_df.where("doc_id > 1").collect())


def get_shared_dir_bytes(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    return sum(file.stat().st_size for file in shared_dir.rglob("*.parquet"))


def test_multi_block_benchmark_does_not_materialize_corpus(spark, large_inputs):
    rng = random.Random(3)
    items = [(n, generate_text(rng, 20)) for n in range(6)]
    clean_rows = [(n, generate_text(rng, 5_000)) for n in range(20)] + [
        (20, None),
        (None, ""),
    ]
    docs_df = materialize(
        make_documents_df(
            spark, clean_rows + [(n, items[1][1]) for n in range(100, 160)]
        )
    )
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        bytes_before = get_shared_dir_bytes(spark)
        clean_df = drop_contaminated(
            docs_df, make_df(spark, BENCHMARK_SCHEMA, items), block_bytes=1_500
        )
        assert get_shared_dir_bytes(spark) - bytes_before < len(clean_rows[0][1])
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    single_item_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    empty_df = make_df(spark, BENCHMARK_SCHEMA, [])
    assert find_leaks(make_documents_df(spark, []), single_item_df).collect() == []
    assert find_leaks(make_documents_df(spark, [(1, "a b")]), empty_df).collect() == [
        (1, [])
    ]
    assert find_leaks(
        make_documents_df(spark, [(1, None)]), single_item_df
    ).collect() == [(1, [])]
