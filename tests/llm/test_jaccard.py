"""Test signature trees and the Jaccard similarity join against an all-pairs comparison."""

import random
import string

import numpy as np
import pytest

from filmloom.llm import jaccard, signature_trees
from filmloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from filmloom.llm.ragged import Ragged, sizes_to_offsets
from filmloom.llm.signature_trees import similar_pairs
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def to_ragged(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    values = np.array([token for tokens in sets for token in tokens], np.uint64)
    return Ragged(values, sizes_to_offsets(sizes)), sizes


@pytest.mark.parametrize("percent", [1, 50, 85, 100])
def test_similar_pairs_match_brute_force(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(400), size)) for size in (1, 2, 20, 21, 150)]
    left_sets, right_sets = (
        sorted((rng.choice(base_sets) | {rng.randrange(9)} for _ in range(n)), key=len)
        for n in (70, 9)
    )
    expected = [
        [meets_jaccard_threshold(left, right, percent) for right in right_sets]
        for left in left_sets
    ]
    assert (
        similar_pairs(*to_ragged(left_sets), *to_ragged(right_sets), percent).tolist()
        == expected
    )


def test_whole_trees_are_accepted_or_pruned_at_root(monkeypatch):
    batch_sizes = []
    original_common_bits = signature_trees._common_bits

    def spy_common_bits(left, right, i, j):
        batch_sizes.append(len(i))
        return original_common_bits(left, right, i, j)

    monkeypatch.setattr(signature_trees, "_common_bits", spy_common_bits)
    similar = to_ragged([{*range(50), 100 + n} for n in range(200)])
    dissimilar = to_ragged([{*range(40, 90), 100 + n % 5} for n in range(200)])
    assert (
        similar_pairs(*similar, *similar, 85).all()
        and not similar_pairs(*similar, *dissimilar, 85).any()
    )
    assert max(batch_sizes) == 1


def find_components_brute_force(rows, similarity):
    def make_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWER))
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [make_shingles(text) for _, text in rows]
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and len(left) < 3 * len(right) < 9 * len(left)
            if meets_jaccard_threshold(left, right, similarity.percent)
        }
        for i, left in enumerate(shingle_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), component_id, len(neighbors[index])


@pytest.mark.parametrize(
    ("similarity", "count_links", "tree_sets"),
    [
        (SimilarityConfig(4, 85), True, 512),
        (SimilarityConfig(5, 80), True, 3),
        (SimilarityConfig(4, 85), False, 4),
    ],
)
def test_components_match_brute_force(
    spark, large_inputs, similarity, count_links, tree_sets
):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 40)
    texts = ["A b", "a  B", "É", "é", "a b c"]
    for size in (12, 40, 90, 200):
        original = f"{generate_text(rng, size)} {boilerplate}"
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(25)
        ]
    texts.append(generate_text(rng, 80))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    # Boundary cases: pairs sharing exactly 17 of 20 four-word and 16 of 20 five-word shingles.
    for prefix, sizes in (("x", (23, 20)), ("y", (24, 20))):
        texts += [" ".join(f"{prefix}{n}" for n in range(size)) for size in sizes]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    components_df = jaccard_components(
        make_documents_df(spark, rows), similarity, count_links, tree_sets
    )
    expected = find_components_brute_force(rows, similarity)
    assert_same_rows(
        components_df, [row if count_links else row[:3] for row in expected]
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(4), 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (9, "other"),
    ]
    rows += [(7, None), (8, ""), (8, ""), (None, "nameless"), (None, "NAMELESS")]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(3,), (9,), (7,), (8,), (None,)]
    )


def test_counts_links_in_large_duplicate_groups_without_enumerating_pairs(spark):
    text = generate_text(random.Random(5), 60)
    n = 3_000
    docs_df = spark.range(2 * n).selectExpr(
        "id AS doc_id", f"'{text} ' || least(id, {n}) AS text"
    )
    counts_df = (
        jaccard_components(docs_df, count_links=True)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert counts_df.collect() == [(0, 2 * n - 1, 2 * n)]


def test_near_duplicate_group_avoids_quadratic_traversals(spark, monkeypatch):
    original_traverse = jaccard._traverse
    pair_counts = []

    def spy_traverse(pairs, percent):
        pair_counts.append(pairs.count())
        return original_traverse(pairs, percent)

    monkeypatch.setattr(jaccard, "_traverse", spy_traverse)
    rng = random.Random(6)
    original = generate_text(rng, 150)
    docs_df = make_documents_df(
        spark, [(n, apply_random_edits(rng, original, 1)) for n in range(3_200)]
    )
    counts_df = (
        jaccard_components(docs_df, tree_sets=32).groupBy("component_id").count()
    )
    assert counts_df.collect() == [(0, 3_200)]
    # An all-pairs comparison of the 100 trees would take 5,050 traversals.
    assert sum(pair_counts) < 600


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []
