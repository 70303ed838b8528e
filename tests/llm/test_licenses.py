"""Test that license matching finds embedded notices and agrees with a brute-force search."""

import itertools
import random

from pyspark.sql.functions import array_max, col

from filmloom.llm.license_texts import TEMPLATES, LicenseTemplate
from filmloom.llm.licenses import find_licenses, strictest_category
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def test_each_template_matches_only_itself(spark):
    prefix = "İ \N{CLAPPER BOARD} “quoted”\n"
    rows = [
        (n, f"{prefix}{template.text.upper()}\nmore")
        for n, template in enumerate(TEMPLATES)
    ]
    expected = [
        (
            n,
            [
                (
                    *template[:2],
                    1.0,
                    len(prefix),
                    len(prefix) + len(template.text.rstrip(".")),
                )
            ],
        )
        for n, template in enumerate(TEMPLATES)
    ]
    assert_same_rows(find_licenses(make_documents_df(spark, rows)), expected)


def test_finds_multiple_notices_and_strictest_category(spark):
    cases = {
        "Released under the MIT License.\n" * 2: (["MIT", "MIT"], "permissive"),
        "Licensed under CC BY-NC 4.0. Code is licensed\n * under the MIT license": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
        ),
        "// SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0"], "copyleft"),
        "# SPDX-License-Identifier: Made-Up-2.0": ([], None),
        "She is licensed under the law, and all rights are reserved for her.": (
            [],
            None,
        ),
    }
    matches_df = find_licenses(
        make_documents_df(spark, enumerate(cases)), keep=["text", "matches"]
    ).select("text", "matches.license", strictest_category(col("matches")))
    assert_same_rows(
        matches_df, [(text, *expected) for text, expected in cases.items()]
    )


def test_pruning_keeps_passages_meeting_dice_threshold(spark):
    rng = random.Random(11)
    # Synthetic license text.
    license_text = generate_text(rng, 24)
    license_bigrams = set(itertools.pairwise(license_text.split()))
    rows, expected = [], []
    for n in range(150):
        text = f"{generate_text(rng, 8)} {apply_random_edits(rng, license_text, n % 6)} {generate_text(rng, 8)}"
        bigrams = list(itertools.pairwise(text.split()))
        spans = itertools.combinations(range(len(bigrams) + 1), 2)
        passages = (set(bigrams[start:end]) for start, end in spans)
        max_dice = max(
            2 * len(passage & license_bigrams) / (len(passage) + len(license_bigrams))
            for passage in passages
        )
        rows.append((n, text))
        expected.append((n, max_dice if max_dice >= 0.8 else None))
    assert 30 < sum(max_dice is None for _, max_dice in expected) < 120
    templates = [LicenseTemplate("Made-Up", "permissive", license_text)]
    matches_df = find_licenses(make_documents_df(spark, rows), templates=templates)
    assert_same_rows(matches_df.select("doc_id", array_max("matches.dice")), expected)


def test_edge_case_rows_and_empty_input_have_no_matches(spark):
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        find_licenses(make_documents_df(spark, make_edge_case_rows())), expected
    )
    assert find_licenses(make_documents_df(spark, [])).collect() == []
