"""Test the quality metrics against a reference implementation, and the quality classifier."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from filmloom.llm.quality import (
    WEIGHT_SCALE,
    QualityRules,
    fit_log_ratios,
    fit_rules,
    evaluate_quality,
)
from filmloom.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, data_dir


def compute_expected_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + n for start in starts for n in range(3)}
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(6)
    fragments = ["a", "b", "#é|", " ", " ", "\n", "\n", "\r", "\t", "\N{CLAPPER BOARD}"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    unique_words = [f"w{n}" for n in range(50)]
    texts += [" ".join(unique_words[:n] + ["x"] * (50 - n)) for n in (24, 25, 50)]
    rows = [*enumerate([*texts, " ".join(unique_words[1:])]), *make_edge_case_rows()]
    expected = [
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
            0.0,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(evaluate_quality(make_documents_df(spark, rows), [0]), expected)


def test_score_is_mean_log_ratio_computed_in_jvm(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, 60, "abc" if n < 300 else "xyz")) for n in range(600)
    ]
    docs_df = make_documents_df(spark, rows)
    ratios = fit_log_ratios(docs_df, docs_df.where("doc_id < 300"))
    scored_df = evaluate_quality(docs_df, ratios, keep=["doc_id", "words", "score"])
    assert scored_df.columns.count("score") == 1
    ngrams = [[*text.split(), *itertools.pairwise(text.split())] for _, text in rows]
    corpus_counts = Counter(itertools.chain(*ngrams))

    def log_ratio(ngram, is_trusted):
        # The target set is half of the corpus and contains all occurrences of an n-gram or none.
        expected = corpus_counts[ngram] / 2
        adjusted_count = (
            2 * expected - math.sqrt(expected) if is_trusted else math.sqrt(expected)
        )
        return math.log((adjusted_count + 1) / (expected + 1))

    for row in scored_df.collect():
        mean = statistics.mean(
            log_ratio(ngram, row.doc_id < 300) for ngram in ngrams[row.doc_id]
        )
        assert (row.words, row.score) == ("extra", pytest.approx(mean, abs=1e-6))
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))
    assert (
        fit_log_ratios(docs_df.repartition(7), docs_df.where("doc_id < 300")) == ratios
    )


def test_max_trusted_selects_documents_with_lowest_hashes(spark):
    docs_df = spark.range(2_000).selectExpr("id AS doc_id", "'word' || id AS text")
    lowest_hash_df = docs_df.orderBy(xxhash64("doc_id")).limit(5)
    assert fit_log_ratios(docs_df, docs_df, max_trusted=5) == fit_log_ratios(
        docs_df, lowest_hash_df
    )


def test_predicts_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    ratios = fit_log_ratios(docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0"))
    scored_df = evaluate_quality(docs_df, ratios).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        scored_df.where("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


@pytest.mark.parametrize("labelled_percent", [0, 40, 100])
def test_verdicts_are_stable_when_a_third_of_rows_are_duplicates(
    spark, tmp_path, labelled_percent
):
    input_dir = data_dir("sf0.01")
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    baseline_df = quality_verdicts(spark, input_dir)
    high_quality_df = baseline_df.join(labels_df, "doc_id").where(
        "kept AND quality = 1 AND toxic = 0"
    )
    text = (
        high_quality_df.join(docs_df, "doc_id")
        .orderBy(expr("abs(n_words - 400)"), "doc_id")
        .first()
        .text
    )
    duplicate_ids_df = spark.range(docs_df.count() // 2).selectExpr("-1 - id AS doc_id")
    labelled_df = duplicate_ids_df.where(f"pmod(doc_id, 100) < {labelled_percent}")
    docs_df = docs_df.select("doc_id", "text").union(
        duplicate_ids_df.withColumn("text", lit(text))
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = labels_df.union(labelled_df.selectExpr("doc_id", "1L", "0L"))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    result_rows = quality_verdicts(spark, str(tmp_path)).collect()
    assert [row.kept for row in result_rows if row.doc_id < 0] == [
        True
    ] * duplicate_ids_df.count()
    assert_same_rows(baseline_df, [row for row in result_rows if row.doc_id >= 0])


def test_threshold_is_calibrated_on_trusted_document_scores(spark):
    rng = random.Random(8)
    rows = [
        (n, generate_text(rng, 60, "abcdefghij" if n < 90 else "qrstuvwxyz"))
        for n in range(120)
    ]
    docs_df = make_documents_df(spark, rows)
    trusted_df = docs_df.where("doc_id < 60")
    ratios = fit_log_ratios(docs_df, trusted_df)
    expected_ids = [
        doc_id for doc_id, text in rows[:90] if not compute_expected_metrics(text)[-1]
    ]
    for shift in (-5 * WEIGHT_SCALE, 5 * WEIGHT_SCALE):
        shifted_ratios = [ratio + shift for ratio in ratios]
        accepted_df = evaluate_quality(
            docs_df, shifted_ratios, fit_rules(docs_df, trusted_df, shifted_ratios)
        ).where("kept")
        assert sorted(row.doc_id for row in accepted_df.collect()) == expected_ids
    assert fit_rules(docs_df, trusted_df.limit(0), ratios) == QualityRules()


def test_ratios_are_zero_for_empty_corpus_or_target(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "a b")])
    assert (
        fit_log_ratios(empty_df, single_doc_df, 8)
        == fit_log_ratios(single_doc_df, empty_df, 8)
        == [0] * 8
    )
    assert evaluate_quality(empty_df, [0]).collect() == []
