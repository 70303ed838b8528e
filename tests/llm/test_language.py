"""Test that hyperdimensional profiles approximate trigram counts and classify held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from filmloom.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    compute_text_profiles,
)
from filmloom.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    VOCABULARY,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import make_df
from tests.support import assert_same_rows, data_dir


def compute_trigram_weights(text):
    letters = "".join(char if char.isalpha() else " " for char in f" {text.lower()} ")
    counts = Counter(
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != " "
    )
    return Counter({trigram: round(math.sqrt(n)) for trigram, n in counts.items()})


def test_profiles_approximate_trigram_cosine_similarity():
    rng = random.Random(12)
    texts = [
        generate_text(rng, 300, VOCABULARY[start : start + 90])
        for start in (0, 30, 120)
    ]
    texts += ["abc", "cba", "語言 " * 9]
    profiles = compute_text_profiles(pa.array(texts), 16_384)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    weights = [compute_trigram_weights(text) for text in texts]
    exact = np.array(
        [
            [text_weights[trigram] for trigram in sum(weights, Counter())]
            for text_weights in weights
        ],
        float,
    )
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    assert profiles @ profiles.T == pytest.approx(exact @ exact.T, abs=0.04)


def test_profile_ignores_case_non_letters_and_other_rows():
    single_profile = compute_text_profiles(pa.array(["Über uns"]))[0]
    batch_profiles = compute_text_profiles(
        pa.array([None, "語", "über, 12 UNS!", "12 ?"])
    )
    assert (batch_profiles[2] == single_profile).all() and not batch_profiles[
        [0, 3]
    ].any()


def test_accuracy_on_held_out_documents(spark):
    labels_df = read_table(spark, data_dir("sf0.01"), "documents").select(
        "doc_id", "lang"
    )
    predictions_df = (
        document_languages(spark, data_dir("sf0.01"))
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    n_held_out, accuracy = predictions_df.selectExpr(
        "count(1)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_held_out > 250 and accuracy > 0.98


def test_handles_edge_case_rows_and_ties(spark):
    text = generate_text(random.Random(13), 2000)
    training_rows = [
        ("yy", text),
        ("xx", text),
        ("zz", "123"),
        ("zz", None),
        (None, "other"),
    ]
    model = fit_language_model(
        make_df(spark, "lang string, text string", training_rows).repartition(3)
    )
    assert model.languages == ["xx", "yy"]
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (1, "12 + 3"), (2, "совсем другой язык " * 5)]
    )
    for row in identify_languages(docs_df, model, ["text", "score"]).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ("xx" if has_letter else "und")
        assert 0 <= row.score <= has_letter
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert_same_rows(identified_df.select("doc_id"), [(-5,)] * 3 + [(None,), (2**62,)])


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(
        make_documents_df(spark, []).withColumn("lang", lit("xx"))
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "a")]), model
    ).collect() == [(1, "und", 0)]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
