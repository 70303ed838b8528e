"""Test queries against their reference SQL and check the output of each pipeline stage."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from filmloom.llm import queries
from filmloom.plain_sql import load_sql
from filmloom.workspace import materialize
from tests.llm.corpus import make_documents_df, library_tokenizer, generate_text
from tests.rows import make_df
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.repeated_passages]
)
def test_queries_match_reference_sql(spark, query):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'"
        )
        expected = connection.sql(load_sql(query.__name__))
        actual_df = query(spark, input_dir)
        assert actual_df.columns == list(expected.columns)
        assert_same_rows(actual_df, expected.fetchall())


def write_pipeline_inputs(spark, input_dir, rows, benchmark_items):
    docs_df = make_documents_df(spark, rows).withColumns(
        {
            "lang": lit("xx"),
            "source": lit("web"),
            "n_chars": length("text").cast("bigint"),
        }
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(16)
    clean_text = generate_text(rng, 200)
    benchmark_item = generate_text(rng, 20)
    long_text = generate_text(rng, 3000)
    prefix = generate_text(rng, 30)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} more"),
        (3, None),
        (4, "12 34"),
        (5, long_text),
    ]
    # The password is fake.
    rows += [
        (6, f"{generate_text(rng, 90)} {benchmark_item}"),
        (7, f"{prefix} password=MadeUp0123456"),
    ]
    docs_df = write_pipeline_inputs(spark, tmp_path, rows, [(1, benchmark_item)])
    input_columns = docs_df.columns
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == input_columns
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [[1, 1, 2, 5, 6, 7], [1, 5, 6, 7], [1, 5, 7], [1, 5, 7]]
    assert docs_df.where("n_chars != length(text)").isEmpty()

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded_texts = {
        doc_id: library_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {1: clean_text, 5: long_text, 7: f"{prefix} [REDACTED]"}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_pipeline_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
