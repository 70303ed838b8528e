"""End-to-end CLI tests, from raw tables to training data. All texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from filmloom.llm.cli import main
from filmloom.llm.shards import read_layout
from tests.llm.corpus import make_documents_df, generate_text, encode_text
from tests.rows import make_df
from tests.support import assert_same_rows


def test_cleans_packs_and_shards_corpus(spark, tmp_path):
    rng = random.Random(4)
    text = generate_text(rng, 150)
    benchmark_item = generate_text(rng, 20)
    rows = [
        (1, text),
        (2, f"{text} more"),
        (3, f"quiz {benchmark_item}"),
        (4, "use token=MadeUp0123456"),
    ]
    raw_path, benchmark_path, clean_path, packed_path, shards_path = (
        str(tmp_path / name) for name in "abcde"
    )
    make_documents_df(spark, rows).write.parquet(raw_path)
    make_df(spark, "item_id bigint, text string", [(1, benchmark_item)]).write.parquet(
        benchmark_path
    )

    main(["clean", raw_path, clean_path, "--benchmark", benchmark_path])
    expected_rows = [(1, text), (4, "use [REDACTED]")]
    assert_same_rows(
        spark.read.parquet(clean_path).select("doc_id", "text"), expected_rows
    )

    token_ids = [
        token for _, doc_text in expected_rows for token in (*encode_text(doc_text), 7)
    ]
    main(["pack", clean_path, packed_path, "--tokens", "64", "--end-id", "7"])
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in spark.read.parquet(packed_path).collect()
    ]
    assert (
        sorted(np.concatenate(sequences)) == sorted(token_ids)
        and max(map(len, sequences)) == 64
    )

    main(["shards", clean_path, shards_path, "--key", "first"])
    assert read_layout(spark, shards_path).n_tokens == len(token_ids)


def test_report_does_not_overwrite_existing_output(spark, tmp_path):
    make_documents_df(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["report", str(tmp_path), f"{tmp_path}/out", "--kind", "licenses"]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert spark.read.parquet(f"{tmp_path}/out").first().category == "proprietary"


def test_trained_roles_determine_loss_mask(spark, tmp_path):
    rows = [(1, 0, "user", "ask"), (1, 1, "assistant", "answer")]
    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    turns_df.write.parquet(f"{tmp_path}/turns")
    main(["chat", f"{tmp_path}/turns", f"{tmp_path}/out", "--trained-roles", "user"])
    row = spark.read.parquet(f"{tmp_path}/out").first()
    assert [row.text[span.start : span.end] for span in row.loss_mask] == ["ask"]
