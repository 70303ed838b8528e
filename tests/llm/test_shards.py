"""Test the Feistel permutation and round-tripping a corpus through token shards."""

import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import xxhash64

from filmloom.llm.feistel import FeistelPermutation
from filmloom.llm.shards import read_layout, read_shards, write_shards
from filmloom.llm.tokens import SharedTokenizer
from filmloom.session import temporary_settings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_text,
)

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == indices.tolist()
    assert (
        permutation.backward(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    for pair in (
        (permuted_a, permuted_b),
        (permuted_a, indices),
        (permuted_a[1:], permuted_a[:-1]),
    ):
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.03
    large_permutation = FeistelPermutation(10**15, "a")
    assert large_permutation.backward(large_permutation.forward([10**15 - 1])) == [
        10**15 - 1
    ]
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def read_shard_files(output_dir):
    return {
        path.parent.name: path.read_bytes()
        for path in output_dir.glob("shard=*/part-*")
    }


def test_shards_round_trip_regardless_of_input_partitioning(
    spark, large_inputs, tmp_path
):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, rng.randrange(90))) for n in range(80)
    ]
    tokenizer = SharedTokenizer.load(spark, EOS_TOKEN_ID)
    layout = write_shards(
        make_documents_df(spark, rows), f"{tmp_path}/a", tokenizer, "k", 100, 700
    )
    write_shards(
        make_documents_df(spark, rows[::-1], 5),
        f"{tmp_path}/b",
        tokenizer,
        "k",
        100,
        700,
        1,
    )
    files = read_shard_files(tmp_path / "a")
    assert (
        files == read_shard_files(tmp_path / "b") and len(files) == layout.n_shards > 3
    )
    assert read_layout(spark, f"{tmp_path}/a") == layout

    sorted_rows = (
        make_documents_df(spark, rows).orderBy("doc_id", xxhash64("text")).collect()
    )
    corpus_tokens = [
        token for row in sorted_rows for token in (*encode_text(row.text), EOS_TOKEN_ID)
    ]
    stored_tokens = []
    for slot in layout.order.forward(np.arange(layout.n_sequences)):
        shard, offset = layout.locate(slot)
        stored_tokens += np.frombuffer(
            files[f"shard={shard}"], "<u2", 100, offset
        ).tolist()
    assert layout.n_tokens == len(corpus_tokens)
    assert stored_tokens == corpus_tokens + [EOS_TOKEN_ID] * (-len(corpus_tokens) % 100)

    resumed_rows = read_shards(spark, f"{tmp_path}/a", from_slot=750).collect()
    assert sorted(row.slot for row in resumed_rows) == list(
        range(750, layout.n_sequences)
    )
    for row in resumed_rows:
        token_ids = np.frombuffer(row.ids, "<u2")[: row.n_tokens].tolist()
        assert (
            token_ids
            == corpus_tokens[100 * row.sequence_id : 100 * (row.sequence_id + 1)]
        )


def test_shard_bytes_are_independent_of_task_count(spark, tmp_path):
    rng = random.Random(2)
    docs_df = make_documents_df(spark, [(n, generate_text(rng, 40)) for n in range(10)])
    tokenizer = SharedTokenizer.load(spark, EOS_TOKEN_ID)
    for n_tasks in (2, 7):
        output_dir = tmp_path / str(n_tasks)
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(n_tasks)}):
            layout = write_shards(
                docs_df, str(output_dir), tokenizer, "k", 10, 5, n_waves=1
            )
        partition_ids = {
            file.name.split("-")[1] for file in output_dir.glob("shard=*/part-*")
        }
        assert len(partition_ids) == n_tasks < layout.n_shards
    assert read_shard_files(tmp_path / "2") == read_shard_files(tmp_path / "7")


def test_preserves_32_bit_token_ids_and_detects_truncated_shard(spark, tmp_path):
    output_dir = tmp_path / "shards"
    docs_df = make_documents_df(spark, [(1, "a b")])
    tokenizer = SharedTokenizer.load(spark, end_id=70_000)
    write_shards(docs_df, str(output_dir), tokenizer, "k", 4)
    token_ids = np.frombuffer(read_shards(spark, str(output_dir)).first().ids, "<u4")
    assert token_ids.tolist() == [*encode_text("a b"), 70_000, 70_000]
    with pytest.raises(FileExistsError):
        write_shards(docs_df, str(output_dir), tokenizer, "k")

    corrupt_dir = tmp_path / "damaged"
    (corrupt_dir / "shard=0").mkdir(parents=True)
    (corrupt_dir / "layout.json").write_bytes((output_dir / "layout.json").read_bytes())
    (corrupt_dir / "shard=0" / "part-0").write_bytes(
        read_shard_files(output_dir)["shard=0"][:-1]
    )
    with pytest.raises(PythonException, match="whole records"):
        read_shards(spark, str(corrupt_dir)).collect()


def test_empty_corpus_writes_layout_without_shards(spark, tmp_path):
    output_dir = f"{tmp_path}/shards"
    layout = write_shards(
        make_documents_df(spark, []),
        output_dir,
        SharedTokenizer.load(spark, EOS_TOKEN_ID),
        "k",
    )
    assert (layout.n_shards, read_shards(spark, output_dir).count()) == (0, 0)
