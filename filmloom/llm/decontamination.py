"""Benchmark decontamination: find documents that contain a benchmark's test items."""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from filmloom.functions.names import quoted
from filmloom.llm.batches import filter_texts, map_texts, select_text_columns
from filmloom.llm.minhash_index import ContainmentIndex
from filmloom.llm.words import Words
from filmloom.operators.skew import salted_join
from filmloom.workspace import frees_its_steps, materialize

BLOCK_BYTES = 2**23
ITEM_OVERHEAD_BYTES = 512
LEAK_SCHEMA = "struct<item_id: long, n_shared: long, n_shingles: long>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    shingle_words: int = 5,
    percent: int = 80,
    miss: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``leaks``: benchmark items with at least ``percent`` shingle containment.

    ``leaks`` is a sorted array of ``item_id``, ``n_shared`` and the item's ``n_shingles``. Matching
    ignores case and punctuation. MinHash generates candidate pairs, which are verified by exact
    containment in the whole document, so there are no false positives. The false negative
    probability is at most ``miss``, even if an item's shingles are scattered across the document.

    A benchmark (``item_id``, ``text``) of up to about ``block_bytes`` is searched in one pass, with
    no shuffle. A larger one takes one pass per block of that size. Each pass materializes only its
    matches, which are then joined back to the documents once.

    An item with fewer than ``shingle_words`` words is matched as a single phrase. Null and empty
    texts, on either side, match nothing. Duplicate items are reported once, while duplicate
    documents and null ids are preserved.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    passthrough_cols = [name for name in keep if name.lower() != "leaks"]
    index_factory = partial(
        ContainmentIndex, shingle_words=shingle_words, percent=percent, miss=miss
    )
    blocks = _blocks(benchmark, block_bytes)
    if len(blocks) == 1:
        return _search_index(
            select_text_columns(docs, passthrough_cols),
            passthrough_cols,
            _broadcast_block(blocks[0]),
            index_factory,
        )

    # Salt the join with the input partition id to avoid skew from duplicate texts.
    keyed_docs = docs.select(
        _text_hash(),
        spark_partition_id().alias("origin"),
        struct(*map(quoted, passthrough_cols)).alias("row"),
    )
    leaks_per_text = _find_leaks_per_text(docs.select("text"), blocks, index_factory)
    return salted_join(
        keyed_docs, leaks_per_text, ["text_key"], ["origin"], "left"
    ).selectExpr("row.*", "coalesce(leaks, array()) AS leaks")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a leak, preserving all columns."""
    return filter_texts(
        docs,
        lambda df, keep: find_leaks(df, benchmark, keep, **options),
        size("leaks") == 0,
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.where("text != ''")
        .selectExpr("bigint(item_id) item_id", "text")
        .distinct()
    )
    n_bytes = (
        items.agg(F.sum(octet_length("text") + ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), n_blocks)
    return [items.where(block_id == i) for i in range(n_blocks)]


def _broadcast_block(block: DataFrame) -> Broadcast:
    """Broadcast a block's items. Each worker builds and caches its index on first use."""
    return block.sparkSession.sparkContext.broadcast({"items": block.toArrow()})


def _text_hash() -> Column:
    return unhex(sha2("text", 256)).alias("text_key")


@frees_its_steps
def _find_leaks_per_text(
    texts: DataFrame,
    blocks: Sequence[DataFrame],
    index: Callable[..., ContainmentIndex],
) -> DataFrame:
    """Return ``leaks`` for each distinct contaminated text, with one block in memory at a time."""
    block_matches = []
    for block in blocks:
        broadcast_items = _broadcast_block(block)
        contaminated = _search_index(texts, ["text"], broadcast_items, index).where(
            "size(leaks) > 0"
        )
        block_matches.append(
            materialize(contaminated.select(_text_hash(), "leaks").distinct())
        )
        broadcast_items.destroy()
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("text_key")
        .agg(expr("sort_array(flatten(collect_list(leaks))) AS leaks"))
    )


def _search_index(
    docs: DataFrame,
    keep: Sequence[str],
    broadcast_items: Broadcast,
    index: Callable[..., ContainmentIndex],
) -> DataFrame:
    def search_batch(batch: pa.RecordBatch) -> Sequence:
        cache = broadcast_items.value
        if "index" not in cache:
            cache["index"] = index(
                Words.normalised(cache["items"]["text"].combine_chunks()).hashes()
            )
        matches = cache["index"].search(Words.normalised(batch["text"]).hashes())
        row_idx, item_idx, n_shared = matches[matches[:, 0].argsort()].T
        item_ids = cache["items"]["item_id"].take(item_idx).combine_chunks()
        leaks = pa.StructArray.from_arrays(
            [
                item_ids,
                pa.array(n_shared),
                pa.array(cache["index"].sets.sizes[item_idx]),
            ],
            ["item_id", "n_shared", "n_shingles"],
        )
        return [
            pa.ListArray.from_arrays(
                row_idx.searchsorted(np.arange(len(batch) + 1)), leaks
            )
        ]

    docs_with_leaks = map_texts(docs, search_batch, f"leaks array<{LEAK_SCHEMA}>", keep)
    return docs_with_leaks.withColumn("leaks", sort_array("leaks"))
