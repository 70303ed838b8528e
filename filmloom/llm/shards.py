"""Write a corpus as binary shards of token sequences, pre-shuffled into training order.

Token ids are concatenated in ``doc_id`` order and split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a slot, and each range of slots becomes one file of
fixed-size records. A trainer reads the files sequentially and can resume from any slot by
computing its shard and byte offset.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, rpad, spark_partition_id, xxhash64

from filmloom.llm.batches import map_arrow_batches, slice_batches
from filmloom.llm.feistel import FeistelPermutation
from filmloom.llm.ragged import Ragged, concat_ranges
from filmloom.llm.tokens import SLICE_BYTES, SharedTokenizer
from filmloom.sources.filesystem import FileSystem
from filmloom.workspace import shuffle_cleanup, materialize, scratch_scope

LAYOUT_FILE = "layout.json"
RECORD_TERMINATOR = "\r\n"
CHUNK_TOKENS = 4096


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored alongside them as JSON.

    A record is ``sequence_tokens`` little-endian unsigned token ids of ``id_bytes`` each, followed
    by a two-byte CRLF terminator. The last sequence of the corpus is padded with ``pad_id``.
    """

    key: str
    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    id_bytes: int
    pad_id: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        """The number of files. Only the last may hold fewer than ``shard_sequences`` records."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The record size in bytes, including the terminator."""
        return self.sequence_tokens * self.id_bytes + len(RECORD_TERMINATOR)

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the corpus to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard index and byte offset of the record at ``slot``."""
        shard, record_index = divmod(slot, self.shard_sequences)
        return shard, record_index * self.stride


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: SharedTokenizer,
    key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
    n_waves: int = 3,
) -> ShardLayout:
    """Write ``docs`` to ``folder``, which must not exist, as ``shard=<n>/part-*`` and a layout.

    The output depends only on the rows and arguments, not on partitioning. No rows are dropped: a
    null or empty text produces just the end-of-text id, and duplicate rows are kept. Null ids sort
    first, and rows with the same id are ordered by a hash of their text. Empty input produces a
    layout file and no shards.

    Shards are written in ``n_waves`` successive ranges to reduce peak shuffle storage. Each wave
    uses at most ``spark.sql.shuffle.partitions`` tasks, each writing consecutive shards through
    Spark's output committer. The layout file is written last and serves as the success marker.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.count(folder):
        raise FileExistsError(folder)
    id_bytes = 2 if tokenizer.n_ids <= 2**16 else 4
    with scratch_scope(spark):
        chunks = materialize(_tokenize_into_chunks(docs, tokenizer, id_bytes), "zstd")
        # Collects only one row per shuffle partition.
        block_sizes = dict(sorted(chunks.groupBy("block").sum("n_tokens").collect()))
        block_starts = dict(
            zip(block_sizes, accumulate(block_sizes.values(), initial=0))
        )
        layout = ShardLayout(
            key,
            sum(block_sizes.values()),
            sequence_tokens,
            shard_sequences,
            id_bytes,
            tokenizer.end_id,
        )
        shards_per_wave = max(math.ceil(layout.n_shards / n_waves), 1)
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.n_shards)
            )
            _write_records(
                _build_sequence_fragments(chunks, block_starts, layout, shards),
                folder,
                layout,
                shards,
            )
    fs.create_text(f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(layout)))
    return layout


def _tokenize_into_chunks(
    docs: DataFrame, tokenizer: SharedTokenizer, id_bytes: int
) -> DataFrame:
    """Tokenize into chunks, each with its ``start`` offset in a sorted partition (``block``)."""

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        token_offset = 0
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids = tokenizer.encode(batch["text"]).values.astype(f"<u{id_bytes}")
            chunks = Ragged(
                ids, np.append(np.arange(0, len(ids), CHUNK_TOKENS), len(ids))
            )
            block_ids = np.full(len(chunks), batch["block"][0].as_py())
            yield block_ids, token_offset + chunks.offsets[
                :-1
            ], chunks.sizes, chunks.to_binary()
            token_offset += len(ids)

    # The input partition id only spreads identical rows across blocks; their order is irrelevant.
    sorted_docs = (
        docs.select("doc_id", "text", xxhash64("text").alias("hash"))
        .withColumn("origin", spark_partition_id())
        .repartitionByRange("doc_id", "hash", "origin")
        .sortWithinPartitions("doc_id", "hash")
        .select("text", spark_partition_id().alias("block"))
    )
    return map_arrow_batches(
        sorted_docs,
        tokenize_partition,
        "block long, start long, n_tokens long, ids binary",
    )


def _build_sequence_fragments(
    chunks: DataFrame, block_starts: dict[int, int], layout: ShardLayout, shards: range
) -> DataFrame:
    """Return the sequence fragments assigned to ``shards``. Nearly all are complete sequences."""
    seq_len = layout.sequence_tokens

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "ids", SLICE_BYTES):
            ids = Ragged.from_binary(batch["ids"], f"<u{layout.id_bytes}")
            starts = batch["start"].to_numpy() + [
                block_starts[b] for b in batch["block"].tolist()
            ]
            ends = starts + ids.sizes
            # Merge chunks that are contiguous in the corpus into one run before splitting.
            run_indices = np.flatnonzero(np.append(True, starts[1:] != ends[:-1]))
            run_starts = starts[run_indices]
            run_ends = ends[np.append(run_indices[1:], len(ends)) - 1]
            n_fragments = (run_ends - 1) // seq_len - run_starts // seq_len + 1
            sequence_ids = concat_ranges(run_starts // seq_len, n_fragments)
            corpus_offsets = np.maximum(
                sequence_ids * seq_len, np.repeat(run_starts, n_fragments)
            )
            split_points = corpus_offsets + np.repeat(
                ids.offsets[run_indices] - run_starts, n_fragments
            )
            fragments = Ragged(
                ids.values, np.append(split_points, len(ids.values))
            ).to_binary()

            slots = layout.order.forward(sequence_ids)
            shard_ids = slots // layout.shard_sequences
            in_range = (shard_ids >= shards.start) & (shard_ids < shards.stop)
            yield shard_ids[in_range], slots[in_range], corpus_offsets[
                in_range
            ], fragments.filter(in_range)

    return map_arrow_batches(
        chunks, split_chunks, "shard int, slot long, place long, ids binary"
    )


def _write_records(
    fragments: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> None:
    merged_ids = expr(
        "aggregate(sort_array(collect_list(struct(place, ids))).ids, X'', (a, b) -> a || b)"
    )
    padding = lit(layout.pad_id.to_bytes(layout.id_bytes, "little"))
    n_tasks = min(
        len(shards),
        int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Slots are dense, so partition ranges need no sampling. The text writer copies bytes verbatim.
    task_id = expr(f"int(bigint(shard - {shards.start}) * {n_tasks} DIV {len(shards)})")
    records = (
        fragments.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "slot")
        .agg(
            rpad(merged_ids, layout.sequence_tokens * layout.id_bytes, padding).alias(
                "record"
            )
        )
        .sortWithinPartitions("shard", "slot")
        .select("shard", col("record").cast("string"))
    )
    with shuffle_cleanup(fragments.sparkSession):
        records.write.mode("append").partitionBy("shard").option(
            "maxRecordsPerFile", 0
        ).text(folder, compression="none", lineSep=RECORD_TERMINATOR)


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the layout of a fully written shard folder."""
    return ShardLayout(
        **json.loads(FileSystem(spark, folder).read_text(f"{folder}/{LAYOUT_FILE}"))
    )


def read_shards(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """Read the records starting at ``from_slot``, without opening earlier shards.

    Returns ``slot``, ``shard``, ``byte_offset``, ``sequence_id`` (the sequence's index in the
    corpus), ``n_tokens`` (excluding padding) and ``ids``. A truncated or misaligned file fails the
    read.
    """
    layout = read_layout(spark, folder)
    schema = "slot long, shard int, byte_offset long, sequence_id long, n_tokens long, ids binary"
    if FileSystem(spark, folder).count(f"{folder}/shard=*/part-*") != layout.n_shards:
        raise FileNotFoundError(f"{folder} should hold {layout.n_shards} shards")
    if not layout.n_shards:
        return spark.createDataFrame([], schema)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for shard, data in zip(
                batch["shard"].tolist(), Ragged.from_binary(batch["content"])
            ):
                yield _decode_records(layout, shard, data)

    shard_files = (
        spark.read.option("pathGlobFilter", "part-*")
        .load(folder, "binaryFile")
        .where(col("shard") >= layout.locate(from_slot)[0])
        .select("shard", "content")
    )
    return map_arrow_batches(shard_files, decode_shards, schema).where(
        col("slot") >= from_slot
    )


def _decode_records(layout: ShardLayout, shard: int, data: np.ndarray) -> Sequence:
    first_slot = shard * layout.shard_sequences
    slots = np.arange(
        first_slot, min(first_slot + layout.shard_sequences, layout.n_sequences)
    )
    if len(data) != len(slots) * layout.stride:
        raise ValueError(f"Shard {shard} does not hold {len(slots)} whole records")
    ids, terminators = np.split(
        data.reshape(len(slots), -1), [-len(RECORD_TERMINATOR)], axis=1
    )
    if terminators.tobytes() != RECORD_TERMINATOR.encode() * len(slots):
        raise ValueError(f"Shard {shard} has a record without its end bytes")
    sequence_ids = layout.order.backward(slots)
    return (
        slots,
        np.full(len(slots), shard),
        (slots - first_slot) * layout.stride,
        sequence_ids,
        np.minimum(
            layout.n_tokens - sequence_ids * layout.sequence_tokens,
            layout.sequence_tokens,
        ),
        Ragged(ids.ravel(), np.arange(len(slots) + 1) * ids.shape[1]).to_binary(),
    )
