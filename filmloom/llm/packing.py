"""Pack documents into as few fixed-size token sequences as possible, splitting only long ones."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from filmloom.functions.names import quoted
from filmloom.llm.batches import map_arrow_batches, slice_batches
from filmloom.llm.packing_plan import Configuration, plan_packing
from filmloom.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from filmloom.llm.tokens import SLICE_BYTES, SharedTokenizer
from filmloom.operators.ordering import distributed_row_number
from filmloom.workspace import frees_its_steps, materialize

SEQUENCE_CAPACITY = 1024
SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it into ``capacity``-token pieces.

    Only the first piece of a document may be shorter. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit
    integers). A null or empty text yields one piece containing only the EOS token. Duplicate rows
    produce duplicate pieces, and null IDs are preserved.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            token_ids = tokenizer.encode(batch["text"])
            n_pieces = (token_ids.sizes - 1) // capacity + 1
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = token_ids.sizes[row_idx] - capacity * (
                n_pieces[row_idx] - 1 - piece_idx
            )
            lengths = np.minimum(ends, capacity)
            token_bytes = Ragged(
                token_ids.values, sizes_to_offsets(lengths)
            ).to_binary()
            yield batch["doc_id"].take(
                row_idx
            ), piece_idx, ends - lengths, lengths, token_bytes

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_arrow_batches(docs.select("doc_id", "text"), split_batches, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` only requires a ``length`` column. Other columns pass through a single shuffle, and
    the new columns replace any with the same names. Only the length histogram is collected to the
    driver. Pieces are ranked within each length using a range-partitioned sort, and each rank maps
    to a slot in the packing plan.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    rows = pieces.select(
        struct(*map(quoted, passthrough_cols)).alias("row"), "length"
    ).withColumns({"hash": xxhash64("row"), "row_id": monotonically_increasing_id()})
    rows = materialize(rows, "zstd")
    placements = _compute_placements(rows.drop("row"), capacity)
    return rows.join(placements, "row_id").select("row.*", "sequence_id", "offset")


@frees_its_steps
def _compute_placements(rows: DataFrame, capacity: int) -> DataFrame:
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in rows.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        demand[length] = count

    ranked = distributed_row_number(rows, ["length"], ["hash", "row_id"], "rank")
    # Safe to broadcast: the solver's fixed iteration count bounds the number of configurations.
    slots = broadcast(
        rows.sparkSession.createDataFrame(_build_slot_table(plan_packing(demand)))
    )
    return (
        ranked.join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table of one-based piece rank ranges for each configuration and length."""
    slots, n_placed, sequence_id = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(configuration).items():
            first_rank = n_placed[length] + 1
            slots.append(
                (
                    length,
                    first_rank,
                    first_rank + count * n_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            n_placed[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_FIELDS)).T), SLOT_FIELDS
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> so_far || ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
