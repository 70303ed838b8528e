"""Format conversations for training, with a loss mask and round-trip validation."""

import hashlib
import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from filmloom.llm.batches import map_arrow_batches, slice_batches
from filmloom.llm.chat_grammar import INSTRUCT_TEMPLATE, ChatTemplate
from filmloom.operators.ordering import distributed_row_number
from filmloom.operators.skew import salted_join
from filmloom.workspace import materialize_with_count

TURNS_PER_SECTION = 1024
MAX_PART_CHARS = 2**20
ROWS_PER_BATCH = 32
TURN_ORDER = ("unnumbered", "turn", "role", "text")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = TURNS_PER_SECTION,
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation in order.

    Returns ``conv_id``, ``section``, ``part``, the formatted ``text``, its ``loss_mask`` (the
    ``start`` and ``end`` code point offsets of text from ``trained_roles``) and ``whole``. Every
    turn is validated by parsing it back and comparing it with its source.

    A conversation within ``section_turns`` rows and ``part_chars`` characters produces one row,
    flagged as ``whole``. Larger conversations are split into sections of ``section_turns`` rows
    that can be rendered in parallel, and a new part starts at the first turn after ``part_chars``.

    Null roles and texts are treated as empty strings. Rows with the same turn number, including
    exact duplicates, are all kept and ordered by role and text; null turn numbers sort last. Rows
    with a null ID form one conversation.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_turns = turns.selectExpr(
        "struct(conv_id) AS key",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    oversized_keys, n_oversized = materialize_with_count(
        keyed_turns.groupBy("key")
        .agg(count("*").alias("n_turns"), F.sum(F.length("text")).alias("n_chars"))
        .where((col("n_turns") > section_turns) | (col("n_chars") > part_chars))
        .select("key")
    )
    # The input partition ID only spreads out identical rows, so it cannot affect the result.
    keyed_turns = keyed_turns.withColumn("origin", spark_partition_id())
    order_cols = [*TURN_ORDER, "origin"]

    regular_turns = salted_join(
        keyed_turns, oversized_keys, ["key"], order_cols, "anti"
    ).withColumn("section", lit(0))
    formatted = _render_sections(regular_turns, template, trained_roles, math.inf)
    formatted = formatted.withColumn("whole", lit(True))
    if not n_oversized:
        return formatted
    numbered = distributed_row_number(
        salted_join(keyed_turns, oversized_keys, ["key"], order_cols, "semi"),
        ["key"],
        order_cols,
        "place",
    )
    sections = numbered.withColumn("section", expr(f"(place - 1) DIV {section_turns}"))
    parts = _render_sections(sections, template, trained_roles, part_chars)
    return formatted.union(parts.withColumn("whole", lit(False)))


def _render_sections(
    turns: DataFrame,
    template: ChatTemplate,
    trained_roles: Collection[str],
    part_chars: float,
) -> DataFrame:
    """Repartition turns by conversation and section, and render each section in parts."""

    def render_parts(rows: Iterable[tuple]) -> Iterator[tuple[str, list]]:
        rendered_turns, mask, length = [], [], 0
        for *_, role, text in rows:
            if length >= part_chars:
                yield "".join(rendered_turns), mask
                rendered_turns, mask, length = [], [], 0
            rendered, turn = template.render(role, text)
            if role in trained_roles:
                mask.append((length + turn.start, length + turn.end))
            rendered_turns.append(rendered)
            length += len(rendered)
        yield "".join(rendered_turns), mask

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return _rows_to_column_batches(
            (*section_key, part_index, *part)
            for section_key, rows in groupby(
                _batches_to_rows(batches), itemgetter(0, 1)
            )
            for part_index, part in enumerate(render_parts(rows))
        )

    ordered = (
        turns.select("key.conv_id", "section", *TURN_ORDER)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *TURN_ORDER)
        .select("conv_id", "section", "role", "text")
    )
    mask_type = "array<struct<start: long, end: long>>"
    return map_arrow_batches(
        ordered,
        process_batches,
        f"conv_id long, section long, part int, text string, loss_mask {mask_type}",
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations into digests that can be compared with their source.

    Returns one row per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text,
    both newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss
    mask; and ``formatted_chars``. Whole conversations need no shuffle. Only the parts of oversized
    conversations are shuffled: hashing is sequential, so they must stream through a single task.
    """

    def compute_digest(parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, mask in parts:
            formatted_chars += len(text)
            for turn in template.parse(text):
                n_turns += 1
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in mask:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        conversations = groupby(_batches_to_rows(batches), itemgetter(0))
        return _rows_to_column_batches(
            (conv_id, *compute_digest(parts)) for conv_id, parts in conversations
        )

    oversized_parts = (
        formatted.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    ordered = (
        formatted.where("whole")
        .union(oversized_parts)
        .select("conv_id", "text", "loss_mask")
    )
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return map_arrow_batches(ordered, process_batches, schema)


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[Sequence]:
    return (list(zip(*batch)) for batch in batched(rows, ROWS_PER_BATCH))
