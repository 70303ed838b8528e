"""Repair catalogue records that an unquoted line break split across two rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from filmloom.operators.ordering import distributed_lag
from filmloom.sources.raw import METADATA_FIELDS

SPLIT_FIELD = "overview"


def rejoin_split_records(metadata: DataFrame, id_texts: DataFrame) -> DataFrame:
    """Merge each pair of adjacent rows that form one split record into a single raw row.

    The head row ends partway through the overview. The tail row starts with the remainder, so its
    fields are shifted into the leading columns. ``row_pos`` is the head's position and ``tail_pos``
    the tail's. The release date is shifted into the numeric ``id`` column, so it is recovered from
    the raw ``id_text``.
    """
    split_index = METADATA_FIELDS.index(SPLIT_FIELD)
    head_fields = METADATA_FIELDS[:split_index]
    tail_fields = METADATA_FIELDS[split_index + 1 :]
    null_tail_columns = METADATA_FIELDS[len(tail_fields) + 1 :]
    has_adult_flag = "adult IN ('True', 'False')"
    is_head = f"{has_adult_flag} AND coalesce({', '.join(tail_fields)}) IS NULL"
    is_tail = f"({has_adult_flag}) IS NOT TRUE AND coalesce({', '.join(null_tail_columns)}) IS NULL"
    # Intact rows keep only their position, so the sort that finds adjacent rows shuffles little data.
    fragments = metadata.select(
        "row_pos",
        when(F.expr(is_head), struct("row_pos", *head_fields, SPLIT_FIELD)).alias(
            "head"
        ),
        when(F.expr(is_tail), struct(*METADATA_FIELDS)).alias("tail"),
    )
    realigned_exprs = {
        name: "id_text" if source_column == "id" else f"tail.{source_column}"
        for name, source_column in zip(tail_fields, METADATA_FIELDS[1:])
    }
    return (
        distributed_lag(fragments, [], ["row_pos"], "head")
        .where("previous IS NOT NULL AND tail IS NOT NULL")
        .join(id_texts, "row_pos", "left")
        .selectExpr(
            "previous.row_pos",
            "row_pos AS tail_pos",
            *(f"previous.{name}" for name in head_fields),
            f"concat_ws('\\n', previous.{SPLIT_FIELD}, tail.adult) AS {SPLIT_FIELD}",
            *(f"{expr} AS {name}" for name, expr in realigned_exprs.items()),
        )
    )
