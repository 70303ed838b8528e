"""Value profiles, corrupt-row checks and duplicate checks for the raw metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, desc

from filmloom.operators.counting import value_counts
from filmloom.operators.filters import filter_outside_domain
from filmloom.operators.ordering import distributed_row_number
from filmloom.plans.metadata import filter_non_adult
from filmloom.sources.raw import METADATA_FIELDS

CATEGORY_COLUMNS = ("adult", "video", "original_language")


def rank_value_counts(
    metadata: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count and rank each column's values, including null; ``place`` 1 is the most frequent."""
    values = metadata.unpivot([], list(columns), "column_name", "raw_value")
    counts = value_counts(values, ["column_name", "raw_value"])
    order_by = [desc("n_rows"), asc_nulls_last("raw_value")]
    ranked = distributed_row_number(counts, ["column_name"], order_by, "place")
    return ranked.select("column_name", "place", "raw_value", "n_rows")


def find_corrupt_rows(metadata: DataFrame) -> DataFrame:
    """Return rows whose ``adult`` flag is not a boolean, which indicates shifted columns."""
    corrupt_rows = filter_outside_domain(metadata, "adult", ["True", "False"])
    return corrupt_rows.select("row_pos", "adult", "id", "imdb_id", "budget", "title")


def find_duplicate_ids(metadata: DataFrame) -> DataFrame:
    """Return IDs shared by multiple non-adult rows; ``n_versions`` is 1 for exact duplicates."""
    # Compare row hashes to avoid shuffling the long overview column.
    row_hash = (
        f"unhex(sha2(to_json(struct({', '.join(METADATA_FIELDS)})), 256)) AS version"
    )
    return (
        filter_non_adult(metadata)
        .selectExpr("row_pos", row_hash, "string(id) AS id", "imdb_id")
        .unpivot(["row_pos", "version"], ["id", "imdb_id"], "id_column", "id_value")
        .where("id_value != ''")
        .groupBy("id_column", "id_value")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("version").alias("n_versions"),
            F.min("row_pos").alias("first_row_pos"),
        )
        .where("n_rows > 1")
    )
