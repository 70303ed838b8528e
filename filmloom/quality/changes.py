"""Column-level change tracking for catalogue updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from filmloom.functions.names import typed_lit
from filmloom.operators.filters import filter_not_null
from filmloom.operators.ordering import dedup_keep_first, distributed_lag
from filmloom.sources.raw import METADATA_TEXT_FIELDS


def build_change_log(metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per update and column that differs from the film's previous version.

    A film's history is its first catalogue row followed by its updates ordered by ``fetched_at``,
    so late-arriving updates are sequenced correctly. Redelivered rows are deduplicated.
    """
    combined_df = filter_not_null(
        metadata.unionByName(updates, allowMissingColumns=True), "id"
    )
    versions = dedup_keep_first(
        combined_df, ["id", "update_id"], ["row_pos"]
    ).selectExpr(
        "id",
        "fetched_at",
        "update_id",
        f"array({', '.join(METADATA_TEXT_FIELDS)}) AS texts",
    )
    column_name = typed_lit(METADATA_TEXT_FIELDS, "array<string>")[col("place")]
    return (
        distributed_lag(versions, ["id"], ["fetched_at", "update_id"], "texts")
        .select("*", posexplode("previous").alias("place", "old_value"))
        .withColumns({"new_value": expr("texts[place]"), "column_name": column_name})
        .where("old_value IS DISTINCT FROM new_value")
        .select(
            "update_id", "column_name", "id", "fetched_at", "old_value", "new_value"
        )
    )
