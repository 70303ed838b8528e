"""Checks for row loss and join fan-out between the sources and the film table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    when,
    zeroifnull,
)

from filmloom.operators.counting import row_count
from filmloom.operators.filters import filter_not_null
from filmloom.operators.records import has_keys
from filmloom.plans.films import is_false_match, join_sources
from filmloom.plans.metadata import clean_metadata
from filmloom.plans.pages import (
    DIRECTOR_KEYS,
    LINK_KEY,
    deduplicate_pages,
    is_film,
    with_page_columns,
)
from filmloom.workspace import materialize

# Reasons a rated film is missing from the film table, indexed by the number of stages it passed.
LOSS_REASONS = ("unknown_id", "rejected", "no_page", "false_match")


def stage_row_counts(
    records: DataFrame, metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count the rows remaining after each pipeline stage, numbered in stage order."""
    pages = materialize(
        with_page_columns(records).select(
            "page_pos",
            "imdb_id",
            "release_date",
            has_keys(DIRECTOR_KEYS, [LINK_KEY]).alias("has_keys"),
            is_film().alias("is_film"),
        )
    )
    unique_pages = deduplicate_pages(pages.where("is_film"))
    cleaned_metadata = clean_metadata(metadata)
    all_rows = lit(True)
    stages_by_input = (
        (
            pages,
            {
                "pages_raw": all_rows,
                "pages_with_keys": col("has_keys"),
                "pages_without_series": col("is_film"),
            },
        ),
        (unique_pages, {"pages_unique": all_rows}),
        (metadata, {"metadata_raw": all_rows}),
        (cleaned_metadata, {"metadata_clean": all_rows}),
        (
            join_sources(unique_pages, cleaned_metadata),
            {"joined": all_rows, "reconciled": ~is_false_match().eqNullSafe(True)},
        ),
    )
    counts = [
        df.agg(
            *(count_if(condition).alias(stage) for stage, condition in stages.items())
        ).unpivot([], None, "stage", "n_rows")
        for df, stages in stages_by_input
    ]
    counts.append(row_count(ratings).selectExpr("'ratings_raw' AS stage", "n_rows"))
    stage_order = [stage for _, stages in stages_by_input for stage in stages] + [
        "ratings_raw"
    ]
    stage_no = array_position(lit(stage_order), col("stage")).cast("int")
    return reduce(DataFrame.union, counts).select(
        stage_no.alias("stage_no"), "stage", "n_rows"
    )


def compute_source_overlap(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Report which cleaned sources contain each IMDb ID, and its number of metadata rows."""
    source_ids = pages.select("imdb_id", "page_pos").unionByName(
        metadata.select("imdb_id", "row_pos"), allowMissingColumns=True
    )
    found_in = """
        CASE WHEN page_pos IS NULL THEN 'metadata_only' WHEN n_metadata_rows = 0 THEN 'pages_only'
             ELSE 'both' END AS found_in
    """
    return (
        filter_not_null(source_ids, "imdb_id")
        .groupBy("imdb_id")
        .agg(
            F.min("page_pos").alias("page_pos"),
            count("row_pos").alias("n_metadata_rows"),
        )
        .selectExpr("imdb_id", found_in, "page_pos", "n_metadata_rows")
    )


def find_orphan_ratings(
    pages: DataFrame, metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return rated films missing from the film table, with the reason each was dropped.

    Expects cleaned pages and raw metadata.
    """
    cleaned_metadata = clean_metadata(metadata)
    pair_stages_passed = when(is_false_match(), 3).otherwise(len(LOSS_REASONS))
    stages_passed = (
        metadata.selectExpr("id AS movie_id", "1 AS passed")
        .union(cleaned_metadata.selectExpr("kaggle_id", "2"))
        .union(
            join_sources(pages, cleaned_metadata).select(
                "kaggle_id", pair_stages_passed
            )
        )
        .groupBy("movie_id")
        .agg(F.max("passed").alias("passed"))
    )
    reason = get(lit(list(LOSS_REASONS)), zeroifnull("passed"))
    return (
        filter_not_null(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
        .join(stages_passed, "movie_id", "left")
        .select("movie_id", reason.alias("reason"), "n_ratings")
        .dropna(subset="reason")
    )
