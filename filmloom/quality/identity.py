"""Entity resolution for films, beyond the IMDb ID that the pipeline uses as its join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, sequence

from filmloom.functions.cells import cell_whole_number
from filmloom.functions.text import matches_pattern, anchor_pattern
from filmloom.operators.graphs import connected_components
from filmloom.operators.similarity import letters_and_digits, similar_texts
from filmloom.operators.skew import salted_join
from filmloom.plans.pages import (
    FULL_TITLE_ID_PATTERN,
    get_string_field,
    extract_title_id,
)
from filmloom.workspace import frees_its_steps, materialize

MIN_TITLE_SIMILARITY = 0.6
MAX_YEARS_APART = 1


@frees_its_steps
def identity_clusters(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Cluster page URLs, IMDb IDs and metadata IDs into connected components.

    A correctly linked film has three identifiers; a larger cluster indicates conflicting links.
    ``cluster_id`` is the smallest identifier in the cluster.
    """
    page_edges = records.select(
        concat(lit("url:"), get_string_field("url")).alias("first"),
        concat(lit("imdb:"), extract_title_id(FULL_TITLE_ID_PATTERN)).alias("second"),
    )
    metadata_edges = metadata.where(
        matches_pattern(col("imdb_id"), anchor_pattern(FULL_TITLE_ID_PATTERN))
    ).selectExpr("concat('id:', string(id))", "concat('imdb:', imdb_id)")
    edges = materialize(page_edges.union(metadata_edges).dropna().distinct())
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return salted_join(components, clusters, ["component"], ["node"]).selectExpr(
        "node AS identifier", "cluster_id", "cluster_size"
    )


def find_fuzzy_title_matches(
    records: DataFrame,
    metadata: DataFrame,
    min_similarity: float = MIN_TITLE_SIMILARITY,
) -> DataFrame:
    """Match pages without an IMDb ID to cleaned metadata rows with a similar title and year."""
    year = cell_whole_number(col("record")["year"]).try_cast("int").cast("bigint")
    unlinked_pages = records.where(extract_title_id().isNull()).select(
        lit(True).alias("is_page"),
        col("page_pos").alias("position"),
        get_string_field("title").alias("title"),
        explode(sequence(year - MAX_YEARS_APART, year + MAX_YEARS_APART)).alias(
            "block"
        ),
    )
    candidates = metadata.selectExpr(
        "false", "row_pos", "title", "bigint(year(release_date))"
    )
    titles = materialize(
        unlinked_pages.union(candidates)
        .dropna()
        .withColumn("text", letters_and_digits(col("title")))
    )
    pages = titles.where("is_page")
    metadata_rows = titles.where("NOT is_page")
    matches = similar_texts(pages, metadata_rows, min_similarity)

    pages = pages.drop("is_page").toDF("page_pos", "title_wiki", "block", "left_text")
    metadata_rows = metadata_rows.drop("is_page").toDF(
        "row_pos", "title_kaggle", "block", "right_text"
    )
    matched_pages = salted_join(pages, matches, ["block", "left_text"], ["page_pos"])
    return salted_join(
        metadata_rows, matched_pages, ["block", "right_text"], ["row_pos"]
    ).select("page_pos", "row_pos", "title_wiki", "title_kaggle", "similarity")
