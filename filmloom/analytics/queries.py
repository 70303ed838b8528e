"""Analytics queries that run on the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.analytics import credits, genres, network
from filmloom.plans.inputs import (
    read_deduplicated_metadata,
    read_clean_pages,
    read_reconciled_films,
)
from filmloom.plans.ratings import aggregate_rating_totals
from filmloom.sources.raw import read_raw


def film_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres, companies, countries, languages and collection, one per row."""
    return genres.film_attributes(read_deduplicated_metadata(spark, data_dir))


def genre_year_finances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reconciled budgets and revenues by genre and release year."""
    return genres.genre_year_finances(
        read_reconciled_films(spark, data_dir),
        read_deduplicated_metadata(spark, data_dir),
    )


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated films per genre, among those with at least 20 ratings."""
    return genres.top_films_per_genre(
        read_reconciled_films(spark, data_dir),
        read_deduplicated_metadata(spark, data_dir),
        aggregate_rating_totals(read_raw(spark, data_dir, "ratings")),
    )


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film, role and person."""
    return credits.film_credits(read_clean_pages(spark, data_dir))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, revenue and audience rating per director."""
    totals = aggregate_rating_totals(read_raw(spark, data_dir, "ratings"))
    return credits.director_track_record(read_reconciled_films(spark, data_dir), totals)


def cast_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph."""
    return network.cast_rank(
        credits.film_credits(read_clean_pages(spark, data_dir), ["starring"])
    )
