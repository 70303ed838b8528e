"""Cast and crew credits extracted from film pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    posexplode,
    transform,
)

from filmloom.functions.text import matches_pattern, trim_space

CREDIT_ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)


def clean_person_names(names: Column) -> Column:
    """Trim and deduplicate an array of names, dropping entries such as ``(voice)`` or ``[1]``."""
    trimmed = transform(names, trim_space)
    return array_distinct(
        F.filter(trimmed, lambda name: matches_pattern(name, r"\A[^(\[]"))
    )


def film_credits(pages: DataFrame, roles: Sequence[str] = CREDIT_ROLES) -> DataFrame:
    """Explode cleaned pages into one row per IMDb id, role and person.

    ``billing`` is the person's 1-based position in the role's list.
    """
    return (
        pages.where("imdb_id IS NOT NULL")
        .unpivot("imdb_id", list(roles), "credit_role", "names")
        .select(
            "*", posexplode(clean_person_names(col("names"))).alias("place", "person")
        )
        .selectExpr("imdb_id", "credit_role", "person", "place + 1 AS billing")
    )


def director_track_record(films: DataFrame, rating_totals: DataFrame) -> DataFrame:
    """Aggregate film count, release date range, revenue and ratings per director.

    ``mean_rating`` is the mean of all individual ratings of the director's films.
    """
    return (
        films.join(rating_totals, "kaggle_id", "left")
        .withColumn("director", explode(clean_person_names(col("director"))))
        .groupBy("director")
        .agg(
            count("*").alias("n_films"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.sum("revenue").alias("total_revenue"),
            expr("coalesce(sum(n_ratings), 0) AS n_ratings"),
            expr("sum(stars) / sum(n_ratings) AS mean_rating"),
        )
    )
