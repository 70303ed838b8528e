"""Exploded catalogue attributes and per-genre reports.

The reports take the reconciled ``films`` and the cleaned ``catalogue``, each with one row per film.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, posexplode

from filmloom.functions.text import entry_names
from filmloom.operators.filters import filter_not_null, filter_range
from filmloom.operators.ordering import top_per_group
from filmloom.operators.quantiles import exact_quantiles
from filmloom.workspace import materialize

ATTRIBUTES = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "belongs_to_collection",
)


def film_attributes(catalogue: DataFrame) -> DataFrame:
    """Explode the catalogue's list literals into one row per film, attribute and name.

    ``entry_no`` is the name's 1-based position in its list.
    """
    return (
        catalogue.unpivot("kaggle_id", list(ATTRIBUTES), "attribute", "literal")
        .select(
            "*", posexplode(entry_names(col("literal"))).alias("place", "entry_name")
        )
        .selectExpr("kaggle_id", "attribute", "place + 1 AS entry_no", "entry_name")
    )


def _explode_genres(films: DataFrame, catalogue: DataFrame) -> DataFrame:
    # A duplicated film may be reconciled from its later row, but genres come from its first row.
    joined = films.drop("genres").join(
        catalogue.select("kaggle_id", "genres"), "kaggle_id"
    )
    return joined.withColumn("genre", explode(entry_names(col("genres"))))


def genre_year_finances(films: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate budget, revenue and the median revenue-to-budget ratio by genre and release year.

    Only films with a release date and a positive budget and revenue are included. A film with
    several genres counts in full towards each of them.
    """
    keys = ["genre", "release_year"]
    with_date = filter_not_null(films, "release_date")
    with_financials = filter_range(
        filter_range(with_date, "budget", above=0), "revenue", above=0
    )
    film_genres = materialize(
        _explode_genres(with_financials, catalogue).selectExpr(
            "genre",
            "year(release_date) AS release_year",
            "budget",
            "revenue",
            "revenue / budget AS gain",
        )
    )
    totals = film_genres.groupBy(*keys).agg(
        count("*").alias("n_films"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
    )
    medians = exact_quantiles(film_genres, "gain", [0.5], keys)
    return totals.join(medians.selectExpr(*keys, "quantiles[0] AS median_return"), keys)


def top_films_per_genre(
    films: DataFrame,
    catalogue: DataFrame,
    rating_totals: DataFrame,
    n: int = 10,
    min_ratings: int = 20,
) -> DataFrame:
    """Return the top ``n`` films per genre by mean rating.

    Ties are broken by the higher rating count, then by the lower id.
    """
    rated = films.join(
        rating_totals.where(col("n_ratings") >= min_ratings), "kaggle_id"
    )
    ranked = top_per_group(
        _explode_genres(rated, catalogue).withColumn(
            "mean_rating", expr("stars / n_ratings")
        ),
        ["genre"],
        [desc("mean_rating"), desc("n_ratings"), "kaggle_id"],
        n,
    )
    return ranked.select(
        "genre", "place", "kaggle_id", "title", "n_ratings", "mean_rating"
    )
