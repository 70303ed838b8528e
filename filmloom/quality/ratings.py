"""Rating distribution statistics and rater summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from filmloom.operators.columns import rename_columns
from filmloom.operators.filters import filter_not_null
from filmloom.operators.profiling import describe_numeric, histogram
from filmloom.operators.skew import find_frequent_keys
from filmloom.plans.ratings import with_validation_status
from filmloom.sources.stored import KeyedTable

# An HLL sketch with 2^13 registers uses at most 4 kB and has a typical relative error of 1.2%.
RATER_SKETCH_PRECISION = 13
HOT_FILM_SHARE = 0.0015


def describe_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, min, max and exact quartiles."""
    renames = {stat: f"{stat}_rating" for stat in ("mean", "std", "min", "max")}
    return rename_columns(
        describe_numeric(ratings, "rating"), {"n": "n_ratings", **renames}
    )


def rating_histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Count ratings in equal-width bins between the minimum and maximum rating."""
    return rename_columns(histogram(ratings, "rating", bins), {"n_rows": "n_ratings"})


def find_most_rated_films(
    ratings: DataFrame, min_share: float = HOT_FILM_SHARE
) -> DataFrame:
    """Return films holding at least ``min_share`` of ratings, with ``n_rows`` and ``n_total``."""
    return find_frequent_keys(
        filter_not_null(ratings, "movie_id"), "movie_id", min_share
    )


def compute_delivery_health(ratings: DataFrame) -> DataFrame:
    """Return row counts by validation status and the delay of valid rows, per ingestion date."""
    statuses = ("ok", "no_user", "no_film", "bad_rating", "bad_time")
    delay = "if(verdict = 'ok', datediff(received_on, date(rated_at)), NULL)"
    return (
        with_validation_status(ratings)
        .groupBy("received_on")
        .agg(
            count("*").alias("n_rows"),
            *(
                expr(f"count_if(verdict = '{status}') AS n_{status}")
                for status in statuses
            ),
            expr(f"avg({delay}) AS mean_delay_days"),
            expr(f"max({delay}) AS max_delay_days"),
        )
    )


def build_rater_summaries(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and a mergeable ``raters`` HLL sketch per film and ingestion month."""
    return (
        ratings.dropna(subset=["movie_id", "user_id"])
        .groupBy("movie_id", trunc("received_on", "month").alias("month"))
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", RATER_SKETCH_PRECISION).alias("raters"),
        )
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n_ratings").alias("n_ratings"), hll_union_agg("raters").alias("raters")
    )


def get_rater_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the rater summary table, which supports merging in summaries of new batches."""
    keys = ["movie_id", "month"]
    return KeyedTable(
        spark, path, keys, lambda summaries: _merge_summaries(summaries, *keys)
    )


def estimate_distinct_raters(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into ``n_ratings`` and an approximate distinct user count by film."""
    return _merge_summaries(summaries, "movie_id").select(
        "movie_id", "n_ratings", hll_sketch_estimate("raters").alias("approx_users")
    )
