"""Validate and aggregate ratings, by far the largest source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from filmloom.functions.casts import epoch_to_timestamp
from filmloom.operators.columns import prefix_columns, select_columns
from filmloom.operators.counting import group_count, pivot_counts
from filmloom.session import run_concurrently
from filmloom.sources.stored import StoredTable
from filmloom.workspace import materialize

HALF_STAR_VALUES = tuple(step / 2 for step in range(1, 11))
COUNT_PREFIX = "rating_"
# The last second of 2099. Larger values are usually in milliseconds, and 0 or -1 means unknown.
MAX_VALID_EPOCH_SECONDS = 4_102_444_799

_IS_VALID_RATING = f"rating IN ({', '.join(f'{stars}D' for stars in HALF_STAR_VALUES)})"
_HAS_VALID_TIMESTAMP = f"epoch_s BETWEEN 1 AND {MAX_VALID_EPOCH_SECONDS}"


def filter_countable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id`` and ``movie_id`` and a rating on the half-star scale."""
    return ratings.where(
        f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {_IS_VALID_RATING}"
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the countable ratings that also have a valid timestamp."""
    return filter_countable_ratings(ratings).where(_HAS_VALID_TIMESTAMP)


def rated_at() -> Column:
    """Return the rating's UTC timestamp, or null if ``epoch_s`` is out of range."""
    return when(expr(_HAS_VALID_TIMESTAMP), epoch_to_timestamp(col("epoch_s")))


def with_validation_status(ratings: DataFrame) -> DataFrame:
    """Add ``rated_at`` and ``verdict``, which is ``ok`` or the first validation failure."""
    status_sql = f"""
        CASE WHEN user_id IS NULL THEN 'no_user'
             WHEN movie_id IS NULL THEN 'no_film'
             WHEN ({_IS_VALID_RATING}) IS NOT TRUE THEN 'bad_rating'
             WHEN ({_HAS_VALID_TIMESTAMP}) IS NOT TRUE THEN 'bad_time'
             ELSE 'ok' END
    """
    return ratings.withColumns({"rated_at": rated_at(), "verdict": expr(status_sql)})


def store_validated_ratings(
    ratings: DataFrame, table: StoredTable, quarantine: StoredTable
) -> None:
    """Overwrite ``table`` with the valid ratings and ``quarantine`` with the invalid ones."""
    validated_df = with_validation_status(ratings)
    run_concurrently(
        ratings.sparkSession,
        lambda: table.replace(validated_df.where("verdict = 'ok'")),
        lambda: quarantine.replace(validated_df.where("verdict != 'ok'")),
    )


def count_ratings_by_value(ratings: DataFrame) -> DataFrame:
    """Count rows with a non-null ``user_id`` per film and rating, including off-scale ratings."""
    return group_count(ratings, ["movie_id", "rating"], "user_id", "n_ratings")


def pivot_rating_counts(
    ratings: DataFrame, values: Sequence[float] | None = HALF_STAR_VALUES
) -> DataFrame:
    """Pivot to one row per rated film, with a count such as ``rating_0.5`` for each of ``values``.

    If ``values`` is None, there is a column for every distinct rating in the data.
    """
    if values is None:
        counts = materialize(count_ratings_by_value(ratings))
        pivoted_df = pivot_counts(counts, "movie_id", "rating", weight=col("n_ratings"))
    else:
        filtered_df = ratings.where(col("rating").isin(*values))
        countable_df = filtered_df.dropna(subset=["user_id", "movie_id"])
        pivoted_df = pivot_counts(countable_df, "movie_id", "rating", values)
    return prefix_columns(pivoted_df, COUNT_PREFIX, exclude=["movie_id"])


def select_half_star_counts(counts: DataFrame) -> DataFrame:
    """Select ``movie_id`` and the ten half-star count columns, filling missing columns with 0."""
    count_columns = [f"{COUNT_PREFIX}{stars}" for stars in HALF_STAR_VALUES]
    defaults = {
        name: lit(0).cast("bigint")
        for name in count_columns
        if name not in counts.columns
    }
    return select_columns(counts.withColumns(defaults), ["movie_id", *count_columns])


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns such as ``rating_0.5`` to ``rating_0_5`` so they need no quoting in SQL."""
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


def aggregate_rating_totals(ratings: DataFrame) -> DataFrame:
    """Return the number of countable ratings and their sum (``stars``) per ``kaggle_id``."""
    return (
        filter_countable_ratings(ratings)
        .groupBy(col("movie_id").alias("kaggle_id"))
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
    )
