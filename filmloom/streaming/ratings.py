"""Streaming jobs for ratings.

The load and count jobs accept arbitrarily late data. Deduplication and sessionization need a
watermark to evict state, so they only process rows received within ``ON_TIME_DAYS`` and expect
files to arrive in ``received_on`` order.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from filmloom.functions.casts import epoch_to_date, epoch_to_timestamp
from filmloom.plans.ratings import (
    pivot_rating_counts,
    filter_valid_ratings,
    with_validation_status,
)
from filmloom.plans.upserts import totals_table
from filmloom.sources.filesystem import FileSystem
from filmloom.sources.raw import RATING_COLUMNS
from filmloom.sources.stored import BatchId, KeyedTable, StoredTable
from filmloom.streaming.runner import StreamRun

ON_TIME_DAYS = 30
LATE_AFTER_DAYS = 7
SESSION_GAP_SECONDS = 1_800

LOADED_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, rated_year int"
EVENT_SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_s bigint"
SESSION_SCHEMA = (
    "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_ratings bigint, mean_rating double"
)


def _arrival_delay_days() -> Column:
    return datediff("received_on", epoch_to_date(col("epoch_s")))


def _filter_on_time(ratings_df: DataFrame) -> DataFrame:
    is_on_time = _arrival_delay_days().between(0, ON_TIME_DAYS)
    return filter_valid_ratings(ratings_df).where(is_on_time).select(*RATING_COLUMNS)


def _with_watermark(on_time_df: DataFrame) -> DataFrame:
    # The maximum event time is no later than the end of the current received_on day, so one extra
    # day of delay ensures the watermark never passes a rating that can still arrive on time.
    events_df = on_time_df.withColumn("event_time", timestamp_seconds("epoch_s"))
    return events_df.withWatermark("event_time", f"{ON_TIME_DAYS + 1} days")


def start_load_stream(
    ratings_df: DataFrame, path: str, quarantine_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append valid ratings to a table partitioned by year, and quarantine invalid ones."""
    validated_df = with_validation_status(ratings_df)
    valid_df = validated_df.where("verdict = 'ok'").selectExpr(
        "user_id", "movie_id", "rating", "rated_at", "year(rated_at) AS rated_year"
    )
    return [
        run.branch("accepted").append_to(valid_df, path, partition_by=["rated_year"]),
        run.branch("rejected").append_to(
            validated_df.where("verdict != 'ok'"), quarantine_path
        ),
    ]


def get_rating_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-film counts for each of the ten half-star rating values."""
    return totals_table(spark, path, ["movie_id"])


def start_rating_counts_stream(
    ratings_df: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Merge each micro-batch's rating counts into the :func:`get_rating_counts_table` table."""
    return run.for_each_batch(
        ratings_df,
        lambda batch_df, batch_id: table.merge(pivot_rating_counts(batch_df), batch_id),
    )


def get_daily_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rating totals per day and film language; see :func:`build_daily_report`."""
    return totals_table(spark, path, ["rated_day", "original_language"])


def start_daily_totals_stream(
    ratings_df: DataFrame, films_df: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Merge each micro-batch's totals into the :func:`get_daily_totals_table` table.

    Languages are looked up in ``films_df``, which must have one row per film.
    """
    languages_df = films_df.selectExpr("kaggle_id AS movie_id", "original_language")

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Aggregate before the join to avoid skew: even the most rated film has one row per day.
        totals_df = (
            filter_valid_ratings(batch_df)
            .withColumn("is_late", _arrival_delay_days() > LATE_AFTER_DAYS)
            .groupBy("movie_id", epoch_to_date(col("epoch_s")).alias("rated_day"))
            .agg(
                expr("count_if(NOT is_late) AS n_ratings"),
                expr("sum(if(is_late, 0, rating)) AS stars"),
                expr("count_if(is_late) AS n_late"),
            )
        )
        enriched_df = totals_df.join(languages_df, "movie_id", "left").drop("movie_id")
        table.merge(enriched_df.fillna("unknown", ["original_language"]), batch_id)

    return run.for_each_batch(ratings_df, merge_batch)


def build_daily_report(table: KeyedTable) -> DataFrame:
    """Return the count and mean of non-late ratings, and the late count, per day and language."""
    return table.read().selectExpr(
        "rated_day",
        "original_language",
        "n_ratings",
        "try_divide(stars, n_ratings) AS mean_rating",
        "n_late",
    )


def _drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch to reduce skew.

    Stateful deduplication would otherwise shuffle every copy of a row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def start_deduplication_stream(
    ratings_df: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate on-time rating events and append them to the table at ``path``."""
    watermarked_df = _with_watermark(
        _drop_local_duplicates(_filter_on_time(ratings_df))
    )
    deduplicated_df = watermarked_df.dropDuplicates(
        ["user_id", "movie_id", "rating", "event_time"]
    )
    return run.append_to(deduplicated_df.select(*RATING_COLUMNS), path)


def _to_session_rows(aggregates_df: DataFrame) -> DataFrame:
    return aggregates_df.select(
        "user_id",
        epoch_to_timestamp(col("min")).alias("started_at"),
        epoch_to_timestamp(col("max")).alias("ended_at"),
        col("count").alias("n_ratings"),
        (col("sum") / col("count")).alias("mean_rating"),
    )


def start_sessionization_stream(
    ratings_df: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append each user's sessions once no on-time rating can extend or merge them.

    A session ends after more than ``SESSION_GAP_SECONDS`` of inactivity. Each task groups and sorts
    its entire input, so read large streams using
    :func:`~filmloom.streaming.runner.with_small_splits`.
    """
    watermarked_df = _with_watermark(_filter_on_time(ratings_df))
    # The extra millisecond keeps events exactly SESSION_GAP_SECONDS apart in the same session.
    session_window = F.session_window(
        "event_time", f"{SESSION_GAP_SECONDS} seconds 1 millisecond"
    )
    aggregates_df = watermarked_df.groupBy("user_id", session_window).agg(
        F.min("epoch_s").alias("min"),
        F.max("epoch_s").alias("max"),
        count("*").alias("count"),
        F.sum("rating").alias("sum"),
    )
    return run.append_to(_to_session_rows(aggregates_df), path)


def store_open_sessions(run: StreamRun, table: StoredTable) -> None:
    """Overwrite ``table`` with the sessions that were still open when the run ended."""
    spark = table.spark
    if FileSystem(spark, run.checkpoint).count(f"{run.checkpoint}/commits/[0-9]*"):
        # State store values hold the grouping keys, then the aggregates in declaration order.
        state_df = (
            spark.read.format("statestore").load(run.checkpoint).select("value.*")
        )
        table.replace(
            _to_session_rows(
                state_df.toDF("user_id", "window", "min", "max", "count", "sum")
            )
        )
    else:
        table.replace(spark.createDataFrame([], SESSION_SCHEMA))


def read_all_sessions(path: str, open_sessions_table: StoredTable) -> DataFrame:
    """Read all stored sessions, closed and open, as of the last completed run."""
    closed_df = open_sessions_table.spark.read.schema(SESSION_SCHEMA).parquet(path)
    return closed_df.unionByName(open_sessions_table.read())
