"""Start streaming jobs by name. Each keeps its table, quarantine and checkpoint in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmloom.sources.stored import StoredTable
from filmloom.streaming import pages, ratings
from filmloom.streaming.runner import (
    StreamRun,
    read_ratings_csv_stream,
    read_raw_stream,
    with_small_splits,
)
from filmloom.workspace import materialize

STREAMING_JOBS = ("load", "count", "daily", "dedup", "sittings", "pages")


def start_job(
    spark: SparkSession,
    job_name: str,
    landing_dir: str,
    job_dir: str,
    trigger_interval: str | None = None,
    films_df: DataFrame | None = None,
    ratings_csv: bool = False,
) -> list[StreamingQuery]:
    """Start one of ``STREAMING_JOBS`` on the files that arrive in ``landing_dir``.

    ``pages`` reads fetched pages from Parquet. All other jobs read ratings from Parquet, or from
    the downloaded CSV files if ``ratings_csv`` is set. ``daily`` also requires ``films_df``, the
    cleaned catalogue with one row per film.
    """
    table_path = f"{job_dir}/table"
    quarantine_path = f"{job_dir}/quarantine"
    run = StreamRun(f"{job_dir}/checkpoint", trigger_interval)
    if job_name == "sittings":
        spark = with_small_splits(spark)
    if job_name == "pages":
        stream_df = read_raw_stream(spark, landing_dir, "wiki_updates")
    elif ratings_csv:
        stream_df = read_ratings_csv_stream(spark, landing_dir)
    else:
        stream_df = read_raw_stream(spark, landing_dir, "ratings")
    match job_name:
        case "load":
            return ratings.start_load_stream(
                stream_df, table_path, quarantine_path, run
            )
        case "count":
            return [
                ratings.start_rating_counts_stream(
                    stream_df, ratings.get_rating_counts_table(spark, table_path), run
                )
            ]
        case "daily":
            if films_df is None:
                raise ValueError("The daily job needs the catalogue")
            languages_df = materialize(
                films_df.select("kaggle_id", "original_language")
            )
            totals_table = ratings.get_daily_totals_table(spark, table_path)
            return [
                ratings.start_daily_totals_stream(
                    stream_df, languages_df, totals_table, run
                )
            ]
        case "dedup":
            return [ratings.start_deduplication_stream(stream_df, table_path, run)]
        case "sittings":
            return [ratings.start_sessionization_stream(stream_df, table_path, run)]
        case "pages":
            page_table = pages.get_page_table(spark, table_path)
            quarantine_table = StoredTable(spark, quarantine_path)
            return [
                pages.start_page_cleaning_stream(
                    stream_df, page_table, quarantine_table, run
                )
            ]
    raise ValueError(f"Unknown job '{job_name}'")


def finalize_job(spark: SparkSession, job_name: str, job_dir: str) -> None:
    """Save any state held only in the job's checkpoint. Call after its queries have terminated."""
    if job_name == "sittings":
        open_sessions_table = StoredTable(spark, f"{job_dir}/open")
        ratings.store_open_sessions(
            StreamRun(f"{job_dir}/checkpoint"), open_sessions_table
        )
