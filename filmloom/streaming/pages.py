"""Streaming job that cleans and upserts re-fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from filmloom.operators.filters import filter_missing
from filmloom.operators.records import parse_records
from filmloom.plans.pages import FREE_TEXT_FIELDS, is_film, with_page_columns
from filmloom.plans.upserts import fetched_versions, version_table
from filmloom.session import run_concurrently
from filmloom.sources.stored import BatchId, KeyedTable, StoredTable
from filmloom.streaming.runner import StreamRun

TYPED_COLUMNS = ("imdb_id", "title", *FREE_TEXT_FIELDS)


def get_page_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest parsed page per URL; see :func:`read_current_film_pages`."""
    return version_table(spark, path, "url")


def start_page_cleaning_stream(
    updates_df: DataFrame,
    table: KeyedTable,
    quarantine_table: StoredTable,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert each micro-batch into the :func:`get_page_table` table; quarantine pages with no URL.

    A page that is no longer a film is kept as a tombstone, so that a late-arriving older version
    cannot restore it.
    """
    parsed_df = with_page_columns(parse_records(updates_df, "page_json")).select(
        "update_id",
        "fetched_at",
        "url",
        is_film().alias("is_film"),
        *TYPED_COLUMNS,
        expr("if(url IS NULL, page_json, NULL) AS page_json"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        missing_url_df = filter_missing(batch_df, "url").select(
            "update_id", "fetched_at", "page_json"
        )
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: table.merge(
                    fetched_versions(batch_df.drop("page_json")), batch_id
                ),
                lambda: quarantine_table.append(missing_url_df, batch_id),
            )
        finally:
            batch_df.unpersist()

    return run.for_each_batch(parsed_df, upsert_batch)


def read_current_film_pages(table: KeyedTable) -> DataFrame:
    """Return one parsed row for each URL whose latest version is a film."""
    return table.read().where("is_film").select("url", "update_id", *TYPED_COLUMNS)
