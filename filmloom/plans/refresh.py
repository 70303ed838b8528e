"""Incrementally refresh the film table, rebuilding only the films affected by source updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, when

from filmloom.operators.filters import filter_not_null
from filmloom.operators.ordering import dedup_keep_first
from filmloom.operators.skew import salted_join
from filmloom.plans.films import FILM_COLUMNS, build_film_table
from filmloom.plans.metadata import clean_metadata
from filmloom.plans.pages import (
    PAGE_COLUMNS,
    deduplicate_pages,
    is_film,
    parse_pages,
    with_page_columns,
)
from filmloom.plans.upserts import base_versions, fetched_versions, version_table
from filmloom.session import run_concurrently
from filmloom.sources.stored import KeyedTable, StagedWrite
from filmloom.workspace import materialize, scratch_scope

CHANGE_TYPES = ("inserted", "updated", "deleted")


def _get_latest_revisions(films: DataFrame) -> DataFrame:
    return dedup_keep_first(films, ["kaggle_id"], [desc("revision")])


def _to_typed_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into typed columns. Non-film pages get a null ``imdb_id``, so they never join."""
    passthrough_columns = [name for name in pages.columns if name != "page_json"]
    return (
        with_page_columns(parse_pages(pages))
        .withColumn("imdb_id", when(is_film(), col("imdb_id")))
        .selectExpr(*passthrough_columns, *PAGE_COLUMNS)
    )


def _build_films(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    deduped_pages = deduplicate_pages(
        pages.selectExpr("first_seen AS page_pos", *PAGE_COLUMNS)
    )
    return build_film_table(
        deduped_pages, clean_metadata(metadata.withColumn("row_pos", col("id")))
    )


class FilmStore:
    """Manages the film table and its source page and catalogue tables under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.pages = version_table(spark, f"{base_path}/pages", "url")
        self.metadata = version_table(spark, f"{base_path}/metadata", "id")
        self.films = KeyedTable(
            spark, f"{base_path}/films", ["kaggle_id"], _get_latest_revisions
        )

    def read(self) -> DataFrame:
        """Return the current films, one row per ``kaggle_id``."""
        return self.films.read().where("change != 'deleted'").select("film.*")

    def initialize(self, pages: DataFrame, metadata: DataFrame) -> None:
        """Build all tables from the initial snapshot, overwriting any existing data."""
        page_versions = base_versions(_to_typed_pages(pages), "page_pos")
        run_concurrently(
            self.spark,
            lambda: self.pages.replace(self.pages.fold(page_versions)),
            lambda: self.metadata.replace(
                self.metadata.fold(base_versions(metadata, "row_pos"))
            ),
        )
        films = _build_films(self.pages.read(), self.metadata.read())
        self.films.replace(self._as_revision(self._keyed(films), "'inserted'"))

    def refresh(
        self, page_updates: DataFrame, metadata_updates: DataFrame
    ) -> Mapping[str, int]:
        """Apply both update feeds and return the counts of inserted, updated and deleted films.

        The counts are also recorded in the film table's log. Films are committed before their
        source versions, so an interrupted refresh can be recovered by replaying the same feeds.
        """
        page_versions = fetched_versions(_to_typed_pages(page_updates))
        staged_pages, staged_metadata = run_concurrently(
            self.spark,
            lambda: self.pages.stage(self.pages.fold(page_versions)),
            lambda: self.metadata.stage(
                self.metadata.fold(fetched_versions(metadata_updates))
            ),
        )
        with scratch_scope(self.spark):
            affected_rows = materialize(
                self._touched_metadata(staged_pages, staged_metadata)
            )
            film_pages = filter_not_null(self.pages.read(staged_pages), "imdb_id")
            title_ids = affected_rows.select("imdb_id").distinct()
            pages = salted_join(film_pages, title_ids, ["imdb_id"], ["url"], "semi")
            staged_changes = self.films.stage(
                self._differences(
                    _build_films(pages, affected_rows),
                    affected_rows.selectExpr("id AS kaggle_id"),
                ),
                **{
                    change: count_if(col("change") == change) for change in CHANGE_TYPES
                },
            )
        self.films.merge_staged(staged_changes)
        self.pages.merge_staged(staged_pages)
        self.metadata.merge_staged(staged_metadata)
        return staged_changes.measured

    def _touched_metadata(
        self, staged_pages: StagedWrite, staged_metadata: StagedWrite
    ) -> DataFrame:
        """Return the current catalogue rows affected by the staged updates.

        These are the updated rows plus those linked from an updated page's old or new version.
        """
        updated_pages = self.pages.read_staged(staged_pages)
        previous_pages = self.pages.read().join(updated_pages, "url", "semi")
        title_ids = previous_pages.select("imdb_id").union(
            updated_pages.select("imdb_id")
        )
        title_ids = title_ids.dropna().distinct().withColumn("page_fetched", lit(True))
        updated_ids = self.metadata.read_staged(staged_metadata).selectExpr(
            "id", "true AS row_fetched"
        )
        current_rows = self.metadata.read(staged_metadata).join(
            updated_ids, "id", "left"
        )
        return (
            salted_join(current_rows, title_ids, ["imdb_id"], ["id"], "left")
            .where("row_fetched OR page_fetched")
            .drop("row_fetched", "page_fetched")
        )

    def _differences(self, rebuilt_df: DataFrame, affected_ids: DataFrame) -> DataFrame:
        existing_df = self.films.read().join(affected_ids, "kaggle_id", "semi")
        joined_df = self._keyed(rebuilt_df).join(
            existing_df.selectExpr("kaggle_id", "film AS before"), "kaggle_id", "full"
        )
        change_type_sql = """
            CASE WHEN before IS NULL THEN 'inserted' WHEN film IS NULL THEN 'deleted'
                 ELSE 'updated' END
        """
        return self._as_revision(
            joined_df.where("film IS DISTINCT FROM before"), change_type_sql
        )

    @staticmethod
    def _keyed(films: DataFrame) -> DataFrame:
        return films.selectExpr(
            "kaggle_id", f"struct({', '.join(FILM_COLUMNS)}) AS film"
        )

    def _as_revision(self, films: DataFrame, change_type_sql: str) -> DataFrame:
        revision_sql = f"{self.films.latest().version + 1}L AS revision"
        return films.selectExpr(
            "kaggle_id", revision_sql, f"{change_type_sql} AS change", "film"
        )
