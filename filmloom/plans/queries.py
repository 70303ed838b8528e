"""Cleaning and loading jobs that run on the raw tables in ``data_dir``.

Jobs that write tables use a new path in the shared directory and return the data they wrote.
Array columns are returned as ``|``-delimited strings.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from filmloom.functions.cells import join_list
from filmloom.functions.dates import detect_date_format
from filmloom.operators.columns import flatten_lists
from filmloom.operators.records import table_to_cells
from filmloom.plans import films, loading, metadata, pages, ratings, repair
from filmloom.plans.inputs import read_page_records, read_joined_sources
from filmloom.plans.refresh import FilmStore
from filmloom.sources.raw import RATING_COLUMNS, read_raw, read_raw_tables
from filmloom.sources.stored import BatchId, create_scratch_table
from filmloom.workspace import new_scratch_path

UPDATE_BATCHES = 2
# The `received_on` ranges that split the ratings into batches for the incremental jobs below.
DELIVERY_FILTERS = {
    "until 2019": "received_on < DATE '2020-01-01'",
    "first half of 2020": "received_on BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'",
    "from July 2020": "received_on > DATE '2020-06-30'",
}


def select_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title id and whether it is kept as a film or why it is rejected."""
    return pages.classify_pages(read_page_records(spark, data_dir))


def merge_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source key and value selected for each aliased field of each page."""
    resolved_df = pages.resolve_key_aliases(read_page_records(spark, data_dir))
    return resolved_df.withColumn("cell", join_list(col("cell"), "|"))


def fold_alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages with their alternate titles nested in a map, and return the map entries."""
    table = create_scratch_table(spark, "folded_pages")
    nested_df = pages.collect_alternate_titles(read_page_records(spark, data_dir))
    table.replace(nested_df.select("page_pos", "record", "alt_titles"))
    exploded_df = table.read().select(
        "*", explode("alt_titles").alias("title_key", "cell")
    )
    return exploded_df.select(
        "page_pos",
        "title_key",
        join_list(col("cell"), "|").alias("titles"),
        pages.get_string_field("url").alias("url"),
    )


def prune_sparse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film pages without their sparse fields, and return per-field density counts."""
    pruned = pages.prune_sparse_fields(read_page_records(spark, data_dir))
    create_scratch_table(spark, "pruned_pages").replace(pruned.records)
    return pruned.density


def _parse_free_text_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = pages.FREE_TEXT_FIELDS[name]
    raw_df = read_page_records(spark, data_dir).select(
        "page_pos", spec.raw_text().alias("raw_text")
    )
    return raw_df.withColumn(name, spec.parse(col("raw_text")))


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw box office text and the parsed amount in dollars."""
    return _parse_free_text_field(spark, data_dir, "box_office")


def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw budget text and the parsed amount in dollars."""
    return _parse_free_text_field(spark, data_dir, "budget")


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw release date text, its detected format and the parsed date."""
    return _parse_free_text_field(spark, data_dir, "release_date").select(
        "page_pos",
        "raw_text",
        detect_date_format(col("raw_text")).alias("date_form"),
        "release_date",
    )


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw running time text and the parsed duration in minutes."""
    return _parse_free_text_field(spark, data_dir, "running_time")


def wiki_records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as a wide table with one column per key, and return its non-null cells."""
    table = create_scratch_table(spark, "wide_pages")
    log_entry = pages.store_wide_table(read_page_records(spark, data_dir), table)
    cells = table_to_cells(table.read(), log_entry.details)
    cells = cells.selectExpr(
        "page_pos", "key AS page_key", "CAST(cell AS array<string>)"
    )
    return flatten_lists(cells)


def clean_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed film page per title id."""
    table = create_scratch_table(spark, "clean_pages")
    pages.store_clean_pages(read_page_records(spark, data_dir), table)
    return flatten_lists(table.read().selectExpr("page_pos", *pages.PAGE_COLUMNS))


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid, non-adult catalogue rows with typed columns, and quarantine invalid rows."""
    table = create_scratch_table(spark, "clean_metadata")
    quarantine = create_scratch_table(spark, "quarantine")
    metadata.store_clean_metadata(
        read_raw(spark, data_dir, "film_metadata"), table, quarantine
    )
    return table.read()


def rejoin_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the catalogue records that a line break split across two rows."""
    tables = (
        read_raw(spark, data_dir, name)
        for name in ("film_metadata", "metadata_id_texts")
    )
    return repair.rejoin_split_records(*tables)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid ratings, quarantine the rest, and return all rows with timestamp and status."""
    table = create_scratch_table(spark, "valid_ratings")
    quarantine = create_scratch_table(spark, "quarantine")
    raw_df = read_raw(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    ratings.store_validated_ratings(raw_df, table, quarantine)
    return table.read().unionByName(quarantine.read())


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping page and catalogue columns side by side for each joined row."""
    return flatten_lists(
        read_joined_sources(spark, data_dir).selectExpr(*films.PAIR_COLUMNS)
    )


def reconcile_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the film table from both sources."""
    table = create_scratch_table(spark, "films")
    table.create(
        films.reconcile_columns(read_joined_sources(spark, data_dir)).drop("row_pos")
    )
    return flatten_lists(table.read())


def films_with_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts per film and rating value, and return each film with its ten half-star counts."""
    table = create_scratch_table(spark, "rating_counts")
    table.replace(
        ratings.pivot_rating_counts(read_raw(spark, data_dir, "ratings"), values=None)
    )
    titles = films.reconcile_columns(read_joined_sources(spark, data_dir)).select(
        "row_pos", "imdb_id", "kaggle_id", "title"
    )
    enriched_df = films.with_rating_counts(
        titles, ratings.select_half_star_counts(table.read())
    )
    return ratings.sanitize_column_names(enriched_df.drop("row_pos"))


def resume_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure and recovery of the monthly ratings load, and return the final load log.

    The load is interrupted between writing and logging, resumed, and then rerun with no new data.
    """

    def simulate_failure(months: Sequence[str]) -> None:
        raise InterruptedError(f"Stopped before logging {', '.join(months)}")

    raw_df = read_raw(spark, data_dir, "ratings")
    table = create_scratch_table(spark, "ratings")
    with suppress(InterruptedError):
        loading.load_deliveries(
            raw_df, table, deliveries_per_step=1, on_written=simulate_failure
        )
    loading.load_deliveries(raw_df, table)
    loading.load_deliveries(raw_df, table)
    return loading.read_delivery_log(table)


def refresh_films_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film table from the initial snapshot, then refresh it from both update feeds."""
    store = FilmStore(spark, new_scratch_path(spark, "film_store"))
    store.initialize(*read_raw_tables(spark, data_dir, "wiki_pages", "film_metadata"))
    store.refresh(*read_raw_tables(spark, data_dir, "wiki_updates", "metadata_updates"))
    return flatten_lists(store.read())
