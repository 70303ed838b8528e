"""Profiling and data quality queries over the raw tables in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmloom.functions.cells import is_filled
from filmloom.operators.columns import flatten_lists
from filmloom.operators.ordering import head_rows, slice_rows
from filmloom.operators.sampling import sample_rows
from filmloom.plans.films import join_sources, reconcile_columns, drop_false_matches
from filmloom.plans.inputs import (
    read_clean_metadata,
    read_clean_pages,
    read_page_records,
    read_joined_sources,
)
from filmloom.plans.metadata import TYPED_COLUMNS, find_cast_failures
from filmloom.plans.pages import (
    FREE_TEXT_FIELDS,
    clean_pages,
    filter_film_records,
    parse_pages,
)
from filmloom.quality import (
    agreement,
    changes,
    identity,
    losses,
    metadata,
    pages,
    ratings,
)
from filmloom.quality.pages import CandidatePatterns
from filmloom.quality.report import write_quality_report
from filmloom.sources.raw import (
    METADATA_FIELDS,
    RATINGS_FILE_SCHEMA,
    read_raw,
    read_raw_tables,
)
from filmloom.workspace import new_scratch_path

PREVIEW_ROWS = 50
SAMPLE_ROWS = 5


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality report and return the number of findings per check."""
    sources = read_raw_tables(spark, data_dir, "wiki_pages", "film_metadata", "ratings")
    return write_quality_report(*sources, new_scratch_path(spark, "quality_report"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage, to locate data loss."""
    return losses.stage_row_counts(
        read_page_records(spark, data_dir),
        read_raw(spark, data_dir, "film_metadata"),
        read_raw(spark, data_dir, "ratings"),
    )


def sample_metadata(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Return a random sample of raw metadata rows, deterministic for a given seed."""
    return sample_rows(read_raw(spark, data_dir, "film_metadata"), n, seed)


def metadata_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of the metadata flag and language columns by frequency."""
    return metadata.rank_value_counts(read_raw(spark, data_dir, "film_metadata"))


def corrupt_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata rows whose ``adult`` flag is neither true nor false."""
    return metadata.find_corrupt_rows(read_raw(spark, data_dir, "film_metadata"))


def metadata_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metadata value that would fail a strict cast."""
    return find_cast_failures(read_raw(spark, data_dir, "film_metadata"))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate metadata IDs, distinguishing exact duplicates from conflicting rows."""
    return metadata.find_duplicate_ids(read_raw(spark, data_dir, "film_metadata"))


def metadata_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes made by each metadata update."""
    return changes.build_change_log(
        read_raw(spark, data_dir, "film_metadata"),
        read_raw(spark, data_dir, "metadata_updates"),
    )


def wiki_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count and value types of every key in the raw pages."""
    raw_pages = read_raw(spark, data_dir, "wiki_pages")
    return pages.profile_keys(parse_pages(raw_pages), counted_from=raw_pages)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page key's cardinality, to distinguish identifiers from categorical fields."""
    return pages.estimate_key_cardinality(read_page_records(spark, data_dir))


def pattern_coverage(
    spark: SparkSession, data_dir: str, trial: CandidatePatterns = None
) -> DataFrame:
    """Count the money, date and duration values matched by each parsing pattern."""
    return pages.pattern_coverage(
        read_page_records(spark, data_dir), pages.with_candidate_patterns(trial)
    )


def unmatched_text_values(
    spark: SparkSession, data_dir: str, trial: CandidatePatterns = None
) -> DataFrame:
    """Return money, date and duration values that match no parsing pattern."""
    return pages.find_unmatched_texts(
        read_page_records(spark, data_dir), pages.with_candidate_patterns(trial)
    )


def doubtful_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return money values that the parser drops or misparses, with the reason."""
    return pages.find_suspect_money_values(read_page_records(spark, data_dir))


def film_pages_with_key(
    spark: SparkSession,
    data_dir: str,
    keys: str | Sequence[str] = ("Arabic", "Romanized"),
) -> DataFrame:
    """Return film pages with a value for any of ``keys``, to investigate unfamiliar keys."""
    keys = [keys] if isinstance(keys, str) else keys
    return pages.find_pages_with_keys(
        filter_film_records(read_page_records(spark, data_dir)), keys
    )


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return money, date and duration cells that hold non-string values."""
    return pages.find_non_string_cells(read_page_records(spark, data_dir))


def slice_box_office_values(
    spark: SparkSession, data_dir: str, start: int = 33, length: int = 1
) -> DataFrame:
    """Return a positional slice of the populated box office values for manual inspection."""
    spec = FREE_TEXT_FIELDS["box_office"]
    values = (
        read_page_records(spark, data_dir)
        .where(is_filled(col("record")[spec.field]))
        .select("page_pos", spec.raw_text().alias("raw_text"))
    )
    return slice_rows(values, start, length, ["page_pos"])


def truncated_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IMDb IDs that are truncated to seven digits, and whether they collide."""
    return pages.find_truncated_id_collisions(read_page_records(spark, data_dir))


def wiki_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag page keys that appear, disappear or cross the sparsity threshold in the updates."""
    return pages.detect_key_drift(
        *read_raw_tables(spark, data_dir, "wiki_pages", "wiki_updates")
    )


def new_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return money, date and duration formats found only in the updates."""
    return pages.find_new_text_formats(
        *read_raw_tables(spark, data_dir, "wiki_pages", "wiki_updates")
    )


def preview_joined_titles(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return both sources' titles for the first ``n`` joined films, for spot checks."""
    titles = read_joined_sources(spark, data_dir).select(
        "page_pos", "row_pos", "title_wiki", "title_kaggle"
    )
    return head_rows(titles, n, ["page_pos", "row_pos"])


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined films whose title differs between the sources."""
    return agreement.find_title_mismatches(read_joined_sources(spark, data_dir))


def films_missing_title_or_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined films missing a metadata title or date, along with the page's values."""
    return agreement.find_missing_title_or_date(read_joined_sources(spark, data_dir))


def false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined pairs in which a recent film's page links to a much older film."""
    return agreement.false_matches(read_joined_sources(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the joined sources are constant and can be dropped."""
    return agreement.find_constant_pair_columns(read_joined_sources(spark, data_dir))


def source_agreement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runtime, budget and revenue between the sources as 2D histograms."""
    return agreement.build_agreement_grid(read_joined_sources(spark, data_dir))


def release_date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare release years between the sources as a 2D histogram."""
    return agreement.build_release_year_grid(read_joined_sources(spark, data_dir))


def release_date_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many more page dates would match the metadata if all day formats were parsed."""
    text = FREE_TEXT_FIELDS["release_date"].raw_text()
    records = read_page_records(spark, data_dir).withColumn("text", text)
    pairs = join_sources(
        clean_pages(records, also=["text"]), read_clean_metadata(spark, data_dir)
    )
    return agreement.compare_date_format_precision(pairs, "text")


def gap_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often page values can fill metadata zeros, and how well the sources agree."""
    return agreement.gap_fill_report(read_joined_sources(spark, data_dir))


def release_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined pairs whose release dates are unusually far apart."""
    return agreement.find_release_gap_outliers(read_joined_sources(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each IMDb ID, to show where the join drops or fans out rows."""
    return losses.compute_source_overlap(
        read_clean_pages(spark, data_dir), read_clean_metadata(spark, data_dir)
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated films missing from the film table, with the reason each was dropped."""
    return losses.find_orphan_ratings(
        read_clean_pages(spark, data_dir),
        read_raw(spark, data_dir, "film_metadata"),
        read_raw(spark, data_dir, "ratings"),
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster page URLs, IMDb IDs and metadata IDs into connected components."""

    def read_with_updates(
        snapshot_table: str, updates_table: str, *columns: str
    ) -> DataFrame:
        snapshot, updates = (
            read_raw(spark, data_dir, table).select(*columns)
            for table in (snapshot_table, updates_table)
        )
        return snapshot.union(updates)

    return identity.identity_clusters(
        parse_pages(read_with_updates("wiki_pages", "wiki_updates", "page_json")),
        read_with_updates("film_metadata", "metadata_updates", "id", "imdb_id"),
    )


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages without a usable IMDb link to metadata rows with a similar title and year."""
    return identity.find_fuzzy_title_matches(
        read_page_records(spark, data_dir), read_clean_metadata(spark, data_dir)
    )


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the ratings."""
    return ratings.describe_ratings(read_raw(spark, data_dir, "ratings"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the ratings with ten equal-width bins."""
    return ratings.rating_histogram(read_raw(spark, data_dir, "ratings"))


def rating_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, invalid rows by reason and arrival delay of each daily rating batch."""
    return ratings.compute_delivery_health(read_raw(spark, data_dir, "ratings"))


def sample_ratings(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Return a random sample of ratings, deterministic for a given seed."""
    return sample_rows(read_raw(spark, data_dir, "ratings"), n, seed)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly HLL sketches of each film's raters and estimate its distinct rater count."""
    table = ratings.get_rater_summary_table(
        spark, new_scratch_path(spark, "rater_summaries")
    )
    table.replace(ratings.build_rater_summaries(read_raw(spark, data_dir, "ratings")))
    return ratings.estimate_distinct_raters(table.read())


def approx_most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with a large share of all ratings, which skew joins and aggregations."""
    hot_keys = ratings.find_most_rated_films(read_raw(spark, data_dir, "ratings"))
    return hot_keys.withColumnRenamed("n_rows", "approx_ratings")
