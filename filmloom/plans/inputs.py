"""Readers for the cleaned inputs that most jobs derive from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.plans.films import join_sources, reconcile_columns
from filmloom.plans.metadata import clean_metadata, deduplicate_films
from filmloom.plans.pages import clean_pages, parse_pages
from filmloom.sources.raw import read_raw


def read_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw pages and parse their records."""
    return parse_pages(read_raw(spark, data_dir, "wiki_pages"))


def read_clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned, typed film pages, one per ``imdb_id``."""
    return clean_pages(read_page_records(spark, data_dir))


def read_clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, non-adult catalogue rows, including duplicates."""
    return clean_metadata(read_raw(spark, data_dir, "film_metadata"))


def read_deduplicated_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned catalogue, deduplicated to one row per film."""
    return deduplicate_films(read_clean_metadata(spark, data_dir))


def read_joined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and join both sources, without dropping false matches."""
    return join_sources(
        read_clean_pages(spark, data_dir), read_clean_metadata(spark, data_dir)
    )


def read_reconciled_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and reconcile both sources into a film table with one row per film."""
    return deduplicate_films(reconcile_columns(read_joined_sources(spark, data_dir)))
