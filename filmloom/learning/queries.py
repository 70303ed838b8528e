"""Queries that train and apply each model on the raw tables in ``data_dir``."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.learning import aliases, catalogue, clustering, ratings
from filmloom.plans.inputs import (
    read_deduplicated_metadata,
    read_clean_metadata,
    read_page_records,
    read_joined_sources,
)
from filmloom.plans.pages import parse_pages
from filmloom.sources.raw import read_raw
from filmloom.workspace import materialize

# Ratings from 2020-10-01 UTC onward are held out for model evaluation.
HOLDOUT_START_TIMESTAMP = 1_601_510_400
REVIEWS_HOLDOUT_START_DATE = datetime.date(2020, 1, 1)


def cluster_rating_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films into five clusters with similar rating distributions."""
    return clustering.cluster_rating_shapes(read_raw(spark, data_dir, "ratings"))


def impute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for films where it is missing and for holdout films."""
    return catalogue.impute_revenue(read_deduplicated_metadata(spark, data_dir))


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main genre from the overview, for films without one and for holdout films."""
    return catalogue.predict_missing_genres(read_deduplicated_metadata(spark, data_dir))


def suggest_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely field for each unlisted key in the existing and updated pages."""
    pages = read_raw(spark, data_dir, "wiki_pages").select("page_json")
    updates = read_raw(spark, data_dir, "wiki_updates").dropDuplicates(["update_id"])
    return aliases.suggest_key_aliases(
        parse_pages(pages.union(updates.select("page_json")))
    )
