"""Build the film table by reconciling cleaned wiki pages with the cleaned catalogue."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filmloom.operators.columns import (
    fill_nulls,
    fill_zero_from,
    rename_columns,
    select_columns,
)
from filmloom.operators.filters import drop_where, filter_not_null
from filmloom.operators.joins import join_with_suffixes, left_enrich

# A page with a release date after the first cutoff cannot match a film released before the second.
RECENT_PAGE_DATE_CUTOFF = datetime.date(1996, 1, 1)
OLD_FILM_DATE_CUTOFF = datetime.date(1965, 1, 1)

# Measures present in both sources, mapped to their (page, catalogue) columns after the join.
MEASURE_SOURCE_COLUMNS = {
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle"),
    "revenue": ("box_office", "revenue"),
}

# The identifier columns of a joined pair, and the columns on which the sources may conflict.
PAIR_COLUMNS = (
    "row_pos",
    "page_pos",
    "imdb_id",
    "kaggle_id",
    "title_wiki",
    "title_kaggle",
    "running_time",
    "runtime",
    "budget_wiki",
    "budget_kaggle",
    "box_office",
    "revenue",
    "release_date_wiki",
    "release_date_kaggle",
    "language",
    "original_language",
    "production_company",
    "production_companies",
    "video",
)

# The columns of the film table, in order.
FILM_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)


def join_sources(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join cleaned catalogue rows to cleaned pages on ``imdb_id``.

    Overlapping columns are suffixed with ``_wiki`` for the page and ``_kaggle`` for the catalogue.
    """
    with_imdb_id = filter_not_null(metadata, "imdb_id")
    return join_with_suffixes(
        with_imdb_id, pages, "imdb_id", ("_kaggle", "_wiki"), spread_by=["row_pos"]
    )


def is_false_match() -> Column:
    """Flag pairs linking a recent film's page to a much older film; missing dates can give null."""
    return (col("release_date_wiki") > RECENT_PAGE_DATE_CUTOFF) & (
        col("release_date_kaggle") < OLD_FILM_DATE_CUTOFF
    )


def drop_false_matches(pairs: DataFrame) -> DataFrame:
    """Drop the pairs that are known to be false matches."""
    return drop_where(pairs, is_false_match())


def reconcile_columns(pairs: DataFrame) -> DataFrame:
    """Drop false matches and resolve column conflicts, returning ``row_pos`` and ``FILM_COLUMNS``.

    The catalogue takes precedence, but a zero runtime, budget or revenue is filled from the page.
    """
    films = drop_false_matches(pairs)
    for page_col, catalogue_col in MEASURE_SOURCE_COLUMNS.values():
        films = fill_zero_from(films, catalogue_col, page_col)
    renames = {name: name.removesuffix("_kaggle") for name in films.columns}
    films = rename_columns(films, {**renames, "url": "wikipedia_url"})
    return select_columns(films, ["row_pos", *FILM_COLUMNS])


def build_film_table(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the film table from the two cleaned sources, preserving catalogue duplicates."""
    return reconcile_columns(join_sources(pages, metadata)).drop("row_pos")


def with_rating_counts(films: DataFrame, rating_counts: DataFrame) -> DataFrame:
    """Add rating counts to each reconciled film, defaulting to zero for unrated films."""
    enriched = left_enrich(
        films, rating_counts, "kaggle_id", "movie_id", spread_by=["row_pos"]
    )
    count_columns = [name for name in rating_counts.columns if name != "movie_id"]
    return select_columns(
        fill_nulls(enriched, 0, count_columns), [*films.columns, *count_columns]
    )
