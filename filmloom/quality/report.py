"""A single job that runs all routine data quality checks on the three sources."""

from functools import partial

from pyspark.sql import DataFrame

from filmloom.functions.names import typed_lit
from filmloom.operators.profiling import table_profiles
from filmloom.operators.records import field_density
from filmloom.plans.films import PAIR_COLUMNS, join_sources
from filmloom.plans.metadata import find_cast_failures, clean_metadata
from filmloom.plans.pages import clean_pages, normalize_film_records, parse_pages
from filmloom.plans.ratings import with_validation_status
from filmloom.quality import agreement
from filmloom.quality.metadata import find_corrupt_rows, rank_value_counts
from filmloom.quality.pages import (
    profile_keys,
    find_non_string_cells,
    find_unmatched_texts,
)
from filmloom.quality.ratings import describe_ratings, rating_histogram
from filmloom.session import run_concurrently
from filmloom.sources.stored import StagedWrite, StoredTable
from filmloom.workspace import materialize


def write_quality_report(
    pages: DataFrame, metadata: DataFrame, ratings: DataFrame, output_dir: str
) -> DataFrame:
    """Run quality checks on the raw sources and return ``n_findings`` per ``check_name``.

    Each check's findings, each profile and the ``summary`` are written to a table of that name in
    ``output_dir``. An existing report is replaced only after all checks and profiles are staged.
    """
    spark = pages.sparkSession
    records = materialize(parse_pages(pages).drop("page_json"))
    pairs = join_sources(clean_pages(records), clean_metadata(metadata))
    pairs = materialize(pairs.selectExpr(*PAIR_COLUMNS))

    checks = {
        "corrupt_metadata_rows": lambda: find_corrupt_rows(metadata),
        "metadata_cast_failures": lambda: find_cast_failures(metadata),
        "non_string_cells": lambda: find_non_string_cells(records),
        "unmatched_text_values": lambda: find_unmatched_texts(records),
        "title_mismatches": lambda: agreement.find_title_mismatches(pairs),
        "films_missing_title_or_date": lambda: agreement.find_missing_title_or_date(
            pairs
        ),
        "false_matches": lambda: agreement.false_matches(pairs),
        "prune_sparse_fields": lambda: field_density(
            normalize_film_records(records)
        ).where("NOT kept"),
        "constant_columns": lambda: agreement.find_constant_pair_columns(pairs).where(
            "is_constant"
        ),
        "validate_ratings": lambda: with_validation_status(ratings).where(
            "verdict != 'ok'"
        ),
    }
    profiles = {
        "value_counts": lambda: rank_value_counts(metadata),
        "rating_statistics": lambda: describe_ratings(ratings),
        "rating_histogram": lambda: rating_histogram(ratings),
        "key_counts": lambda: profile_keys(records, counted_from=pages),
        "null_counts": lambda: table_profiles(
            {"film_metadata": metadata, "ratings": ratings}
        ),
    }
    sections = {**profiles, **checks}
    tables = {name: StoredTable(spark, f"{output_dir}/{name}") for name in sections}

    def stage_section(name: str) -> StagedWrite:
        return tables[name].stage(sections[name]())

    staged = dict(
        zip(
            sections,
            run_concurrently(
                spark, *(partial(stage_section, name) for name in sections)
            ),
        )
    )
    run_concurrently(
        spark, *(partial(tables[name].commit, staged[name]) for name in sections)
    )

    n_findings = typed_lit(
        {name: staged[name].rows for name in checks}, "map<string,bigint>"
    )
    summary = StoredTable(spark, f"{output_dir}/summary")
    summary.replace(spark.tvf.explode(n_findings).toDF("check_name", "n_findings"))
    return summary.read()
