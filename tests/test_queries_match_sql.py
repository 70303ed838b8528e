"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from filmloom.cli import available_queries
from filmloom.plain_sql import load_sql, statement_paths
from filmloom.session import temporary_settings
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    data_dir,
    run_checks_concurrently,
)

QUERIES = available_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & statement_paths().keys())
# Queries that guarantee a fixed set of output rows, or whose plan depends on the input data.
EMPTY_INPUT_QUERIES = [
    "clean_wiki_films",
    "constant_columns",
    "describe_ratings",
    "films_with_rating_counts",
    "gap_fill_report",
    "pattern_coverage",
    "rating_histogram",
    "resume_ratings_load",
    "stage_row_counts",
    "wiki_records_to_table",
]


def check_query(spark, name, input_dir):
    result_df = QUERIES[name](spark, input_dir)
    assert_matches_sql(result_df, load_sql(name), input_dir)
    return result_df._jdf.queryExecution().executedPlan().toString()


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark):
        return run_checks_concurrently(
            request, lambda name: check_query(spark, name, data_dir("sf0.001"))
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql_without_cross_join_or_row_wise_udf(self, outcomes, name):
        plan = outcomes[name].result()
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert slow_operator not in plan


class TestOnOddRowsTreatedAsLarge:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, odd_dir):
        with temporary_settings(spark, LARGE_INPUT_SETTINGS):
            return run_checks_concurrently(
                request, lambda name: check_query(spark, name, odd_dir)
            )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql_without_broadcast(self, outcomes, name):
        assert "BroadcastExchange" not in outcomes[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, empty_dir):
        return run_checks_concurrently(
            request, lambda name: check_query(spark, name, empty_dir)
        )

    @pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()
