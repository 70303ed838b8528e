"""Test sketches and samples against exact counts, and quality checks with no reference SQL."""

from collections import Counter

import numpy as np
import pytest

from filmloom.operators.sampling import sample_rows
from filmloom.plain_sql import load_sql
from filmloom.quality import agreement, pages, queries, ratings
from filmloom.quality.report import write_quality_report
from filmloom.sources.raw import read_raw, read_raw_tables
from filmloom.sources.stored import StoredTable
from tests.rows import make_df, records
from tests.support import assert_same_rows, data_dir, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def assert_estimates(result_df, query, input_dir):
    exact_counts = {
        key: (n, distinct) for key, n, distinct in run_sql(query, input_dir)[1]
    }
    expected = {
        key: (n, pytest.approx(d, rel=0.03, abs=1))
        for key, (n, d) in exact_counts.items()
    }
    assert {key: (n, estimate) for key, n, estimate in result_df.collect()} == expected


def test_approx_distinct_raters(spark, folder):
    query = """
        SELECT movie_id, count(*), count(DISTINCT user_id) FROM ratings
        WHERE movie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
    """
    assert_estimates(queries.approx_distinct_raters(spark, folder), query, folder)


def test_merged_summaries_count_returning_users_once(spark, odd_dir, tmp_path):
    summaries_df = ratings.build_rater_summaries(read_raw(spark, odd_dir, "ratings"))
    table = ratings.get_rater_summary_table(spark, str(tmp_path))
    table.merge(summaries_df)
    table.merge(summaries_df)
    single_batch_rows = ratings.estimate_distinct_raters(summaries_df).collect()
    expected = [
        (movie_id, 2 * n_ratings, n_users)
        for movie_id, n_ratings, n_users in single_batch_rows
    ]
    assert_same_rows(ratings.estimate_distinct_raters(table.read()), expected)


def test_approx_key_cardinality(spark, folder):
    query = f"""
        SELECT page_key, count(*), count(DISTINCT spaced) FROM ({load_sql("page_cells")})
        WHERE spaced IS NOT NULL GROUP BY 1
    """
    assert_estimates(queries.approx_key_cardinality(spark, folder), query, folder)


def test_sample_depends_only_on_seed(spark, odd_dir):
    ratings_df = read_raw(spark, odd_dir, "ratings")
    sampled_rows = queries.sample_ratings(spark, odd_dir).collect()
    assert len(sampled_rows) == 5 and Counter(sampled_rows) <= Counter(
        ratings_df.collect()
    )
    assert_same_rows(
        sample_rows(ratings_df.repartition(7).sortWithinPartitions("rating"), 5),
        sampled_rows,
    )
    assert set(sample_rows(ratings_df, 5, seed=1).collect()) != set(sampled_rows)


def test_sample_larger_than_table_returns_all_rows(spark, odd_dir):
    all_rows = read_raw(spark, odd_dir, "film_metadata").collect()
    assert_same_rows(queries.sample_metadata(spark, odd_dir, n=500), all_rows)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sampled_values = [row.value for row in sample_rows(df, 900).collect()]
    assert len(sampled_values) == 900
    assert 250 < sampled_values.count(None) < 350
    assert len(set(sampled_values)) == 900 - sampled_values.count(None) + 1


def test_flags_suspect_money_values(spark):
    suspect_texts = [
        "$1.234",
        "$1.234.567",
        "$5 million (1999–2000)",
        "$6 [2] million",
        "£3 million",
    ]
    benign_texts = [
        "$1.234 million",
        "¥2 billion ($20 million)",
        "$10–12 million",
        "unknown",
        None,
    ]
    pages_df = records(
        spark, *({"Box office": text} for text in suspect_texts + benign_texts)
    )
    expected = [(0, 1.234, "dotted_thousands"), (1, None, "dotted_thousands")]
    expected += [(2, None, "erased_by_range"), (3, None, "split_by_citation")]
    result_df = pages.find_suspect_money_values(pages_df).select(
        "page_pos", "dollars", "doubt"
    )
    assert_same_rows(result_df, [*expected, (4, None, "other_currency")])


def test_extended_date_formats_match_more_exact_dates(spark):
    texts = ["July 4, 1996", "4 July 1996", "July 14, 1996", "1995", "TBA"]
    pairs_df = make_df(spark, "text string", [(text,) for text in texts]).selectExpr(
        "text", "DATE '1996-07-04' AS release_date_kaggle"
    )
    expected = [("in_use", 4, 3, 2, 0), ("every_day", 4, 3, 3, 2)]
    assert_same_rows(
        agreement.compare_date_format_precision(pairs_df, "text"), expected
    )


def test_report_overwrites_previous_run_and_summary_matches_row_counts(
    spark, odd_dir, tmp_path
):
    def get_section_table(name):
        return StoredTable(spark, f"{tmp_path}/{name}")

    get_section_table("false_matches").create(spark.range(99))
    source_dfs = read_raw_tables(
        spark, odd_dir, "wiki_pages", "film_metadata", "ratings"
    )
    summary = dict(write_quality_report(*source_dfs, str(tmp_path)).collect())
    assert summary == {name: get_section_table(name).read().count() for name in summary}
    assert summary["false_matches"] < 99
    for profile in ("key_counts", "null_counts", "value_counts", "rating_statistics"):
        assert get_section_table(profile).latest().rows_loaded > 0
