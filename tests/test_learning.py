"""Tests for the ML models, using holdout data and small synthetic inputs."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, upper, when

from filmloom.learning import aliases, catalogue, queries
from filmloom.learning.clustering import cluster_rating_shapes
from filmloom.learning.ratings import recommend_films
from filmloom.operators.records import parse_records
from filmloom.plain_sql import load_sql
from filmloom.plans.inputs import read_deduplicated_metadata, read_page_records
from filmloom.plans.metadata import clean_metadata
from tests.rows import make_df, page, make_rating, make_raw_df, records
from tests.support import assert_same_rows, data_dir, run_sql


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_recommends_remaining_films_to_user_who_rated_almost_all(spark):
    rows = [(1, film) for film in range(600)] + [(2, film) for film in range(5)]
    rows += [(3, 600), (3, 601), (4, 601)]
    recommendations = recommend_films(
        make_df(spark, "user_id bigint, movie_id bigint", rows)
    ).collect()
    assert [row[1:3] for row in sorted(recommendations) if row.user_id == 1] == [
        (1, 601),
        (2, 600),
    ]
    assert Counter(row.user_id for row in recommendations) == {1: 2, 2: 10}


def test_recommends_niche_film_rated_by_similar_users(spark):
    # Each of the 5,000 mainstream films has 30 raters, making it more popular than films 0-9 with 25.
    mainstream_df = spark.range(30 * 5_000).selectExpr(
        "100 + id % 300", "100 + id DIV 30"
    )
    niche_df = spark.range(250).selectExpr(
        "id % 25 AS user_id", "id DIV 25 AS movie_id"
    )
    result_df = recommend_films(
        niche_df.where("user_id > 0 OR movie_id > 0").union(mainstream_df), n=1
    )
    assert [row.movie_id for row in result_df.where("user_id = 0").collect()] == [0]


def test_rating_distributions_have_low_within_cluster_variance(spark, folder):
    counts = {
        row[0]: np.array(row[1:])
        for row in run_sql(load_sql("half_star_counts"), folder)[1]
    }
    assignments = queries.cluster_rating_shapes(spark, folder).collect()
    expected_totals = [
        (film, int(row.sum())) for film, row in counts.items() if row.sum() >= 20
    ]
    assert_same_rows([row[:2] for row in assignments], expected_totals)
    distributions = np.array(
        [counts[row.movie_id] / row.n_ratings for row in assignments]
    )
    labels = np.array([row.cluster_no for row in assignments])
    assert set(labels) == set(range(5))
    within_variance = sum(
        distributions[labels == n].var(axis=0).sum() * (labels == n).mean()
        for n in range(5)
    )
    assert within_variance <= 0.5 * distributions.var(axis=0).sum()


def test_identical_distributions_share_cluster_when_few_are_distinct(spark):
    rows = [
        make_rating(user, film, 1.0 + film % 2)
        for film in range(7)
        for user in range(20 + film)
    ]
    assignments = cluster_rating_shapes(make_raw_df(spark, "ratings", rows)).collect()
    assert len({(row.movie_id % 2, row.cluster_no) for row in assignments}) == 2
    assert len({row.cluster_no for row in assignments}) == 2


def replace_held_out_values(films_df, column, value, has_label_expr):
    is_held_out = expr(has_label_expr) & (
        col("release_date") >= catalogue.HOLDOUT_START_DATE
    )
    return films_df.withColumn(column, when(is_held_out, value).otherwise(col(column)))


def test_revenue_imputation_beats_mean_baseline_without_label_leakage(spark, folder):
    films_df = read_deduplicated_metadata(spark, folder)
    predictions_df = catalogue.impute_revenue(films_df)
    holdout_rows = predictions_df.where("row_set = 'test'").collect()
    log_rmse = root_mean_square(
        math.log(row.predicted / row.revenue) for row in holdout_rows
    )
    assert log_rmse <= 0.7 * np.std([math.log(row.revenue) for row in holdout_rows])
    masked_predictions_df = catalogue.impute_revenue(
        replace_held_out_values(films_df, "revenue", 1.0, "revenue > 0")
    )
    assert_same_rows(
        masked_predictions_df.drop("revenue"), predictions_df.drop("revenue").collect()
    )


def test_genre_prediction_is_case_insensitive_without_label_leakage(spark, folder):
    films_df = read_deduplicated_metadata(spark, folder)
    predictions_df = catalogue.predict_missing_genres(films_df)
    holdout_rows = predictions_df.where("row_set = 'test'").collect()
    assert np.mean([row.genre == row.predicted for row in holdout_rows]) >= 0.75
    masked_df = replace_held_out_values(
        films_df, "genres", "[{'name': 'X'}]", "genres LIKE '%name%'"
    )
    masked_predictions_df = catalogue.predict_missing_genres(
        masked_df.withColumn("overview", upper("overview"))
    )
    assert_same_rows(
        masked_predictions_df.drop("genre"), predictions_df.drop("genre").collect()
    )


def test_suggests_new_key_aliases(spark, folder):
    recommended_rows = (
        queries.suggest_key_aliases(spark, folder).where("recommended").collect()
    )
    suggestions = {row.page_key: row.suggested_field for row in recommended_rows}
    assert (
        suggestions.items()
        >= {"Countries": "Country", "Box Office": "Box office"}.items()
    )
    assert len(suggestions) <= 5


def test_recovers_held_out_key_aliases(spark):
    held_out_keys = [
        "Hangul",
        "French",
        "Edited by",
        "Length",
        "Country of origin",
        "Story by",
    ]
    known_aliases = {
        key: field
        for key, field in aliases.FIELD_BY_KNOWN_KEY.items()
        if key not in held_out_keys
    }
    result_df = aliases.suggest_key_aliases(
        read_page_records(spark, data_dir("sf0.1")), known_aliases
    )
    assert_same_rows(
        result_df.where(col("page_key").isin(held_out_keys)).select(
            "page_key", "suggested_field"
        ),
        [(key, aliases.FIELD_BY_KNOWN_KEY[key]) for key in held_out_keys],
    )


def test_large_disjoint_value_sets_have_zero_value_similarity(spark):
    def build_names_expr(prefix):
        return f"transform(sequence(1, 200), n -> '{prefix}' || (200 * id + n))"

    record_expr = f"struct('tt0000001' AS imdb_link, {build_names_expr('a')} AS Starring, {build_names_expr('b')} AS Crew)"
    pages_df = parse_records(
        spark.range(1_000).selectExpr(f"to_json({record_expr}) AS text"), "text"
    )
    result_df = aliases.suggest_key_aliases(pages_df, {"Starring": "Starring"}).where(
        "page_key = 'Crew'"
    )
    assert_same_rows(
        result_df.select("value_similarity", "shape_similarity"), [(0.0, 1.0)]
    )


def test_rare_keys_are_compared_with_each_other(spark):
    rare_fields = {
        0: {"Narrated by": "Ann Lee"},
        1: {"Narrated by": "Bo Li"},
        2: {"Narrator": "Ann Lee"},
    }
    pages_df = records(
        spark, *(page(number, rare_fields.get(number)) for number in range(2_000))
    )
    result_df = aliases.suggest_key_aliases(pages_df).where("page_key = 'Narrator'")
    assert result_df.first().closest_key == "Narrated by"
