"""Tests for report queries on small synthetic datasets with hand-calculated expected values."""

from datetime import date

import pytest

from filmloom.analytics import queries as analytics
from filmloom.plans import queries as plans
from filmloom.quality import queries as quality
from tests.rows import (
    SECONDS_PER_DAY,
    catalogue_row,
    make_fetch_timestamp,
    page,
    make_rating,
    make_raw_df,
)
from tests.support import assert_same_rows

TWO_GENRES = "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'War'}]"


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(**rows_by_table):
        for table_name, rows in rows_by_table.items():
            rows = enumerate(rows) if table_name == "wiki_pages" else rows
            make_raw_df(spark, table_name, rows).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        return spark, str(tmp_path)

    return write_tables


def test_split_record_is_rejoined_with_release_date(tables):
    head = {
        "row_pos": 1,
        "adult": "False",
        "id": 7,
        "budget": "5",
        "overview": "First half",
    }
    tail = {
        "row_pos": 4,
        "adult": "second half",
        "imdb_id": "900",
        "popularity": "The Title",
    }
    unmatched_tail = {**tail, "row_pos": 9}
    query_args = tables(
        film_metadata=[head, tail, catalogue_row(6), unmatched_tail],
        metadata_id_texts=[(1, "7"), (4, "1999-12-31")],
    )
    actual_df = plans.rejoin_split_records(*query_args).select(
        "row_pos", "tail_pos", "id", "overview", "release_date", "revenue", "title"
    )
    overview = "First half\nsecond half"
    assert_same_rows(actual_df, [(1, 4, 7, overview, "1999-12-31", "900", "The Title")])


def test_suspect_money_values_are_reported_with_reason(tables):
    reason_by_text = {
        "$108": "ungrouped_digits",
        "$1,100 million": "grouped_with_unit",
        "$12M": "unknown_form",
        "$1.234": "dotted_thousands",
        "$5 million (1990\N{EN DASH}91)": "erased_by_range",
        "$5[1] million": "split_by_citation",
        "\N{POUND SIGN}5 million": "other_currency",
    }
    raw_texts = [*reason_by_text, "$5 million", "unknown"]
    query_args = tables(
        wiki_pages=[page(1, {"Box office": text}) for text in raw_texts]
    )
    actual_df = quality.doubtful_money_values(*query_args).select("raw_text", "doubt")
    assert_same_rows(actual_df, reason_by_text.items())


def test_only_film_pages_with_non_null_value_for_key_are_listed(tables):
    series_page = page(3, {"Arabic": "x", "No. of episodes": 2})
    query_args = tables(
        wiki_pages=[
            page(1, {"Arabic": ["a", "b"]}),
            page(2, {"Arabic": None}),
            series_page,
        ]
    )
    expected = [(0, "Arabic", "https://wiki.example/1", '["a","b"]')]
    assert_same_rows(quality.film_pages_with_key(*query_args), expected)


def test_delivery_health_measures_delay_for_plausible_rows_only(tables):
    rows = [
        make_rating(1, 1, 4.0, delay=5),
        make_rating(1, 2, 4.0, 4 * SECONDS_PER_DAY),
        make_rating(None, 1, 4.0, delay=5),
    ]
    rows += [
        make_rating(1, 1, 4.2, -90 * SECONDS_PER_DAY, delay=95),
        make_rating(1, None, 4.0),
    ]
    expected = [(date(2020, 1, 6), 4, 2, 1, 0, 1, 0, 3.0, 5)]
    expected += [(date(2020, 1, 2), 1, 0, 0, 1, 0, 0, None, None)]
    assert_same_rows(quality.rating_delivery_health(*tables(ratings=rows)), expected)


def test_genre_year_finances_counts_each_film_once_per_genre(tables):
    rows = [
        catalogue_row(1, budget="10", revenue="30", genres=TWO_GENRES),
        catalogue_row(1, budget="99", row_pos=8),
        catalogue_row(2, budget="20", revenue="20"),
        catalogue_row(3, revenue=None),
    ]
    query_args = tables(
        wiki_pages=[page(film_id) for film_id in (1, 2, 3)], film_metadata=rows
    )
    expected = [("Drama", 2001, 2, 30.0, 50.0, 2.0), ("War", 2001, 1, 10.0, 30.0, 3.0)]
    assert_same_rows(analytics.genre_year_finances(*query_args), expected)


def test_top_films_require_twenty_ratings_and_break_ties_by_rating_count(tables):
    ratings_by_film = {
        1: [4.0] * 20,
        2: [3.0, 5.0] * 11,
        3: [5.0] * 19 + [5.5],
        4: [4.0] * 20,
    }
    query_args = tables(
        wiki_pages=map(page, ratings_by_film),
        film_metadata=map(catalogue_row, ratings_by_film),
        ratings=[
            make_rating(1, film_id, rating)
            for film_id, ratings in ratings_by_film.items()
            for rating in ratings
        ],
    )
    actual_df = analytics.top_films_per_genre(*query_args).drop("genre", "title")
    assert_same_rows(actual_df, [(1, 2, 22, 4.0), (2, 1, 20, 4.0), (3, 4, 20, 4.0)])


def test_director_mean_rating_is_weighted_by_rating_count(tables):
    query_args = tables(
        wiki_pages=[
            page(1, {"Director": ["Ann", "Bo"]}),
            page(2, {"Director": "Ann"}),
            page(3, {"Director": "Cy"}),
        ],
        film_metadata=[
            catalogue_row(1, revenue="10"),
            catalogue_row(2, revenue="5", release_date="2005-01-01"),
            catalogue_row(3, revenue=None, release_date=None),
        ],
        ratings=[make_rating(1, 1, 1.0), *[make_rating(2, 2, 5.0)] * 3],
    )
    first_release = date(2001, 3, 15)
    last_release = date(2005, 1, 1)
    expected = [
        ("Ann", 2, first_release, last_release, 15.0, 4, 4.0),
        ("Bo", 1, first_release, first_release, 10.0, 1, 1.0),
    ]
    expected.append(("Cy", 1, None, None, None, 0, None))
    assert_same_rows(analytics.director_track_record(*query_args), expected)


def test_gap_fill_report_distinguishes_filled_and_unfilled_zeros(tables):
    runtime_pairs = [
        ("100", "100 min"),
        ("50", "150 min"),
        (None, "9 min"),
        ("0", "9 min"),
        ("0", "?"),
    ]
    query_args = tables(
        wiki_pages=[
            page(film_id, {"Running time": text})
            for film_id, (_, text) in enumerate(runtime_pairs)
        ],
        film_metadata=[
            catalogue_row(film_id, runtime=text)
            for film_id, (text, _) in enumerate(runtime_pairs)
        ],
    )
    actual_df = quality.gap_fill_report(*query_args).where("measure = 'runtime'")
    assert_same_rows(actual_df, [("runtime", 2, 1, 1, 1, 2, -1.0, 2.0)])


def test_orphan_rating_is_attributed_to_first_stage_that_drops_its_film(tables):
    rows = [catalogue_row(1), catalogue_row(2, adult="True"), catalogue_row(3)]
    rows += [catalogue_row(3, row_pos=9), catalogue_row(4, release_date="1950-01-01")]
    query_args = tables(
        wiki_pages=map(page, (1, 2, 4)),
        film_metadata=rows,
        ratings=[
            make_rating(None, film_id, None) for film_id in (1, 2, 3, 3, 4, 5, None)
        ],
    )
    expected = [
        (2, "rejected", 1),
        (3, "no_page", 2),
        (4, "false_match", 1),
        (5, "unknown_id", 1),
    ]
    assert_same_rows(quality.orphan_ratings(*query_args), expected)


def test_change_log_orders_late_arriving_update_by_fetch_time(tables):
    latest_update = catalogue_row(
        1, update_id=1, fetched_at=make_fetch_timestamp(9), title="C"
    )
    late_arriving_update = catalogue_row(
        1, update_id=2, fetched_at=make_fetch_timestamp(3), title="B", tagline=""
    )
    query_args = tables(
        film_metadata=[
            catalogue_row(1, title="A"),
            catalogue_row(1, title="Copy", row_pos=5),
        ],
        metadata_updates=[
            latest_update,
            latest_update,
            late_arriving_update,
            catalogue_row(2, update_id=3),
        ],
    )
    actual_df = quality.metadata_change_log(*query_args).drop("id", "fetched_at")
    expected = [(2, "title", "A", "B"), (2, "tagline", None, "")]
    assert_same_rows(
        actual_df, [*expected, (1, "title", "B", "C"), (1, "tagline", "", None)]
    )
