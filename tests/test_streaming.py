"""Tests that feed each stream synthetic batches, restarting from the checkpoint after each one."""

import datetime
import json

import pytest
from pyspark.errors import StreamingQueryException
from filmloom.sources.stored import create_scratch_table
from filmloom.streaming import pages, ratings
from filmloom.streaming.jobs import start_job
from filmloom.streaming.runner import StreamRun, read_raw_stream
from tests.rows import (
    SECONDS_PER_DAY,
    make_fetch_timestamp,
    make_df,
    page,
    make_rating,
    make_raw_df,
    write_files,
)
from tests.support import assert_same_rows

RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp\n"


@pytest.fixture
def feed(spark, tmp_path):
    def run_batches(start_stream, *batches, table="ratings"):
        run = StreamRun(f"{tmp_path}/checkpoint")
        for rows in batches:
            make_raw_df(spark, table, rows).coalesce(2).write.parquet(
                f"{tmp_path}/landing", mode="append"
            )
            queries = start_stream(
                read_raw_stream(spark, f"{tmp_path}/landing", table), run
            )
            for query in queries if isinstance(queries, list) else [queries]:
                assert query.awaitTermination(120)
        return run

    return run_batches


def test_load_stream_stores_or_quarantines_each_row_exactly_once(spark, feed, tmp_path):
    valid_row = make_rating(1, 2, 4.0)
    late_row = make_rating(1, 3, 4.0, -1, delay=900)
    invalid_row = make_rating(1, 2, 4.2)
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"
    feed(
        lambda stream_df, run: ratings.start_load_stream(
            stream_df, table_path, quarantine_path, run
        ),
        [valid_row, invalid_row],
        [valid_row, late_row],
    )
    stored_df = spark.read.parquet(table_path).selectExpr(
        "movie_id", "string(rated_at)", "rated_year"
    )
    expected = [(2, "2020-01-01 00:00:00", 2020)] * 2 + [
        (3, "2019-12-31 23:59:59", 2019)
    ]
    assert_same_rows(stored_df, expected)
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("verdict"), [("bad_rating",)]
    )


def test_batch_replayed_after_crash_is_counted_once(spark, feed, tmp_path, monkeypatch):
    table = ratings.get_rating_counts_table(spark, f"{tmp_path}/counts")
    original_merge = table.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise InterruptedError("crash")

    def start_stream(stream_df, run):
        return ratings.start_rating_counts_stream(stream_df, table, run)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(table, "merge", merge_and_crash)
        feed(
            start_stream,
            [make_rating(1, 7, 0.5), make_rating(None, 7, 0.5), make_rating(1, 8, 3.7)],
        )
    feed(start_stream, [make_rating(1, 7, 0.5), make_rating(2, 7, 5.0)])
    assert_same_rows(table.read(), [(7, 2, 0, 0, 0, 0, 0, 0, 0, 0, 1)])
    query_id = json.loads((tmp_path / "checkpoint" / "metadata").read_text())["id"]
    assert table.latest().batches == {query_id: 1}


def test_daily_totals_count_late_rows_separately(spark, feed, tmp_path):
    films_df = make_df(
        spark, "kaggle_id bigint, original_language string", [(1, "en"), (2, None)]
    )
    table = ratings.get_daily_totals_table(spark, f"{tmp_path}/daily")
    feed(
        lambda stream_df, run: ratings.start_daily_totals_stream(
            stream_df, films_df, table, run
        ),
        [make_rating(1, 1, 2.0), make_rating(1, 2, 1.0, delay=8)],
        [
            make_rating(2, 1, 5.0, SECONDS_PER_DAY - 1, delay=7),
            make_rating(1, 3, 1.0, delay=400),
        ],
    )
    day = datetime.date(2020, 1, 1)
    expected = [(day, "en", 2, 3.5, 0), (day, "unknown", 0, None, 2)]
    assert_same_rows(ratings.build_daily_report(table), expected)


def test_deduplicates_within_watermark_and_evicts_expired_state(spark, feed, tmp_path):
    event = make_rating(1, 1, 4.0)
    duplicate = make_rating(1, 1, 4.0, delay=30)
    latest_event = make_rating(2, 1, 4.0, 31 * SECONDS_PER_DAY - 1, delay=0)
    on_time_event = make_rating(3, 1, 4.0, delay=30)
    late_event = make_rating(4, 1, 4.0, delay=31)
    future_event = make_rating(5, 1, 4.0, 200 * SECONDS_PER_DAY)
    run = feed(
        lambda stream_df, run: ratings.start_deduplication_stream(
            stream_df, f"{tmp_path}/events", run
        ),
        [event, event, latest_event],
        [duplicate, on_time_event, late_event, future_event],
    )
    expected = [row[:4] for row in (event, latest_event, on_time_event, future_event)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/events"), expected)
    assert spark.read.format("statestore").load(run.checkpoint).count() == 1


def test_late_rating_merges_two_sessions(spark, feed, tmp_path):
    path = f"{tmp_path}/sittings"
    run = feed(
        lambda stream_df, run: ratings.start_sessionization_stream(
            stream_df, path, run
        ),
        [
            make_rating(1, 1, 1.0),
            make_rating(1, 2, 2.0, 3_600),
            make_rating(1, 3, 5.0, 5_401),
        ],
        [make_rating(2, 1, 4.0, 31 * SECONDS_PER_DAY - 1, delay=0)],
        [
            make_rating(1, 4, 4.5, 1_800, delay=30),
            make_rating(3, 1, 3.0, 40 * SECONDS_PER_DAY, delay=0),
        ],
    )

    def to_datetime(offset_seconds):
        return datetime.datetime(2020, 1, 1) + datetime.timedelta(
            seconds=offset_seconds
        )

    closed_sessions = [
        (1, to_datetime(0), to_datetime(3_600), 3, 2.5),
        (1, to_datetime(5_401), to_datetime(5_401), 1, 5.0),
    ]
    open_sessions = [
        (2, *[to_datetime(31 * SECONDS_PER_DAY - 1)] * 2, 1, 4.0),
        (3, *[to_datetime(40 * SECONDS_PER_DAY)] * 2, 1, 3.0),
    ]
    assert_same_rows(spark.read.parquet(path), closed_sessions)
    open_table = create_scratch_table(spark, "open")
    ratings.store_open_sessions(run, open_table)
    assert_same_rows(open_table.read(), open_sessions)
    assert_same_rows(
        ratings.read_all_sessions(path, open_table), closed_sessions + open_sessions
    )


def test_stale_update_does_not_restore_deleted_page(spark, feed, tmp_path):
    table = pages.get_page_table(spark, f"{tmp_path}/pages")
    quarantine = create_scratch_table(spark, "bad")
    feed(
        lambda stream_df, run: pages.start_page_cleaning_stream(
            stream_df, table, quarantine, run
        ),
        [
            (1, make_fetch_timestamp(5), page(1, {"No. of episodes": 3})),
            (2, None, page(2)),
            (3, None, "{"),
        ],
        [
            (4, make_fetch_timestamp(2), page(1)),
            (5, None, page(2, {"Budget": "$9 million"})),
        ],
        table="wiki_updates",
    )
    assert_same_rows(
        pages.read_current_film_pages(table).select("update_id", "budget"), [(5, 9e6)]
    )
    assert_same_rows(quarantine.read(), [(3, None, "{")])


def test_ratings_stream_accepts_raw_csv(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in",
        {"a.csv": f"{RATINGS_CSV_HEADER}1,7,0.5,9\n2,7,good,9\n3,7,5,9\n"},
    )
    (query,) = start_job(spark, "count", landing_dir, str(tmp_path), ratings_csv=True)
    assert query.awaitTermination(120)
    counts_df = ratings.get_rating_counts_table(spark, f"{tmp_path}/table").read()
    assert_same_rows(counts_df, [(7, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1)])
