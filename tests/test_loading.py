"""Tests for the full load, the ratings loads and the CLI, using synthetic source files."""

import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from filmloom import cli
from filmloom.operators.columns import MissingColumnError
from filmloom.plain_sql import load_sql
from filmloom.plans.loading import (
    LoadMismatchError,
    read_delivery_log,
    load_deliveries,
    load_ratings,
)
from filmloom.plans.metadata import (
    InvalidMetadataError,
    clean_metadata,
    store_clean_metadata,
)
from filmloom.sources.raw import METADATA_FIELDS, read_raw
from filmloom.sources.stored import create_scratch_table
from filmloom.streaming.jobs import STREAMING_JOBS
from tests.rows import (
    SECONDS_PER_DAY,
    catalogue_row,
    to_csv_text,
    page,
    make_rating,
    make_raw_df,
    write_files,
)
from tests.support import assert_same_rows, run_sql

OVERVIEW_TEXT = ' A "plot", with\na line feed and a backslash\\ '
PAGES = [
    page(1, {"Starring": ["Ann", "Bo"], "Box office": ["$7 million", "(US)"]}),
    page(2, {"Running time": "1 hour 30 minutes"}),
    page(3, {"Release date": "2006"}),
    page(1, {"url": "https://wiki.example/copy"}),
]
METADATA_ROWS = [
    catalogue_row(1, overview=OVERVIEW_TEXT, revenue="0"),
    catalogue_row(2, runtime="0"),
    catalogue_row(3, release_date="1960-01-01"),
    catalogue_row(4, budget="unknown"),
]
RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp\n"
RATINGS = [
    (1, 1, 4.0, 10),
    (2, 1, 4.0, 11),
    (None, 1, 0.5, None),
    (3, 1, 3.7, 2**63 - 1),
]


@pytest.fixture
def downloads(tmp_path):
    files = {
        "pages.json": f"[{', '.join(PAGES)}]",
        "metadata.csv": to_csv_text(METADATA_FIELDS, METADATA_ROWS),
        "ratings.csv": f"{RATINGS_CSV_HEADER}1,1,4.0,10\n2,1,4.0,11\n,1,0.5,\n3,1,3.7,{2**63 - 1}\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    return [f"{input_dir}/{name}" for name in files]


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_invalid_metadata_is_quarantined_or_raises_in_strict_mode(spark):
    raw_df = make_raw_df(
        spark,
        "film_metadata",
        [*METADATA_ROWS, catalogue_row(5, adult="plot", budget="?")],
    )
    table = create_scratch_table(spark, "clean")
    quarantine = create_scratch_table(spark, "bad")
    with pytest.raises(InvalidMetadataError):
        store_clean_metadata(raw_df, table, quarantine, strict=True)
    assert not table.exists() and not quarantine.exists()
    with pytest.raises(SparkRuntimeException, match="Cannot read 'unknown' as bigint"):
        clean_metadata(raw_df, strict=True).collect()
    store_clean_metadata(raw_df.where("id != 4"), table, quarantine, strict=True)
    assert_same_rows(table.read(), clean_metadata(raw_df).collect())
    store_clean_metadata(raw_df, table, quarantine)
    rejected_df = quarantine.read().select("budget", "failing_columns")
    assert_same_rows(rejected_df, [("unknown", ["budget"])])


def test_bulk_load_is_atomic(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "a": f"{RATINGS_CSV_HEADER}1,2,5.5,-1\n,,,\n",
            "b": f"{RATINGS_CSV_HEADER}1,2,5.5,-1",
        },
    )
    rows = [(1, 2, 5.5, -1), (1, 2, 5.5, -1), (None, None, None, None)]
    table = create_scratch_table(spark, "ratings")
    for append in (False, False, True):
        assert load_ratings(spark, input_dir, table, append).rows_loaded == 3
    write_files(tmp_path, {"c": f"{RATINGS_CSV_HEADER}1,2,good,3"})
    with pytest.raises((Py4JJavaError, SparkRuntimeException)):
        load_ratings(spark, input_dir, table)
    assert_same_rows(table.read(), rows * 2)


def test_cli_passes_arguments_to_query(spark, command_line, tmp_path, capsys):
    pages = [page(1, {"Narrator": "Ann"}), page(2, {"Budget": "$12M"})]
    make_raw_df(spark, "wiki_pages", enumerate(pages)).write.parquet(
        f"{tmp_path}/wiki_pages.parquet"
    )
    command_line("run", "film_pages_with_key", tmp_path, "--set", "keys=Narrator")
    assert '"Ann"' in capsys.readouterr().out
    trial_args = ["--set", 'trial={"budget": {"short": "[0-9]M"}}']
    for extra_args, is_unmatched in (([], True), (trial_args, False)):
        command_line("run", "unmatched_text_values", tmp_path, *extra_args)
        assert ("$12M" in capsys.readouterr().out) == is_unmatched
    with pytest.raises(SystemExit, match="no argument colour"):
        command_line("run", "sample_ratings", tmp_path, "--set", "colour=red")


@pytest.mark.parametrize("stop_at", ["2020-01-01", "2020-04-01"])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(spark, stop_at):
    rows = [
        make_rating(None, 1, 4.0, day * SECONDS_PER_DAY) for day in (0, 0, 29, 30, 100)
    ]
    table = create_scratch_table(spark, "ratings")
    written_months = []

    def interrupt_once(months):
        written_months.extend(months)
        if written_months[-1] == stop_at and written_months.count(stop_at) == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_deliveries(make_raw_df(spark, "ratings", rows), table, 1, interrupt_once)
    load_deliveries(make_raw_df(spark, "ratings", rows), table, 1, interrupt_once)
    assert sorted(written_months) == sorted(
        ["2020-01-01", "2020-02-01", "2020-04-01", stop_at]
    )
    assert_same_rows(table.read(), rows)
    log_df = read_delivery_log(table).selectExpr(
        "month(delivery_month)", "rows_loaded", "total_rows"
    )
    assert_same_rows(log_df, [(1, 3, 3), (2, 1, 4), (4, 1, 5)])
    with pytest.raises(LoadMismatchError, match="2020-01-01"):
        load_deliveries(make_raw_df(spark, "ratings", rows + rows[:1]), table)


def test_landed_downloads_can_be_queried(spark, command_line, downloads, tmp_path):
    assert (
        command_line(
            "land", *downloads, tmp_path / "raw", "--received-on", "2020-05-01"
        )
        == 0
    )
    command_line(
        "run", "select_film_pages", tmp_path / "raw", "--output", tmp_path / "result"
    )
    result_rows = spark.read.parquet(f"{tmp_path}/result").orderBy("page_pos").collect()
    assert [row.verdict for row in result_rows] == ["kept", "kept", "kept", "duplicate"]
    expected_ratings = [(*row, datetime.date(2020, 5, 1)) for row in RATINGS]
    assert_same_rows(read_raw(spark, f"{tmp_path}/raw", "ratings"), expected_ratings)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_cli_starts_every_streaming_job(command_line, odd_dir, tmp_path, job):
    landing_dir = f"{odd_dir}/{'wiki_updates' if job == 'pages' else 'ratings'}.parquet"
    assert (
        command_line("stream", job, landing_dir, tmp_path, "--data-dir", odd_dir) == 0
    )
    assert any((tmp_path / "table").rglob("*.parquet"))


def test_ingest_and_refresh_print_row_counts(
    command_line, downloads, odd_dir, tmp_path, capsys
):
    command_line("ingest", "ratings", downloads[2], tmp_path / "ingested")
    assert "records: 3 rows" in capsys.readouterr().out

    refresh_sql = load_sql("refresh_films_table")
    baseline_sql = f"""
        WITH wiki_updates AS (FROM main.wiki_updates LIMIT 0),
             metadata_updates AS (FROM main.metadata_updates LIMIT 0)
        FROM ({refresh_sql})
    """
    before, after = (
        {row[1]: row for row in run_sql(statement, odd_dir)[1]}
        for statement in (baseline_sql, refresh_sql)
    )
    inserted = len(after.keys() - before.keys())
    deleted = len(before.keys() - after.keys())
    updated = sum(before[film] != after[film] for film in before.keys() & after.keys())
    command_line("refresh", odd_dir, tmp_path / "films")
    assert (
        capsys.readouterr().out
        == f"{inserted} inserted, {updated} updated, {deleted} deleted\n"
    )


def test_check_headers_sets_exit_code(command_line, tmp_path, capsys):
    assert (
        command_line(
            "check-headers",
            "ratings",
            write_files(tmp_path, {"a.csv": RATINGS_CSV_HEADER}),
        )
        == 0
    )
    assert (
        command_line(
            "check-headers", "ratings", write_files(tmp_path, {"empty.csv": ""})
        )
        == 1
    )
    assert "empty.csv" in capsys.readouterr().out
