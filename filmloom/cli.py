"""Load, check and analyse film data with Spark."""

import argparse
import datetime
import inspect
import json
import os
from collections.abc import Callable, Sequence
from functools import partial
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from filmloom.analytics import queries as analytics_queries
from filmloom.learning import queries as learning_queries
from filmloom.plans import ingest
from filmloom.plans import queries as plan_queries
from filmloom.plans.downloads import land_downloads
from filmloom.plans.etl import run_etl
from filmloom.plans.inputs import read_deduplicated_metadata
from filmloom.plans.ratings import HALF_STAR_VALUES
from filmloom.plans.refresh import FilmStore
from filmloom.quality import queries as quality_queries
from filmloom.quality.report import write_quality_report
from filmloom.session import build_session
from filmloom.sources.csv_files import check_headers_in_folder
from filmloom.sources.database import Database
from filmloom.sources.raw import METADATA_FIELDS, RATINGS_FILE_SCHEMA, read_raw_tables
from filmloom.sources.stored import StoredTable
from filmloom.streaming.downloads import Warehouse
from filmloom.streaming.jobs import STREAMING_JOBS, finalize_job, start_job
from filmloom.streaming.runner import StreamRun
from filmloom.workspace import set_local_fallback_dir, scratch_scope

PASSWORD_ENV_VAR = "FILMLOOM_DB_PASSWORD"
SOURCE_TABLES = ("wiki_pages", "film_metadata", "ratings")
INGEST_JOBS = {
    "pages": ingest.ingest_pages,
    "metadata": ingest.ingest_metadata,
    "ratings": ingest.ingest_ratings,
}
EXPECTED_HEADERS = {"metadata": METADATA_FIELDS, "ratings": tuple(RATINGS_FILE_SCHEMA)}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that run on a directory of raw tables, keyed by name."""
    return {
        name: function
        for module in (
            plan_queries,
            quality_queries,
            analytics_queries,
            learning_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _etl(options: argparse.Namespace) -> None:
    """Load the three downloads into the movies and ratings tables."""
    database = None
    if options.jdbc_url:
        password = os.environ.get(PASSWORD_ENV_VAR)
        database = Database(
            options.jdbc_url, options.jdbc_user, password, options.jdbc_class
        )
    audits = run_etl(
        build_session(),
        options.pages,
        options.metadata,
        options.ratings,
        options.target,
        database=database,
        json_lines=options.json_lines,
        strict=options.strict,
        rating_values=None if options.every_rating_value else HALF_STAR_VALUES,
    )
    for audit in audits:
        print(f"{audit.table}: {audit.rows_loaded} rows in {audit.seconds:.1f} s")


def _land(options: argparse.Namespace) -> None:
    """Convert the three downloads into raw tables for quality checks and reports."""
    paths = (options.pages, options.metadata, options.ratings, options.data_dir)
    land_downloads(build_session(), *paths, options.received_on, options.json_lines)


def _ingest(options: argparse.Namespace) -> None:
    """Ingest one feed's files and quarantine malformed records."""
    spark = build_session()
    tables = [
        StoredTable(spark, f"{options.target}/{name}")
        for name in ("records", "quarantine")
    ]
    INGEST_JOBS[options.feed](spark, options.path, *tables)
    for table in tables:
        print(f"{table.path}: {table.latest().rows_loaded} rows")


def _check_headers(options: argparse.Namespace) -> int:
    """Show the CSV files that lack an expected column, and exit with 1 if there are any."""
    header_checks = check_headers_in_folder(
        build_session(), options.path, EXPECTED_HEADERS[options.feed]
    )
    invalid_files = header_checks.where("NOT usable").select(
        "file", "missing", "unexpected"
    )
    if invalid_files.isEmpty():
        return 0
    invalid_files.show(truncate=False)
    return 1


def _report(options: argparse.Namespace) -> None:
    """Run the standard data quality checks on the raw tables and write a report."""
    sources = read_raw_tables(build_session(), options.data_dir, *SOURCE_TABLES)
    write_quality_report(*sources, options.target).show(truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    """Apply the update feeds to a film store, initializing it first if it does not exist."""
    spark = build_session()
    read_tables = partial(read_raw_tables, spark, options.data_dir)
    store = FilmStore(spark, options.target)
    if not store.films.exists():
        store.initialize(*read_tables("wiki_pages", "film_metadata"))
    change_counts = store.refresh(*read_tables("wiki_updates", "metadata_updates"))
    print(
        ", ".join(
            f"{count} {change_type}" for change_type, count in change_counts.items()
        )
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from the files in a landing directory."""
    spark = build_session()
    films = (
        read_deduplicated_metadata(spark, options.data_dir)
        if options.data_dir
        else None
    )
    job, target = options.job, options.target
    for query in start_job(
        spark, job, options.path, target, options.interval, films, options.csv
    ):
        query.awaitTermination()
    finalize_job(spark, job, target)


def _follow(options: argparse.Namespace) -> None:
    """Stream new downloads from all three feeds into the movies and ratings tables."""
    spark = build_session()
    warehouse = Warehouse(spark, options.target)
    if not warehouse.exists():
        warehouse.initialize(*read_raw_tables(spark, options.data_dir, *SOURCE_TABLES))
    stream_run = StreamRun(f"{options.target}/checkpoint", options.interval)
    warehouse.start(options.path, stream_run).awaitTermination()


def _list(_: argparse.Namespace) -> None:
    """List the available queries and their arguments."""
    for name, function in available_queries().items():
        usage = "".join(f" [{param}]" for param in _get_query_params(function))
        print(f"{name}{usage}: {inspect.getdoc(function).splitlines()[0]}")


def _get_query_params(query: Callable) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _run(options: argparse.Namespace) -> None:
    """Run one query on the raw tables, and show its first rows or write the full result."""
    query = available_queries()[options.query]
    query_kwargs = dict(options.set)
    if unknown := query_kwargs.keys() - _get_query_params(query):
        raise SystemExit(
            f"{options.query} takes no argument {', '.join(sorted(unknown))}"
        )
    result = query(build_session(), options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **arguments: dict
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument, settings in arguments.items():
            subparser.add_argument(argument, **settings)
        return subparser

    files = {"help": "a file or a folder of files"}
    data_dir = {"help": "the folder of raw tables"}
    target = {"help": "the folder to write to"}
    downloads = {"pages": files, "metadata": files, "ratings": files}

    etl = add_command("etl", _etl, **downloads, target=target)
    etl.add_argument(
        "--strict", action="store_true", help="fail on an invalid catalogue row"
    )
    etl.add_argument(
        "--every-rating-value", action="store_true", help="count off-scale values too"
    )
    etl.add_argument("--jdbc-url", help="also load this SQL database")
    etl.add_argument(
        "--jdbc-user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    etl.add_argument(
        "--jdbc-class", help="the JDBC class, if the URL does not imply it"
    )
    land = add_command("land", _land, **downloads, data_dir=data_dir)
    land.add_argument(
        "--received-on", type=datetime.date.fromisoformat, default=datetime.date.today()
    )
    for batch_parser in (etl, land):
        batch_parser.add_argument(
            "--json-lines", action="store_true", help="a page per line in any file"
        )

    add_command(
        "ingest", _ingest, feed={"choices": INGEST_JOBS}, path=files, target=target
    )
    add_command(
        "check-headers", _check_headers, feed={"choices": EXPECTED_HEADERS}, path=files
    )
    add_command("report", _report, data_dir=data_dir, target=target)
    add_command("refresh", _refresh, data_dir=data_dir, target=target)
    landing = {"help": "the folder in which files land"}
    stream = add_command(
        "stream", _stream, job={"choices": STREAMING_JOBS}, path=landing, target=target
    )
    stream.add_argument(
        "--csv", action="store_true", help="ratings land as CSV, not as Parquet"
    )
    stream.add_argument(
        "--data-dir", help="the raw tables, whose catalogue the daily job needs"
    )
    follow = add_command(
        "follow", _follow, data_dir=data_dir, path=landing, target=target
    )
    for streaming_parser in (stream, follow):
        streaming_parser.add_argument(
            "--interval", help="keep running and look this often, e.g. '1 minute'"
        )
    add_command("list", _list)
    query = {"choices": available_queries(), "metavar": "query"}
    run = add_command("run", _run, query=query, data_dir=data_dir)
    run.add_argument("--output", help="a new Parquet folder for the result")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="an argument of the query, as JSON or as plain text",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.handler is _list:
        return _list(options) or 0
    set_local_fallback_dir(TemporaryDirectory(prefix="filmloom-"))
    with scratch_scope(build_session()):
        return options.handler(options) or 0
