"""Helpers shared by the tests."""

import json
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from filmloom.sources.raw import SCHEMAS

# Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def list_scratch_paths(spark: SparkSession) -> set[Path]:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    return set(Path(checkpoint_dir).glob("filmloom/*"))


def run_sql(query: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in ``input_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row: tuple) -> str:
    exact = [value for value in row if not isinstance(value, float)]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return json.dumps([exact, [value is None for value in row], rounded], default=str)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-14)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> None:
    columns, rows = run_sql(query, input_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict:
    """Run ``check`` concurrently for each selected ``name`` parameter of a test class.

    Return the completed futures, keyed by name. On tables this small, single-threaded query
    planning dominates Spark's runtime, so this is much faster than running sequentially.
    """
    selected_items = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in dict.fromkeys(names)}
