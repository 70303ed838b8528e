import uuid

import pytest

from filmloom.session import build_session, temporary_settings
from tests.odd_tables import make_edge_case_tables
from tests.rows import make_raw_df
from tests.support import LARGE_INPUT_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone, since results must not depend on the time zone."""
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_inputs(spark):
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        yield


def _write_tables(spark, output_dir, tables):
    for name, rows in tables.items():
        make_raw_df(spark, name, rows).repartition(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return _write_tables(spark, tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return _write_tables(
        spark,
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(make_edge_case_tables(), []),
    )
