"""Builders for small test inputs. Every film, person and URL in the tests is fictional."""

import csv
import datetime
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.operators.records import parse_records
from filmloom.plans.pages import LIST_FIELDS
from filmloom.sources.raw import SCHEMAS

ABSENT = object()
EPOCH_SECONDS_2020 = 1_577_836_800
SECONDS_PER_DAY = 86_400


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def make_raw_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return make_df(spark, SCHEMAS[table], rows)


def records(spark: SparkSession, *pages: Mapping | str) -> DataFrame:
    """Return a DataFrame of parsed pages, numbered from 0."""
    json_strings = [
        page if isinstance(page, str) else json.dumps(page) for page in pages
    ]
    return parse_records(
        make_raw_df(spark, "wiki_pages", enumerate(json_strings)), "page_json"
    )


def page(number: int, changes: Mapping | None = None) -> str:
    """Return the JSON of a complete film page, omitting keys set to ``ABSENT`` in ``changes``."""
    fields = {
        "url": f"https://wiki.example/{number}",
        "title": f"Film {number}",
        "year": 2001,
        "imdb_link": f"https://titles.example/tt{number:07d}/",
        "Box office": f"${number + 2} million",
        "Budget": f"${number + 1},500,000",
        "Release date": "March 15, 2001",
        "Running time": f"{90 + number} minutes",
        **{field: f"{field} {number % 3}" for field in LIST_FIELDS.values()},
        **(changes or {}),
    }
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def catalogue_row(number: int, **changes: object) -> dict:
    """Return a valid raw catalogue row for the same film as :func:`page`."""
    return {
        "row_pos": number,
        "id": number,
        "imdb_id": f"tt{number:07d}",
        "adult": "False",
        "video": "False",
        "title": f"Film {number}",
        "overview": "A plot.",
        "original_language": "en",
        "genres": "[{'id': 1, 'name': 'Drama'}]",
        "budget": str(1_000_000 * (number + 1)),
        "revenue": str(3_000_000 + number**2),
        "runtime": f"{88 + 2 * number}.0",
        "popularity": "1.5",
        "vote_average": "6.5",
        "vote_count": "10",
        "release_date": "2001-03-15",
        **changes,
    }


def make_rating(
    user_id: int | None,
    movie_id: int | None,
    rating: float | None,
    second: int = 0,
    delay: int = 1,
) -> tuple:
    """Return a raw rating timestamped ``second`` seconds into 2020, received ``delay`` days later."""
    received_on = datetime.date(2020, 1, 1) + datetime.timedelta(
        days=second // SECONDS_PER_DAY + delay
    )
    return user_id, movie_id, rating, EPOCH_SECONDS_2020 + second, received_on


def make_fetch_timestamp(day: int) -> datetime.datetime:
    return datetime.datetime(2020, 1, day)


def to_csv_text(
    columns: Sequence[str], rows: Iterable[Mapping], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_files(output_dir: Path, contents_by_name: Mapping[str, str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)
