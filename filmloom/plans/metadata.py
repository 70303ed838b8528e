"""Clean and validate the film catalogue, whose raw columns are strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    raise_error,
    struct,
)

from filmloom.functions.casts import (
    cast_lenient,
    cast_strict,
    parse_flag,
    parse_iso_date,
)
from filmloom.operators.filters import filter_equals
from filmloom.operators.ordering import dedup_keep_first
from filmloom.operators.records import evaluate_once
from filmloom.session import run_concurrently
from filmloom.sources.stored import LogEntry, StoredTable

TEXT_COLUMNS = (
    "imdb_id",
    "title",
    "original_title",
    "tagline",
    "overview",
    "original_language",
    "belongs_to_collection",
    "genres",
    "spoken_languages",
    "production_companies",
    "production_countries",
)
TYPED_COLUMNS = {
    "budget": "bigint",
    "revenue": "double",
    "runtime": "double",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "bigint",
    "release_date": "date",
}
REQUIRED_COLUMNS = ("id", "budget")

# SQL failure predicate for each validated column, evaluated on the output of `_with_typed_struct`.
_FAILURE_CONDITIONS = {
    name: f"typed.{name} IS NULL"
    + ("" if name in REQUIRED_COLUMNS else f" AND coalesce({name}, '') != ''")
    for name in ("id", *TYPED_COLUMNS)
}
_IS_INVALID = " OR ".join(
    f"({condition})" for condition in _FAILURE_CONDITIONS.values()
)


class InvalidMetadataError(ValueError):
    """Raised when a catalogue row is missing a required value or has one that cannot be cast."""


def filter_non_adult(metadata: DataFrame) -> DataFrame:
    """Keep rows where ``adult`` is ``False``, which also drops records with shifted columns."""
    return filter_equals(metadata, "adult", "False")


def _with_typed_struct(metadata: DataFrame, strict: bool = False) -> DataFrame:
    def cast_column(name: str, data_type: str) -> Column:
        if not strict:
            return cast_lenient(col(name), data_type)
        text = nullif(col(name), lit(""))
        if data_type == "date":
            return parse_iso_date(text)
        return cast_strict(text, data_type, required=name in REQUIRED_COLUMNS)

    film_id = coalesce("id", raise_error("A row has no id")) if strict else col("id")
    typed_cols = (
        cast_column(name, data_type).alias(name)
        for name, data_type in TYPED_COLUMNS.items()
    )
    typed_struct = struct(film_id.alias("id"), *typed_cols)
    return filter_non_adult(metadata).withColumn("typed", evaluate_once(typed_struct))


def clean_metadata(metadata: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid, non-adult rows with typed columns.

    Empty strings become null and duplicates are kept. With ``strict``, an invalid non-adult row
    fails the job that evaluates it instead of being dropped.
    """
    return (
        _with_typed_struct(metadata, strict)
        .where(f"NOT ({_IS_INVALID})")
        .withColumn("video", parse_flag(col("video")))
        .selectExpr(
            "row_pos",
            "id AS kaggle_id",
            *(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS),
            "video",
            *(f"typed.{name}" for name in TYPED_COLUMNS),
        )
    )


def find_invalid_rows(metadata: DataFrame) -> DataFrame:
    """Return the raw non-adult rows that fail validation, with ``failing_columns`` added."""
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _FAILURE_CONDITIONS.items()
    )
    return (
        _with_typed_struct(metadata)
        .where(_IS_INVALID)
        .withColumn("failing_columns", expr(f"array_compact(array({checks_sql}))"))
        .drop("typed")
    )


def find_cast_failures(metadata: DataFrame) -> DataFrame:
    """Return one row per invalid value, classified as ``missing`` or ``unreadable``."""
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in TYPED_COLUMNS)
    return (
        find_invalid_rows(metadata)
        .withColumn("column_name", explode("failing_columns"))
        .withColumn(
            "raw_value", expr(f"nullif(CASE column_name {when_clauses} END, '')")
        )
        .selectExpr(
            "row_pos",
            "column_name",
            "if(raw_value IS NULL, 'missing', 'unreadable') AS problem",
            "raw_value",
        )
    )


def validate_metadata(metadata: DataFrame) -> None:
    """Raise ``InvalidMetadataError`` for the first invalid value in a non-adult row, if any."""
    failure = find_cast_failures(metadata).orderBy("row_pos", "column_name").first()
    if failure:
        raise InvalidMetadataError(
            f"{failure.column_name} is {failure.problem} at {failure.row_pos}: {failure.raw_value!r}"
        )


def deduplicate_films(df: DataFrame) -> DataFrame:
    """Keep the first row per ``kaggle_id``, for reports that must count each film once."""
    return dedup_keep_first(df, ["kaggle_id"], ["row_pos"])


def store_clean_metadata(
    metadata: DataFrame,
    table: StoredTable,
    quarantine: StoredTable,
    strict: bool = False,
) -> LogEntry:
    """Overwrite ``table`` with the cleaned rows and ``quarantine`` with the invalid rows.

    With ``strict``, an invalid row fails the job before anything is written.
    """
    if strict:
        validate_metadata(metadata)
    log_entry, _ = run_concurrently(
        metadata.sparkSession,
        lambda: table.replace(clean_metadata(metadata, strict)),
        lambda: quarantine.replace(find_invalid_rows(metadata)),
    )
    return log_entry
