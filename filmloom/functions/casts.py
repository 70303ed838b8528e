"""Type casts for CSV strings, independent of the session's ANSI mode and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    raise_error,
    timestamp_add,
    when,
)

from filmloom.functions.text import matches_pattern, anchor_pattern

# Accepted format for each type. Spark's built-in casts also accept values such as ' 1', 'NaN',
# '1d' or '2001', which here are signs of a corrupt CSV record with shifted columns.
TYPE_PATTERNS = {
    "boolean": r"True|False",
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d{1,18}(\.\d+)?([eE][-+]?\d{1,2})?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}
SECONDS_PER_DAY = 86_400


def cast_lenient(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Cast to ``data_type``, returning null unless the text fully matches ``pattern``.

    ``pattern`` defaults to the type's entry in ``TYPE_PATTERNS``.
    """
    is_valid = matches_pattern(
        text, anchor_pattern(pattern or TYPE_PATTERNS[data_type])
    )
    return when(is_valid, text.try_cast(data_type))


def cast_strict(
    text: Column, data_type: str, pattern: str | None = None, required: bool = False
) -> Column:
    """Cast to ``data_type``, failing the job on malformed text, and on null if ``required``."""
    error = raise_error(format_string(f"Cannot read '%s' as {data_type}", text))
    value = coalesce(cast_lenient(text, data_type, pattern), error)
    return value if required else when(text.isNotNull(), value)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date. Nulls pass through; any other text fails the job."""
    return cast_strict(text, "date")


def parse_flag(text: Column) -> Column:
    """Return true for the exact string ``True`` and false for anything else, including null."""
    return text.eqNullSafe("True")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def epoch_to_date(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))
