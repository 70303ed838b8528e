"""Row filters for dirty data, with explicit handling of the nulls plain SQL tends to drop."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from filmloom.functions.names import quoted_col
from filmloom.functions.text import combine_patterns, matches_pattern


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true, keeping those where it is null."""
    return df.where(~condition.eqNullSafe(True))


def filter_equals(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Return rows where the column equals ``value``."""
    return df.where(quoted_col(name) == value)


def filter_outside_domain(
    df: DataFrame, name: str, allowed: Sequence[Any]
) -> DataFrame:
    """Return rows where the column is null or not in ``allowed``."""
    return drop_where(df, quoted_col(name).isin(*allowed))


def filter_not_null(df: DataFrame, name: str) -> DataFrame:
    """Return rows where the column is not null."""
    return df.where(quoted_col(name).isNotNull())


def is_missing(name: str, blank: bool = False) -> Column:
    """Check whether the column is null or, if ``blank`` is set, empty. The result is never null."""
    column = quoted_col(name)
    return column.isNull() | (column == "") if blank else column.isNull()


def filter_missing(df: DataFrame, name: str, blank: bool = False) -> DataFrame:
    """Return rows where the column is null or, if ``blank`` is set, an empty string."""
    return df.where(is_missing(name, blank))


def filter_mismatch(df: DataFrame, first: str, second: str) -> DataFrame:
    """Return rows where the two columns differ or at least one of them is null."""
    return drop_where(df, quoted_col(first) == quoted_col(second))


def filter_range(
    df: DataFrame, name: str, above: Any = None, below: Any = None
) -> DataFrame:
    """Return rows where the column is strictly between the bounds. Nulls are always excluded."""
    filtered_df = filter_not_null(df, name)
    if above is not None:
        filtered_df = filtered_df.where(quoted_col(name) > above)
    if below is not None:
        filtered_df = filtered_df.where(quoted_col(name) < below)
    return filtered_df


def filter_unmatched(
    df: DataFrame,
    name: str,
    patterns: Iterable[str] | Mapping[str, Iterable[str]],
    by: str | None = None,
) -> DataFrame:
    """Return rows where the column is not null and matches none of the patterns.

    If ``by`` is given, ``patterns`` maps each value of that column to the patterns for its rows.
    """

    def matches_none(regexes: Iterable[str]) -> Column:
        return ~matches_pattern(quoted_col(name), combine_patterns(regexes))

    if by is None:
        return df.where(matches_none(patterns))
    conditions = (
        when(quoted_col(by) == value, matches_none(regexes))
        for value, regexes in patterns.items()
    )
    return df.where(coalesce(*conditions))
