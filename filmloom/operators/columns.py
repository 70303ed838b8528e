"""Select, rename and fill columns.

Column names are treated literally, including dots. Referencing a missing column raises an error,
whereas Spark would silently skip the drop or rename and let schema drift go unnoticed.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, when

from filmloom.functions.names import quoted_col, quoted

MAX_NULL_FRACTION = 0.9


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column or field."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any of ``names`` that are missing from ``df``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnError(f"Missing columns: {', '.join(missing)}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Prepend ``prefix`` to every column name not in ``exclude``."""
    return rename_columns(
        df, {name: prefix + name for name in df.columns if name not in exclude}
    )


def fill_nulls(df: DataFrame, value: Any, names: Sequence[str]) -> DataFrame:
    """Replace null and NaN with ``value`` in the named columns."""
    require_columns(df, names)
    return df.fillna(value, [quoted(name) for name in names])


def fill_zero_from(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Replace 0 (meaning unknown) in ``primary`` with ``fallback``, then drop ``fallback``.

    A null in ``primary`` stays null, and a zero becomes null if ``fallback`` is null.
    """
    primary_col = quoted_col(primary)
    filled_col = when(primary_col == 0, quoted_col(fallback)).otherwise(primary_col)
    return drop_columns(df.withColumn(primary, filled_col), [fallback])


def flatten_lists(df: DataFrame, separator: str = "|") -> DataFrame:
    """Convert ``array<string>`` columns to delimited strings for consumers without array types."""
    array_cols = [name for name, data_type in df.dtypes if data_type == "array<string>"]
    return df.withColumns(
        {name: array_join(quoted(name), separator) for name in array_cols}
    )


def is_dense(
    n_null: Column, n_rows: Column, max_null_fraction: float = MAX_NULL_FRACTION
) -> Column:
    """Check that the null fraction is below the threshold, using exact integer arithmetic."""
    threshold = Fraction(max_null_fraction).limit_denominator(10_000)
    return n_null * threshold.denominator < n_rows * threshold.numerator
