"""Join sources that describe the same entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filmloom.operators.columns import rename_columns
from filmloom.operators.skew import salted_join
from filmloom.workspace import is_broadcastable, materialize


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames, adding each side's suffix to overlapping non-key columns.

    Null join keys never match. ``left`` may be arbitrarily skewed; ``spread_by`` lists its columns
    that distinguish rows with the same key and are used for salting.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        rename_columns(df, {name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    return salted_join(left, right, [on], spread_by, how)


def left_enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join the non-key columns of ``right``, which must have one row per key, onto ``left``.

    ``left`` is computed only once, even when its keys must be checked for skew before the join.
    """
    right = rename_columns(right, {right_on: left_on})
    if is_broadcastable(right) or is_broadcastable(left):
        return left.join(right, left_on, "left")
    return salted_join(materialize(left), right, [left_on], spread_by, "left")
