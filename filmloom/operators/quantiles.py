"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, expr, lit, percentile, struct

from filmloom.operators.skew import salted_join
from filmloom.workspace import is_broadcastable, materialize

MAX_VALUES_PER_GROUP = 1_000_000
# Bins per natural-log unit for each successive pass. The first pass splits all doubles into fewer
# than a million bins, and each bin of the last pass holds fewer than a million doubles.
BIN_RESOLUTIONS = (2**8, 2**22, 2**36)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    weight_col: str | None = None,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return one row per group with an array of the ``quantiles`` of its non-null values.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)`` of the sorted values.
    Spark's ``percentile`` holds all of a group's distinct values in one task, so while any group
    has more than ``max_values``, each bin that contains no requested position is collapsed into one
    weighted value. This does not change the quantiles. ``weight_col`` optionally names a column of
    frequency weights.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, col(value_col).cast("double").alias("value"))
        .agg((F.sum(weight_col) if weight_col else count("*")).alias("weight"))
    )
    if not is_broadcastable(df):
        counts = counts.withColumn("group", struct(*keys, lit(0).alias("_all")))
        for resolution in BIN_RESOLUTIONS:
            counts = materialize(counts.select("group", "value", "weight"))
            if (
                counts.groupBy("group")
                .count()
                .where(col("count") > max_values)
                .isEmpty()
            ):
                break
            counts = _merge_unneeded_bins(counts, probabilities, resolution)
        counts = counts.select("group.*", "value", "weight")
    quantiles = percentile("value", list(probabilities), col("weight"))
    return counts.groupBy(*keys).agg(quantiles.alias("quantiles"))


def _log_bin(resolution: int) -> Column:
    return expr(
        f"named_struct('sign', signum(value), 'step', floor(ln(abs(value)) * {resolution}))"
    )


def _merge_unneeded_bins(
    counts: DataFrame, probabilities: Sequence[float], resolution: int
) -> DataFrame:
    binned = counts.withColumn("band", _log_bin(resolution))
    group_window = Window.partitionBy("group")
    bins = (
        binned.groupBy("group", "band")
        .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
        .withColumn("end", F.sum("weight").over(group_window.orderBy("value")))
        .withColumn("last_position", F.sum("weight").over(group_window) - 1)
    )

    def borders_quantile(probability: Column) -> Column:
        position = probability * col("last_position")
        return position.between(col("end") - col("weight") - 1, col("end"))

    bins = materialize(
        bins.withColumn("needed", exists(lit(list(probabilities)), borders_quantile))
    )
    needed_bins = bins.where("needed").select("group", "band")
    unmerged = salted_join(binned, needed_bins, ["group", "band"], ["value"], "semi")
    return unmerged.unionByName(bins.where("NOT needed").select(*unmerged.columns))
