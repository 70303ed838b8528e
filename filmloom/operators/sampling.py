"""Deterministic random sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from filmloom.operators.ordering import top_per_group

N_BUCKETS = 4096


def sample_rows(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, treating duplicates as separate rows.

    The sample depends only on the seed and the row values, not on row order or partitioning.
    Each hash bucket is first assigned a quota, and rows are then sampled within the selected
    buckets, so rows in all other buckets are only counted.
    """
    bucketed = df.select(struct("*").alias("row")).withColumn(
        "bucket", pmod(xxhash64("row"), lit(N_BUCKETS))
    )
    quotas = (
        _earliest_arrival_times(bucketed, ["bucket"], n, seed)
        .orderBy("drawn_at")
        .limit(n)
        .groupBy("bucket")
        .agg(count("*").alias("quota"))
    )
    candidates = bucketed.join(
        broadcast(quotas), "bucket"
    )  # quotas has at most N_BUCKETS rows.
    arrivals = _earliest_arrival_times(candidates, ["bucket", "quota", "row"], n, seed)
    ranked = top_per_group(arrivals, ["bucket"], ["drawn_at"], n)
    return ranked.where("place <= quota").select("row.*")


def _earliest_arrival_times(
    df: DataFrame, keys: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Generate each group's ``n`` earliest arrival times, given an exponential delay per row.

    The time to a group's next arrival is also exponential, with a rate equal to its number of
    remaining rows. Even a group of a billion rows therefore needs only ``n`` random numbers.
    """
    interarrival_time = -log(_hash_to_uniform(seed, *keys, "draw")) / (
        col("count") - col("draw") + 1
    )
    return (
        df.groupBy(*keys)
        .count()
        .withColumn("draw", explode(sequence(lit(1), least("count", lit(n)))))
        .withColumn(
            "drawn_at",
            F.sum(interarrival_time).over(Window.partitionBy(*keys).orderBy("draw")),
        )
    )


def _hash_to_uniform(seed: int, *columns: str) -> Column:
    # Hash the JSON encoding, because (null, 5) and (5, null) collide when hashed as columns.
    bits = shiftrightunsigned(xxhash64(lit(seed), to_json(struct(*columns))), 12)
    return (bits + 0.5) / 2**52
