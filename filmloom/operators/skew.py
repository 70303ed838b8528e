"""Hot key detection and salted joins for skewed data.

Keys are first counted in a fixed number of hash buckets. This costs one scan of the key column and
a shuffle of bounded size, and has no false negatives: a hot key always makes its bucket hot.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from filmloom.functions.names import typed_lit
from filmloom.workspace import estimate_size_bytes, is_broadcastable

N_SLOTS = 2**16
BUCKETS_PER_PAGE = 2**8
MEBIBYTE = 2**20


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(N_SLOTS))


def _find_hot_buckets(
    df: DataFrame, keys: Sequence[str], min_fraction: float
) -> tuple[dict[int, int], int]:
    """Return row counts of buckets with at least ``min_fraction`` of all rows, and the total."""
    hot_buckets, n_total = (
        df.groupBy(_hash_bucket(keys).alias("slot"))
        .count()
        .selectExpr(
            "collect_list(struct(slot, count)) AS loads",
            "zeroifnull(sum(count)) AS total",
        )
        .select(
            F.filter(
                "loads", lambda bucket: bucket["count"] >= col("total") * min_fraction
            ),
            "total",
        )
        .first()
    )
    return dict(hot_buckets), n_total


def find_frequent_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return the keys in at least ``min_fraction`` of all rows, with ``n_rows`` and ``n_total``.

    Only rows in buckets that reach the threshold are grouped, so the long tail is never shuffled.
    """
    hot_buckets, n_total = _find_hot_buckets(df, [key], min_fraction)
    min_rows = min_fraction * n_total
    return (
        df.where(
            array_contains(
                typed_lit(list(hot_buckets), "array<bigint>"), _hash_bucket([key])
            )
        )
        .groupBy(key)
        .agg(count("*").alias("n_rows"))
        .where(col("n_rows") >= min_rows)
        .withColumn("n_total", lit(n_total).cast("bigint"))
    )


@dataclass(frozen=True)
class SaltedSide:
    """The potentially skewed side of a join, profiled once for reuse across joins."""

    rows: DataFrame
    keys: Sequence[str]
    spread_by: Sequence[str]
    salts_per_slot: Mapping[int, int]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
    ) -> "SaltedSide":
        """Profile key skew and assign each hot bucket a salt count proportional to its size.

        ``spread_by`` names columns that vary among rows with the same key. Salts are hashed from
        their values rather than random, so a retried task sends each row to the same partition.
        """
        if is_broadcastable(df):
            return cls(df, keys, spread_by, {})
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_buckets, n_total = _find_hot_buckets(df, keys, 0.5 / n_partitions)
        avg_partition_rows = n_total / n_partitions
        salt_counts = {
            bucket: math.ceil(2 * n_rows / avg_partition_rows)
            for bucket, n_rows in hot_buckets.items()
        }
        return cls(
            df,
            keys,
            spread_by,
            {bucket: n for bucket, n in salt_counts.items() if n > 1},
        )

    def join(
        self, other: DataFrame, how: str = "inner", join_hint: str | None = None
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, replicating only ``other``'s rows in hot buckets.

        ``join_hint``, such as ``shuffle_hash``, is applied to ``other``.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A salted join cannot be '{how}'")
        if join_hint:
            other = other.hint(join_hint)
        if not self.salts_per_slot:
            return self.rows.join(other, list(self.keys), how)
        if self.rows.select(*self.keys).dtypes != other.select(*self.keys).dtypes:
            raise TypeError(
                "The keys of a salted join must have the same types on both sides"
            )
        n_salts = self._salts_of_row()
        salted = self.rows.withColumn("_salt", pmod(xxhash64(*self.spread_by), n_salts))
        replicated = other.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def _salts_of_row(self) -> Column:
        """Look up each row's salt count in a paged array, since Spark map lookups are linear."""
        pages = [None] * (N_SLOTS // BUCKETS_PER_PAGE)
        for bucket, n_salts in self.salts_per_slot.items():
            page, offset = divmod(bucket, BUCKETS_PER_PAGE)
            pages[page] = pages[page] or [1] * BUCKETS_PER_PAGE
            pages[page][offset] = n_salts
        bucket = _hash_bucket(self.keys).cast("int")
        page = typed_lit(pages, "array<array<int>>")[floor(bucket / BUCKETS_PER_PAGE)]
        return coalesce(page[bucket % BUCKETS_PER_PAGE], lit(1))


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed``, in which one key may account for a large fraction of rows, to ``other``.

    If either side is within the broadcast threshold, use a plain join; otherwise salt the hot keys.
    """
    if is_broadcastable(skewed) or is_broadcastable(other):
        return skewed.join(other, list(keys), how)
    return SaltedSide.measure(skewed, keys, spread_by).join(other, how)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few file splits to use all cores.

    The shuffle pays off before expensive per-row work such as JSON parsing. Large inputs already
    have enough splits, and for tiny inputs the shuffle would cost more than it saves.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if MEBIBYTE <= estimate_size_bytes(df) <= n_cores * 64 * MEBIBYTE:
        return df.repartition(n_cores)
    return df
