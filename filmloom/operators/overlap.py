"""Count the groups shared by pairs of members, avoiding a pair explosion on very large groups.

All operators take distinct ``(group, member)`` rows, are exact, and process tiles of bounded size.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    posexplode,
    sort_array,
)

from filmloom.operators.ordering import distributed_row_number, top_per_group
from filmloom.operators.skew import salted_join
from filmloom.workspace import frees_its_steps, materialize, materialize_with_count

TILE_SIZE = 256
BLOCK_SIZE = 2_048
COUNTS_PER_BATCH = 2**20
ENTRIES_PER_TILE = 2**23
NEAREST_NEIGHBOUR_SCHEMA = "one long, other long, n_shared long, similarity double"


def count_shared_groups(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``n_shared`` per co-occurring pair ``first`` < ``second``. Meant for small groups."""
    return _count_cooccurrences(memberships, _group_sizes(memberships), tile_size)


def _count_cooccurrences(
    memberships: DataFrame, group_sizes: DataFrame, tile_size: int
) -> DataFrame:
    """Count the groups shared by each pair ``first`` < ``second``, as ``n_shared``.

    Each group is split into chunks of about ``tile_size`` members, and each pair of chunks forms a
    tile that any task can expand. ``group_sizes`` gives an upper bound on each group's ``size``.
    """
    large_groups = group_sizes.where(F.col("size") > tile_size).select("group", "size")
    chunks = (
        salted_join(memberships, large_groups, ["group"], ["member"], "left")
        .withColumn("n_chunks", expr(f"coalesce(ceil(size / {tile_size}), 1)"))
        .groupBy("group", "n_chunks", expr("pmod(xxhash64(member), n_chunks) AS chunk"))
        .agg(sort_array(collect_list("member")).alias("members"))
    )
    # Tiles are small until exploded, so their partitions must not be coalesced by byte size.
    n_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    within_chunks = (
        chunks.where("size(members) > 1")
        .repartition(n_partitions, "group", "chunk")
        .select("members", posexplode("members").alias("place", "first"))
        .selectExpr(
            "first", "explode(slice(members, place + 2, size(members))) AS second"
        )
    )
    across_chunks = (
        chunks.where("chunk > 0")
        .selectExpr("group", "chunk AS later", "members AS others")
        .withColumn("chunk", expr("explode(sequence(0, later - 1))"))
        .join(chunks.where("n_chunks > 1"), ["group", "chunk"])
        .repartition(n_partitions, "group", "chunk", "later")
        .selectExpr("explode(members) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS first", "greatest(one, other) AS second")
    )
    pairs = (
        within_chunks if large_groups.isEmpty() else within_chunks.union(across_chunks)
    )
    return pairs.groupBy("first", "second").agg(count("*").alias("n_shared"))


def _group_sizes(memberships: DataFrame) -> DataFrame:
    sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    return materialize(sizes.where("size > 1"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: unchanged, and with ``first`` and ``second`` swapped."""
    both_directions = (
        "array(struct(first, second), struct(second AS first, first AS second))"
    )
    return pairs.selectExpr(f"inline({both_directions})", "* EXCEPT (first, second)")


def find_repeated_pairs(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``first``, ``second`` and ``n_shared`` for pairs that share at least two groups.

    Each member's largest group is excluded from candidate generation. A pair that shares two groups
    still co-occurs in the smaller one, and one lookup then checks if it shares an excluded group.
    """
    group_sizes = _group_sizes(memberships)
    with_sizes = salted_join(memberships, group_sizes, ["group"], ["member"])
    largest_groups = materialize(
        with_sizes.groupBy("member")
        .agg(expr("max(struct(size, group)) AS largest"), count("*").alias("n_groups"))
        .where("n_groups > 1")
    )
    without_largest = (
        salted_join(memberships, largest_groups, ["member"], ["group"])
        .where("group != largest.group")
        .selectExpr("group", "struct(largest, member) AS member")
    )
    # Members sort by their largest group, so only the first member's needs to be looked up.
    candidates = _count_cooccurrences(
        without_largest, group_sizes, tile_size
    ).selectExpr(
        "first.member AS first",
        "second.member AS member",
        "first.largest.group",
        "n_shared",
    )
    membership_lookup = memberships.selectExpr("group", "member", "1 AS n_withheld")
    return (
        salted_join(
            candidates, membership_lookup, ["group", "member"], ["first"], "left"
        )
        .selectExpr(
            "first",
            "member AS second",
            "n_shared + coalesce(n_withheld, 0) AS n_shared",
        )
        .where("n_shared > 1")
    )


@frees_its_steps
def most_similar_members(
    memberships: DataFrame, n: int, min_shared: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each member's ``n`` nearest neighbours by Jaccard similarity of their groups.

    Returns ``first``, ``second``, ``n_shared``, ``similarity`` and ``place`` for pairs that share
    at least ``min_shared`` groups. Ties are broken by the lower ``second``.

    This is a blocked sparse matrix product. Members are assigned to blocks round-robin, and each
    group is replicated to the tiles of the blocks in which it has members. A tile emits only each
    member's top ``n``, so the full set of pairs is never materialized as rows. If most members
    co-occur, counts are accumulated in a dense matrix of ``block_size`` squared. Otherwise only the
    pairs that occur are counted, so the cost scales with the number of those pairs rather than
    quadratically with the number of members.
    """
    memberships = materialize(memberships)
    member_counts = (
        memberships.groupBy("member").count().where(F.col("count") >= min_shared)
    )
    members, n_members = materialize_with_count(
        distributed_row_number(member_counts, [], ["member"], "number")
    )
    n_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_entries, n_pairs = (
        memberships.groupBy("group")
        .count()
        .where("count > 1")
        .selectExpr("zeroifnull(sum(count))", "zeroifnull(sum(double(count) * count))")
        .first()
    )
    is_dense = n_pairs >= n_members**2
    if is_dense:
        n_blocks = max(n_members // block_size + 1, math.isqrt(2 * n_partitions))
    else:
        # The entries on one side of a tile are bounded by its block's entries and the tile's pairs.
        min_blocks = min(
            n_entries / ENTRIES_PER_TILE, math.sqrt(n_pairs / ENTRIES_PER_TILE)
        )
        n_cores = memberships.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(min_blocks), math.isqrt(4 * n_cores))
    side = n_members // n_blocks + 1

    # Each entry packs a member's group count and its index within its block into one integer.
    entries = expr(f"collect_list(count * {side} + number DIV {n_blocks}) AS entries")
    chunks = materialize(
        salted_join(memberships, members, ["member"], ["group"])
        .groupBy("group", expr(f"number % {n_blocks} AS block"))
        .agg(entries)
    )
    # Tiles are small until expanded, so their partitions must not be coalesced by byte size.
    tiles = (
        chunks.alias("a")
        .join(chunks.alias("b"), "group")
        .where("a.block < b.block OR a.block = b.block AND size(a.entries) > 1")
        .selectExpr(
            f"a.block * {n_blocks} + b.block AS tile",
            "a.entries AS a",
            "b.entries AS b",
        )
        .repartition(n_partitions if is_dense else n_blocks**2, "tile")
        .sortWithinPartitions("tile")
    )
    find_neighbours = _nearest_per_dense_tile if is_dense else _nearest_per_sparse_tile
    neighbours = find_neighbours(tiles, n_blocks, side, n, min_shared)
    neighbours = materialize(
        top_per_group(neighbours, ["one"], [desc("similarity"), "other"], n)
    )
    for member_col, id_col, salt_col in (
        ("first", "one", "other"),
        ("second", "other", "one"),
    ):
        member_lookup = members.selectExpr(
            f"number AS {id_col}", f"member AS {member_col}"
        )
        neighbours = salted_join(neighbours, member_lookup, [id_col], [salt_col])
    return neighbours.select("first", "second", "n_shared", "similarity", "place")


def _nearest_per_dense_tile(
    tiles: DataFrame, n_blocks: int, side: int, n: int, min_shared: int
) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches into single-tile slices that are small enough to count at once."""
        for batch in filter(len, batches):
            cum_pairs = np.cumsum(
                np.multiply(*(batch[col].value_lengths().to_numpy() for col in "ab"))
            )
            tile_changes = np.diff(batch["tile"].to_numpy())
            splits = np.flatnonzero(
                tile_changes | np.diff(cum_pairs // COUNTS_PER_BATCH)
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *splits + 1, len(batch)])
            )

    def accumulate_counts(
        batch: pa.RecordBatch, n_shared: np.ndarray, n_groups: np.ndarray
    ) -> None:
        indices = []
        sizes = [batch[col].value_lengths().to_numpy() for col in "ab"]
        for col, totals in zip("ab", n_groups):
            entry_totals, entry_indices = np.divmod(
                batch[col].flatten().to_numpy(), side
            )
            totals[entry_indices] = entry_totals
            indices.append(entry_indices)
        fanout = np.repeat(sizes[1], sizes[0])
        offsets = np.repeat(np.cumsum(sizes[1]), sizes[0]) - np.cumsum(fanout)
        col_indices = indices[1][np.repeat(offsets, fanout) + np.arange(fanout.sum())]
        np.add.at(
            n_shared.ravel(), np.repeat(indices[0] * side, fanout) + col_indices, 1
        )

    def select_top_n(similarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        remaining = similarity.copy()
        rows = np.arange(len(similarity))
        for _ in range(n):
            columns = remaining.argmax(axis=1)
            has_match = remaining[rows, columns] > 0
            remaining[rows, columns] = 0
            yield rows[has_match], columns[has_match]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile, tile_batches in groupby(
            split_batches(batches), lambda batch: batch["tile"][0].as_py()
        ):
            n_shared, n_groups = np.zeros((side, side), np.int64), np.zeros(
                (2, side), np.int64
            )
            for tile_batch in tile_batches:
                accumulate_counts(tile_batch, n_shared, n_groups)
            blocks = divmod(tile, n_blocks)
            if blocks[0] == blocks[1]:
                np.fill_diagonal(n_shared, 0)
            present = [np.flatnonzero(totals) for totals in n_groups]
            n_shared = n_shared[np.ix_(*present)]
            n_union = (
                np.add.outer(n_groups[0, present[0]], n_groups[1, present[1]])
                - n_shared
            )
            similarity = np.where(n_shared >= min_shared, n_shared / n_union, 0)
            member_ids = [
                indices * n_blocks + block for indices, block in zip(present, blocks)
            ]
            for _ in set(blocks):
                for i, j in select_top_n(similarity):
                    arrays = [
                        member_ids[0][i],
                        member_ids[1][j],
                        n_shared[i, j],
                        similarity[i, j],
                    ]
                    yield pa.record_batch(
                        arrays, ["one", "other", "n_shared", "similarity"]
                    )
                member_ids = member_ids[::-1]
                n_shared = n_shared.T
                similarity = similarity.T

    return tiles.mapInArrow(process_partition, NEAREST_NEIGHBOUR_SCHEMA)


def _nearest_per_sparse_tile(
    tiles: DataFrame, n_blocks: int, side: int, n: int, min_shared: int
) -> DataFrame:
    output_cols = ["one", "other", "n_shared", "similarity"]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            splits = np.flatnonzero(np.diff(batch["tile"].to_numpy()))
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *splits + 1, len(batch)])
            )

    def decode_tile(
        tile_batches: Iterator[pa.RecordBatch], n_groups: np.ndarray
    ) -> list[np.ndarray]:
        """Return the member indices of both sides, then each group's size on both sides."""
        decoded = []
        for batch in tile_batches:
            indices = []
            for col, totals in zip("ab", n_groups):
                entry_totals, entry_indices = np.divmod(
                    batch[col].flatten().to_numpy(), side
                )
                totals[entry_indices] = entry_totals
                indices.append(entry_indices.astype(np.int32))
            decoded.append(
                indices + [batch[col].value_lengths().to_numpy() for col in "ab"]
            )
        return [np.concatenate(arrays) for arrays in zip(*decoded)]

    def count_pairs(
        rows: np.ndarray,
        columns: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row, column, count) for cells reaching ``min_shared``, batched by whole rows."""
        order = np.argsort(rows)
        rows = rows[order]
        groups = np.repeat(np.arange(len(left_sizes)), left_sizes)[order]
        group_ends = np.cumsum(right_sizes)
        cum_pairs = np.cumsum(right_sizes[groups])
        splits = np.searchsorted(
            cum_pairs, np.arange(0, cum_pairs[-1], COUNTS_PER_BATCH)
        )
        for start, end in pairwise(
            [*np.unique(np.searchsorted(rows, rows[splits])), len(rows)]
        ):
            fanout = right_sizes[groups[start:end]]
            offsets = group_ends[groups[start:end]] - np.cumsum(fanout)
            flat_indices = np.repeat(rows[start:end].astype(np.int64) * side, fanout)
            flat_indices += columns[
                np.repeat(offsets, fanout) + np.arange(len(flat_indices))
            ]
            flat_indices, n_shared = np.unique(flat_indices, return_counts=True)
            meets_threshold = n_shared >= min_shared
            yield *np.divmod(flat_indices[meets_threshold], side), n_shared[
                meets_threshold
            ]

    def select_top_n(candidates: list[pa.Table]) -> pa.Table:
        sort_keys = [
            ("one", "ascending"),
            ("similarity", "descending"),
            ("other", "ascending"),
        ]
        pairs = pa.concat_tables(candidates).sort_by(sort_keys)
        left_ids = pairs["one"].to_numpy()
        return pairs.filter(
            np.arange(len(left_ids)) - np.searchsorted(left_ids, left_ids) < n
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile, tile_batches in groupby(
            split_batches(batches), lambda batch: batch["tile"][0].as_py()
        ):
            blocks = divmod(tile, n_blocks)
            n_groups = np.zeros((2, side), np.int64)
            candidates = []
            for i, j, n_shared in count_pairs(*decode_tile(tile_batches, n_groups)):
                similarity = n_shared / (n_groups[0, i] + n_groups[1, j] - n_shared)
                left_ids = i * n_blocks + blocks[0]
                right_ids = j * n_blocks + blocks[1]
                for _ in set(blocks):
                    pairs = pa.table(
                        [left_ids, right_ids, n_shared, similarity], output_cols
                    )
                    candidates.append(pairs.filter(left_ids != right_ids))
                    left_ids, right_ids = right_ids, left_ids
                if (
                    sum(map(len, candidates))
                    > 2 * len(candidates[0]) + COUNTS_PER_BATCH
                ):
                    candidates = [select_top_n(candidates)]
            yield from select_top_n(candidates).to_batches(COUNTS_PER_BATCH)

    return tiles.mapInArrow(process_partition, NEAREST_NEIGHBOUR_SCHEMA)
