"""Tests for member similarity on sparse data, where few of the possible pairs co-occur."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import count_distinct

from filmloom.operators.overlap import most_similar_members
from tests.rows import make_df
from tests.support import assert_same_rows


@pytest.mark.usefixtures("large_inputs")
def test_sparse_cooccurrence_uses_few_tiles(spark, monkeypatch):
    rng = random.Random(1)
    groups = [{0, *rng.sample(range(n // 3, n // 3 + 9), 5)} for n in range(3_000)]
    group_counts = Counter(member for group in groups for member in group)
    neighbors_by_member = defaultdict(list)
    for (member, other), n in Counter(
        p for group in groups for p in permutations(group, 2)
    ).items():
        if n >= 3:
            neighbors_by_member[member].append(
                (other, n, n / (group_counts[member] + group_counts[other] - n))
            )
    expected = [
        (member, *neighbor, rank)
        for member, neighbors in neighbors_by_member.items()
        for rank, neighbor in enumerate(
            sorted(neighbors, key=lambda p: (-p[2], p[0]))[:3], start=1
        )
    ]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    memberships_df = make_df(spark, "group bigint, member bigint", rows)
    tile_counts = []
    original_map_in_arrow = type(memberships_df).mapInArrow

    def spy_map_in_arrow(tiles_df, *args):
        tile_counts.append(tiles_df.agg(count_distinct("tile")).first()[0])
        return original_map_in_arrow(tiles_df, *args)

    monkeypatch.setattr(type(memberships_df), "mapInArrow", spy_map_in_arrow)
    assert_same_rows(most_similar_members(memberships_df, 3, 3, block_size=8), expected)
    assert max(tile_counts) <= 4 * spark.sparkContext.defaultParallelism


def test_large_tile_is_processed_in_multiple_chunks(spark):
    # Eight disjoint cliques of 1,200 members, each repeated as three identical groups.
    memberships_df = spark.range(3 * 9_600).selectExpr(
        "id DIV 1200 AS group", "id % 9600 AS member"
    )
    neighbor_counts_df = (
        most_similar_members(memberships_df, 1, 3).groupBy("second", "n_shared").count()
    )
    clique_start_ids = range(0, 9_600, 1_200)
    assert_same_rows(
        neighbor_counts_df,
        [row for n in clique_start_ids for row in ((n, 3, 1_199), (n + 1, 3, 1))],
    )
