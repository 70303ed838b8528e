"""Tests for operators that must handle skewed keys, compared with brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from filmloom.analytics.network import cast_rank
from filmloom.operators.graphs import connected_components
from filmloom.operators.joins import left_enrich
from filmloom.operators.ordering import distributed_row_number, distributed_lag
from filmloom.operators.overlap import most_similar_members, find_repeated_pairs
from filmloom.operators.quantiles import exact_quantiles
from filmloom.operators.skew import SaltedSide, find_frequent_keys, salted_join
from filmloom.session import temporary_settings
from tests.rows import make_df
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("large_inputs")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 7 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 500 END AS key"
    return spark.range(6_000).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    right_df = spark.range(300).selectExpr("id % 250 AS key", "id AS value")
    expected = skewed.join(right_df, "key", how).collect()
    assert_same_rows(salted_join(skewed, right_df, ["key"], ["id"], how), expected)


def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = salted_join(skewed, spark.range(500).toDF("key"), ["key"], ["id"])
    partition_counts = Counter(joined_df.select("key", spark_partition_id()).collect())
    assert (
        max(n_rows for (key, _), n_rows in partition_counts.items() if key == 7)
        <= 1_600
    )


def test_salting_handles_many_hot_keys(spark):
    df = spark.range(40_000).selectExpr("id % 400 AS key", "id")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert len(SaltedSide.measure(df, ["key"], ["id"]).salts_per_slot) > 390


def test_left_enrich_evaluates_left_side_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    left_df = spark.range(100).mapInArrow(count_rows, "id bigint")
    right_df = spark.range(10).selectExpr("id AS key", "id AS value")
    assert (
        len(left_enrich(left_df, right_df, "id", "key", ["id"]).collect())
        == n_computed.value
        == 100
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError):
        salted_join(
            skewed, spark.range(9).selectExpr("int(id) AS key"), ["key"], ["id"]
        )


def test_find_frequent_keys_returns_exact_counts(skewed):
    assert_same_rows(
        find_frequent_keys(skewed, "key", 0.1), [(7, 3_012, 6_000), (None, 600, 6_000)]
    )


def test_row_number_and_lag_span_partitions(skewed):
    ids_by_key = defaultdict(list)
    for key, row_id in sorted(skewed.collect(), key=lambda row: -row.id):
        ids_by_key[key].append(row_id)
    expected_numbered = [
        (key, i, n)
        for key in ids_by_key
        for n, i in enumerate(ids_by_key[key], start=1)
    ]
    assert_same_rows(
        distributed_row_number(skewed, ["key"], [desc("id")], "n"), expected_numbered
    )
    expected_lagged = [
        (key, *pair)
        for key in ids_by_key
        for pair in zip(ids_by_key[key], [None, *ids_by_key[key]])
    ]
    assert_same_rows(
        distributed_lag(skewed, ["key"], [desc("id")], "id", 7), expected_lagged
    )


def test_quantiles_stay_exact_when_buckets_are_merged(spark):
    rng = np.random.default_rng(3)
    values = {
        "wide": np.hstack(
            [rng.lognormal(0, 9, 900), -rng.lognormal(0, 9, 700), [0] * 9]
        ),
        "narrow": 1 + rng.random(1_000) * 1e-9,
        None: np.array([5.0, 5.0, 7.0, 1e300]),
    }
    rows = [(key, value) for key in values for value in values[key].tolist()] + [
        ("wide", None)
    ]
    probabilities = [0.0, 0.25, 0.437, 0.5, 1.0]
    result_df = exact_quantiles(
        make_df(spark, "k string, x double", rows), "x", probabilities, ["k"], None, 20
    )
    assert dict(result_df.collect()) == {
        key: pytest.approx(np.quantile(group, probabilities).tolist(), rel=1e-14, abs=0)
        for key, group in values.items()
    }


def make_random_memberships(n_giants):
    rng = random.Random(n_giants)
    sizes = [rng.randrange(35, 60) for _ in range(n_giants)]
    sizes += [rng.randrange(1, 14) for _ in range(50)]
    groups_by_member = defaultdict(set)
    for group, size in enumerate(sizes):
        for member in rng.sample(range(60), size):
            groups_by_member[member].add(group * 10**10)
    return groups_by_member


def make_membership_df(spark, groups_by_member):
    rows = [
        (group, member)
        for member in groups_by_member
        for group in groups_by_member[member]
    ]
    return make_df(spark, "group bigint, member bigint", rows)


def test_find_repeated_pairs_matches_brute_force(spark):
    groups_by_member = make_random_memberships(n_giants=2)
    pairs = itertools.combinations(sorted(groups_by_member), 2)
    overlaps = [
        (a, b, len(groups_by_member[a] & groups_by_member[b])) for a, b in pairs
    ]
    result_df = find_repeated_pairs(
        make_membership_df(spark, groups_by_member), tile_size=4
    ).selectExpr("least(first, second)", "greatest(first, second)", "n_shared")
    assert_same_rows(result_df, [pair for pair in overlaps if pair[2] > 1])


@pytest.mark.parametrize("n_giants", [1, 5, 70])
def test_most_similar_members_matches_brute_force(spark, n_giants):
    groups_by_member = make_random_memberships(n_giants)
    expected = []
    for member, groups in groups_by_member.items():
        neighbors = [
            (
                other,
                len(groups & other_groups),
                len(groups & other_groups) / len(groups | other_groups),
            )
            for other, other_groups in groups_by_member.items()
            if other != member and len(groups & other_groups) >= 3
        ]
        top_neighbors = sorted(
            neighbors, key=lambda neighbor: (-neighbor[2], neighbor[0])
        )[:2]
        expected += [
            (member, *neighbor, rank)
            for rank, neighbor in enumerate(top_neighbors, start=1)
        ]
    memberships_df = make_membership_df(spark, groups_by_member)
    assert_same_rows(most_similar_members(memberships_df, 2, 3, block_size=8), expected)


def test_large_groups_are_not_expanded_into_pairs(spark):
    # Enumerating all pairs in these three groups would produce 2.4 billion rows.
    n = 40_000
    memberships_df = spark.range(3 * n).selectExpr(
        "id % 3 AS group", "id DIV 3 AS member"
    )
    neighbor_counts_df = (
        most_similar_members(memberships_df, 1, 3)
        .groupBy("second", "similarity")
        .count()
    )
    assert_same_rows(neighbor_counts_df, [(0, 1.0, n - 1), (1, 1.0, 1)])
    ranks_df = cast_rank(memberships_df.toDF("imdb_id", "person"), n_steps=1)
    assert_same_rows(
        ranks_df.groupBy("n_partners", "score").count(), [(n - 1, 1 / n, n)]
    )


def test_large_casts_with_distinct_filmographies_are_not_expanded_into_pairs(spark):
    # Each person is in two large casts and one two-person cast, giving 15,000 distinct filmographies.
    n = 30_000
    films_expr = "explode(array(-1, -2, id DIV 2)) AS imdb_id"
    ranks_df = cast_rank(
        spark.range(n).selectExpr(films_expr, "id AS person"), n_steps=1
    )
    assert_same_rows(ranks_df.select("n_partners", "score"), [(n - 1, 1 / n)] * n)


@pytest.mark.parametrize("giant_cast", [6, 1000])
def test_cast_rank_matches_brute_force_pagerank(spark, giant_cast):
    films_by_person = make_random_memberships(n_giants=0)
    films_by_person |= {
        person + 100: films_by_person[person] for person in list(films_by_person)[:9]
    }
    adjacency = {
        person: [
            other
            for other in films_by_person
            if other != person and films_by_person[person] & films_by_person[other]
        ]
        for person in films_by_person
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(2):
        scores = {
            person: 0.15 / len(scores)
            + 0.85 * sum(scores[p] / len(adjacency[p]) for p in neighbors)
            for person, neighbors in adjacency.items()
        }
    result_df = cast_rank(
        make_membership_df(spark, films_by_person).toDF("imdb_id", "person"),
        2,
        giant_cast,
    )
    assert_same_rows(
        result_df,
        [(person, len(adjacency[person]), scores[person]) for person in adjacency],
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = list(range(100, 124))
    star = list(range(200, 300))
    random.Random(2).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (7, 8),
        (8, 7),
    ]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(make_df(spark, "first int, second int", edges))
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {7, 8},
        set(chain),
        set(star),
    ]
