"""PageRank on the co-star graph, in which two people are neighbours if they share a film.

The edge list is never materialized, since a cast of n people produces O(n^2) edges. Instead, the
sum over a person's neighbours is computed from the totals of their casts, minus corrections for
overcounting the person themself and neighbours who share several films. People with identical
filmographies have the same score and are collapsed into one weighted ``node``.

A ``pool`` is an aggregation key for summing over nodes. There is one per cast, one per node and
one per ``crowd``, which is a group of nodes that appear in exactly the same large casts. Repeated
co-occurrence in large casts is corrected at the crowd level, so node pairs are only generated
within small casts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from filmloom.operators.graphs import iterate
from filmloom.operators.overlap import (
    symmetrize_pairs,
    find_repeated_pairs,
    count_shared_groups,
)
from filmloom.operators.skew import SaltedSide, salted_join
from filmloom.workspace import frees_its_steps, materialize, materialize_with_count

DAMPING = 0.85
PAGERANK_ITERATIONS = 10
LARGE_CAST_THRESHOLD = 256
POOL_KINDS = ("cast", "node", "crowd")


@frees_its_steps
def cast_rank(
    credits: DataFrame,
    n_steps: int = PAGERANK_ITERATIONS,
    giant_cast: int = LARGE_CAST_THRESHOLD,
) -> DataFrame:
    """Compute the degree (``n_partners``) and PageRank ``score`` of each ``person`` with a co-star.

    Scores sum to 1. Casts with more than ``giant_cast`` nodes are treated as large; this threshold
    affects performance but not the result.
    """
    credits = materialize(credits.select("imdb_id", "person"))
    casts = materialize(
        credits.groupBy("imdb_id")
        .count()
        .where("count > 1")
        .select("imdb_id", monotonically_increasing_id().alias("pool"))
    )
    cast_members = salted_join(credits, casts, ["imdb_id"], ["person"])
    people, n_people = materialize_with_count(_filmographies(cast_members))
    nodes = materialize(
        people.groupBy("n_films", "films")
        .agg(F.min("person").alias("person"), count("*").alias("n_persons"))
        .withColumn("node", monotonically_increasing_id())
    )
    appearances = materialize(
        salted_join(cast_members, nodes, ["person"], ["pool"]).select(
            "node", "pool", "n_persons"
        )
    )
    pool_inputs, coefficients = _pool_terms(nodes, appearances, giant_cast)
    coefficients = SaltedSide.measure(materialize(coefficients), ["pool"], ["node"])

    def sum_over_neighbours(contributions: DataFrame, value_expr: str) -> DataFrame:
        """Sum ``value_expr`` over the distinct neighbours of a single person in each node."""
        totals = contributions.groupBy("pool").agg(expr(f"sum({value_expr}) AS total"))
        return (
            coefficients.join(totals)
            .groupBy("node")
            .agg(expr("sum(total * times) AS value"))
        )

    degrees = materialize(
        sum_over_neighbours(pool_inputs, "n_persons").toDF("node", "n_partners")
    )
    weights = salted_join(pool_inputs, degrees, ["node"], ["pool"]).selectExpr(
        "node", "pool", "n_persons / n_partners AS share"
    )
    weights = SaltedSide.measure(materialize(weights), ["node"], ["pool"])
    uniform_score = 1 / max(n_people, 1)

    def update_scores(scores: DataFrame) -> DataFrame:
        incoming = sum_over_neighbours(weights.join(scores), "score * share")
        score = (1 - DAMPING) * uniform_score + DAMPING * col("value")
        return incoming.select("node", score.alias("score"))

    scores = iterate(
        nodes.select("node", lit(uniform_score).alias("score")), update_scores, n_steps
    )
    ranked = nodes.drop("person").join(degrees, "node").join(scores, "node")
    return salted_join(people, ranked, ["n_films", "films"], ["person"]).select(
        "person", "n_partners", "score"
    )


def _filmographies(cast_members: DataFrame) -> DataFrame:
    """Return each person's film count and a 128-bit fingerprint of their set of films."""
    return cast_members.groupBy("person").agg(
        count("*").alias("n_films"),
        expr("struct(bit_xor(xxhash64(pool, 1)), bit_xor(xxhash64(pool, 2))) AS films"),
    )


def _encode_pool_id(kind: str, id_col: str) -> Column:
    return (col(id_col) * len(POOL_KINDS) + POOL_KINDS.index(kind)).alias("pool")


def _pool_terms(
    nodes: DataFrame, appearances: DataFrame, giant_cast: int
) -> tuple[DataFrame, DataFrame]:
    """Build the pool inputs and coefficients used to sum over neighbours.

    The first DataFrame holds the weight (``n_persons``) that each node adds to a pool. The second
    holds the coefficient (``times``) of a pool's total in each node's sum.
    """
    large_casts, n_large_casts = materialize_with_count(
        appearances.groupBy("pool")
        .count()
        .where(col("count") > giant_cast)
        .select("pool")
    )
    small_cast_members = appearances
    if n_large_casts:
        small_cast_members = materialize(
            salted_join(appearances, large_casts, ["pool"], ["node"], "anti")
        )

    # Every small cast's total includes the node's own people. Correct for this so that the person
    # themself is excluded and the node's other people are counted exactly once.
    repeated_pairs = find_repeated_pairs(
        small_cast_members.selectExpr(
            "pool AS group", "struct(node, n_persons) AS member"
        )
    )
    node_pool = _encode_pool_id("node", "node")
    pool_inputs = [
        appearances.select("node", _encode_pool_id("cast", "pool"), "n_persons"),
        nodes.select("node", node_pool, lit(1)),
    ]
    coefficient_terms = [
        appearances.select(
            "node", _encode_pool_id("cast", "pool"), expr("1L AS times")
        ),
        nodes.select("node", node_pool, col("n_persons") - 1),
        small_cast_members.select("node", node_pool, -col("n_persons")),
        symmetrize_pairs(repeated_pairs).select(
            "first.node",
            _encode_pool_id("node", "second.node"),
            expr("second.n_persons * (1 - n_shared)"),
        ),
    ]
    if n_large_casts:
        grouped_nodes = _group_by_large_casts(
            salted_join(appearances, large_casts, ["pool"], ["node"], "semi")
        )
        pool_inputs.append(
            grouped_nodes.select("node", _encode_pool_id("crowd", "crowd"), "n_persons")
        )
        coefficient_terms += _overcount_corrections(grouped_nodes, small_cast_members)
    coefficients = (
        reduce(DataFrame.union, coefficient_terms).groupBy("node", "pool").sum("times")
    )
    return reduce(DataFrame.union, pool_inputs), coefficients.toDF(
        "node", "pool", "times"
    )


def _group_by_large_casts(large_cast_members: DataFrame) -> DataFrame:
    """Group nodes that appear in exactly the same large casts.

    ``giants`` is a node's sorted array of large casts, and ``crowd`` is the lowest node id with the
    same array.
    """
    casts_per_node = materialize(
        large_cast_members.groupBy("node", "n_persons").agg(
            sort_array(collect_list("pool")).alias("giants")
        )
    )
    group_ids = casts_per_node.groupBy("giants").agg(F.min("node").alias("crowd"))
    return materialize(salted_join(casts_per_node, group_ids, ["giants"], ["node"]))


def _overcount_corrections(
    grouped_nodes: DataFrame, small_cast_members: DataFrame
) -> list[DataFrame]:
    """Return the coefficient terms that cancel overcounting caused by large casts.

    These cover node groups that share several large casts, the node itself, and neighbours that
    share both a large and a small cast.
    """
    repeated_group_pairs = find_repeated_pairs(
        grouped_nodes.where("node = crowd").selectExpr(
            "explode(giants) AS group", "crowd AS member"
        )
    )
    repeated_group_pairs = symmetrize_pairs(repeated_group_pairs).withColumnRenamed(
        "first", "crowd"
    )
    members_in_both = salted_join(
        small_cast_members.drop("n_persons"), grouped_nodes, ["node"], ["pool"]
    ).selectExpr("pool AS group", "struct(node, n_persons, giants) AS member")
    pairs_in_both = count_shared_groups(members_in_both).where(
        "arrays_overlap(first.giants, second.giants)"
    )
    return [
        grouped_nodes.select(
            "node", _encode_pool_id("crowd", "crowd"), 1 - size("giants")
        ),
        salted_join(grouped_nodes, repeated_group_pairs, ["crowd"], ["node"]).select(
            "node", _encode_pool_id("crowd", "second"), 1 - col("n_shared")
        ),
        grouped_nodes.select(
            "node", _encode_pool_id("node", "node"), -col("n_persons")
        ),
        symmetrize_pairs(pairs_in_both).select(
            "first.node",
            _encode_pool_id("node", "second.node"),
            -col("second.n_persons"),
        ),
    ]
