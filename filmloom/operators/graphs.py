"""Iterative graph algorithms on edge lists."""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from filmloom.operators.overlap import symmetrize_pairs
from filmloom.operators.skew import salted_join
from filmloom.session import temporary_settings
from filmloom.workspace import frees_its_steps, materialize, materialize_with_count

CHECKPOINT_INTERVAL = 5


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], n_steps: int
) -> DataFrame:
    """Apply ``step`` to ``state`` ``n_steps`` times. ``step`` must reference its input only once.

    The state is checkpointed every ``CHECKPOINT_INTERVAL`` steps, which bounds both the query plan
    size and the recomputation needed after an executor is lost.
    """
    # Let stages that differ only in their codegen id reuse one compiled, JIT-warmed class.
    with temporary_settings(
        state.sparkSession, {"spark.sql.codegen.useIdInClassName": "false"}
    ):
        for step_batch in batched(range(n_steps), CHECKPOINT_INTERVAL):
            for _ in step_batch:
                state = step(state)
            state = materialize(state)
    return state


@frees_its_steps
def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of the undirected edges (``first``, ``second``).

    The component id is an arbitrary member node. Each iteration merges every node into the
    lowest-ranked of itself and its neighbours and contracts the graph, until no edges remain. Each
    ranking is used for two iterations, which is enough to collapse a star. The first ranking is the
    natural node order and later ones are pseudo-random, so the number of iterations is logarithmic
    in the length of the longest chain.
    """
    parent_mappings, n_edges = [], None
    while n_edges != 0:
        parent_mappings.append(
            materialize(_min_neighbours(links, ranking=len(parent_mappings) // 2))
        )
        links, n_edges = materialize_with_count(
            _contract_edges(links, parent_mappings[-1])
        )

    components = parent_mappings.pop()
    while parent_mappings:
        root_mapping = components.selectExpr("node AS component", "component AS merged")
        components = salted_join(
            parent_mappings.pop(), root_mapping, ["component"], ["node"], "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
        if parent_mappings:
            components = materialize(components)
    return components


def _min_neighbours(links: DataFrame, ranking: int) -> DataFrame:
    first_rank, second_rank = (
        f"struct(if({ranking} = 0, 0, xxhash64({endpoint}, {ranking})) AS hash, {endpoint} AS node)"
        for endpoint in ("first", "second")
    )
    return (
        symmetrize_pairs(links)
        .groupBy(col("first").alias("node"))
        .agg(expr(f"min(least({first_rank}, {second_rank})).node AS component"))
    )


def _contract_edges(links: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("first", "second"), ("second", "first")):
        node_mapping = parents.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        links = salted_join(links, node_mapping, [endpoint], [other_endpoint])
    return (
        links.where("new_first != new_second")
        .select(least("new_first", "new_second"), greatest("new_first", "new_second"))
        .toDF("first", "second")
        .distinct()
    )
