"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Deduplicate identical shingle sets, so exact duplicates are processed as one row.
2. Prune sets that have too many unique shingles to reach the similarity threshold.
3. Group similar sets into a *family*, and partition each family into trees of bounded size.
4. Compare every tree of a large family with the family's first tree. Sets that reach the same set
   there are connected and are not compared again, so a large near-duplicate cluster takes one pass.
5. Pair the remaining trees by length and prefix filtering: their size ranges must be compatible and
   they must share one of their sets' rarest shingles, which holds whenever two of those sets link.
6. Traverse each tree pair in one task, emitting link counts and a spanning forest, not every link.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from filmloom.llm.batches import map_arrow_batches, map_texts
from filmloom.llm.ragged import Ragged
from filmloom.llm.signature_trees import min_reachable_ids, similar_pairs
from filmloom.llm.words import ASCII_LOWERCASE_TABLE, Words, shingle_sets
from filmloom.operators.graphs import connected_components
from filmloom.operators.ordering import dedup_keep_first
from filmloom.operators.skew import salted_join
from filmloom.workspace import (
    frees_its_steps,
    materialize,
    materialize_with_count,
    release,
)

SETS_PER_TREE = 512
SHINGLES_PER_SET = 512
PROBE_MARGIN = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold: documents link if ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words never link.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle hashes in ascending order."""
        return shingle_sets(
            Words.split(texts, ASCII_LOWERCASE_TABLE).hashes(), self.shingle_words
        )


@frees_its_steps
def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    tree_sets: int = SETS_PER_TREE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Duplicate rows are
    treated like any other duplicates. Rows with null ids link as usual, but ``component_id`` is
    null only if every id in the component is. ``tree_sets`` bounds the size of one traversal and
    does not affect the result.

    ``count_links`` adds ``n_links``, the number of other rows that a row links to. This skips step
    4 of the module docstring, so the cost is quadratic in the size of a near-duplicate cluster.
    """
    assignments = _assign_components(docs, similarity, count_links, tree_sets)
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        *["coalesce(n_links, 0) AS n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties, including components whose ids are all null, are broken by a hash of the row.
    Rows without words are kept, apart from duplicates with the same id and text.
    """
    keyed_docs = docs.select(_row_key().alias("row_key"), struct("*").alias("row"))
    non_text_cols = [col("row")[name] for name in docs.columns if name != "text"]
    keyed_docs = dedup_keep_first(
        keyed_docs, ["row_key"], [xxhash64(to_json(struct(*non_text_cols)))]
    )
    return keyed_docs.join(
        _select_representatives(docs, similarity), "row_key", "semi"
    ).select("row.*")


@frees_its_steps
def _select_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    assignments = _assign_components(docs, similarity, False, SETS_PER_TREE)
    representatives = assignments.where("leader IS NULL OR leader.row_key = row_key")
    return representatives.select("row_key").distinct()


def _row_key() -> Column:
    """Build a join key that distinguishes rows sharing an id. The struct makes it null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool, tree_sets: int
) -> DataFrame:
    """Return each row with its component's ``leader``, which is null if the row has no links."""
    texts = docs.select("doc_id", "text", _row_key().alias("row_key"))
    row_fingerprints, sets = _screen_candidates(texts, similarity)
    members = _keep_shared_shingles(
        _attach_shingles(texts, sets.where("may_link"), similarity), similarity
    )
    links = _find_links(members, similarity.percent, count_links, tree_sets)
    release(members)
    return salted_join(
        row_fingerprints,
        _assign_set_components(sets, links),
        ["fingerprint"],
        ["row_key"],
        "left",
    )


def _screen_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and the distinct sets, each with a ``may_link`` flag."""
    row_sketches = materialize(_compute_sketches(texts, similarity))
    row_fingerprints, set_sketches = map(
        materialize, (row_sketches.drop("probes"), _deduplicate_sets(row_sketches))
    )
    release(row_sketches)
    sets = materialize(_flag_link_candidates(set_sketches, similarity.percent))
    release(set_sketches)
    return row_fingerprints, sets


def _compute_fingerprints(sets: Ragged) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set size, fingerprint and ``probes`` (shingles sampled by lowest hash).

    The sampling fraction is somewhat above the largest fraction of unique shingles in a linked set.
    """
    sample_fraction = PROBE_MARGIN * (100 - similarity.percent) / 100
    max_probe_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        sets = similarity.sets(batch["text"])
        return (
            sets.sizes,
            _compute_fingerprints(sets),
            sets.where(sets.values <= max_probe_hash).to_lists(),
        )

    schema = "n_shingles long, fingerprint binary, probes array<long>"
    return map_texts(texts, sketch_batch, schema, ["doc_id", "row_key"])


def _deduplicate_sets(row_sketches: DataFrame) -> DataFrame:
    """Return one row per distinct set, with the smallest-id row (nulls last) as its ``leader``."""
    return (
        row_sketches.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS leader"),
            count("*").alias("copies"),
            first("probes").alias("probes"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _flag_link_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``may_link``, which is false if a set has too many unique probes to meet the threshold."""
    unique_probe_counts = (
        sets.select("set_id", explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("n_sets"))
        .where("n_sets = 1")
        .groupBy("set_id")
        .agg(count("*").alias("n_private"))
    )
    may_link = expr(
        f"100 * (n_shingles - coalesce(n_private, 0)) >= {percent} * n_shingles"
    )
    flagged_sets = (
        sets.drop("probes")
        .join(unique_probe_counts, "set_id", "left")
        .withColumn("may_link", may_link)
    )
    return flagged_sets.drop("n_private")


def _attach_shingles(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each set's full ``shingles`` array, recomputed from its leader's text."""

    def shingle_batch(batch: pa.RecordBatch) -> Sequence:
        batch_sets = similarity.sets(batch["text"])
        return _compute_fingerprints(batch_sets), batch_sets.to_lists()

    sets = sets.select(
        "set_id", "n_shingles", "copies", "fingerprint", "leader.row_key"
    )
    leader_texts = dedup_keep_first(texts, ["row_key"], ["doc_id"]).join(
        sets, "row_key"
    )
    return (
        map_texts(
            leader_texts,
            shingle_batch,
            "found binary, shingles array<long>",
            sets.columns,
        )
        .where("found = fingerprint")
        .select("set_id", "n_shingles", "copies", "shingles")
    )


@frees_its_steps
def _keep_shared_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep only ``shingles`` that occur in multiple sets, rarest first, and assign a ``family``.

    Near duplicates share most of their shingles, so those shingles have similar frequencies. The
    minimum hash among the median-frequency shingles therefore tends to be the same for all of them.
    """
    sets = materialize(sets)
    exploded_shingles = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = materialize(
        exploded_shingles.groupBy("shingle")
        .count()
        .where("count > 1")
        .selectExpr("shingle", "int(log2(count)) AS frequency")
    )
    ranked_shingles = (
        salted_join(exploded_shingles, frequencies, ["shingle"], ["set_id"])
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(struct(frequency, shingle))) AS ranked"))
    )
    first_median_pos = (
        "int(array_position(ranked.frequency, ranked[size(ranked) DIV 2].frequency))"
    )
    return (
        ranked_shingles.join(sets.drop("shingles"), "set_id")
        .where(f"100L * size(ranked) >= {similarity.percent} * n_shingles")
        .selectExpr(
            "set_id",
            "n_shingles",
            "copies",
            "ranked.shingle AS shingles",
            f"element_at(ranked, {first_median_pos}).shingle AS family",
        )
    )


@frees_its_steps
def _find_links(
    members: DataFrame, percent: int, count_links: bool, tree_sets: int
) -> DataFrame:
    """Return edges that span every component, in the output schema of :func:`_traverse`."""
    partitioned, n_large_families = _partition_into_trees(members, tree_sets)
    if count_links or not n_large_families:
        return _traverse(
            _build_tree_pairs(partitioned.withColumn("unit", col("tree")), percent),
            percent,
        )
    preconnected = _find_preconnected_sets(
        partitioned.where("n_trees > 1"), percent, tree_sets
    )
    regrouped = members.join(preconnected, "set_id", "left").withColumn(
        "family", expr("if(lowest IS NULL, family, xxhash64(lowest))")
    )
    partitioned, _ = _partition_into_trees(materialize(regrouped), tree_sets)
    partitioned = partitioned.withColumn(
        "unit", expr("if(lowest IS NULL, tree, family)")
    )
    return _traverse(_build_tree_pairs(partitioned, percent), percent).unionByName(
        preconnected
    )


def _partition_into_trees(members: DataFrame, tree_sets: int) -> tuple[DataFrame, int]:
    """Hash-partition each family by adding ``part`` and ``tree``, and count multi-tree families."""
    weighted_size = f"sum(greatest(size(shingles) / {SHINGLES_PER_SET}, 1))"
    large_families, n_large_families = materialize_with_count(
        members.groupBy("family")
        .agg(expr(f"ceil({weighted_size} / {tree_sets}) AS n_trees"))
        .where("n_trees > 1")
    )
    partitioned = (
        salted_join(members, large_families, ["family"], ["set_id"], "left")
        .withColumn("part", expr("pmod(xxhash64(set_id), coalesce(n_trees, 1))"))
        .withColumn("tree", xxhash64("family", "part"))
    )
    return partitioned, n_large_families


def _collect_leaves() -> Column:
    return expr(
        "sort_array(collect_list(struct(n_shingles, set_id, copies, shingles)))"
    )


@frees_its_steps
def _find_preconnected_sets(
    dealt: DataFrame, percent: int, tree_sets: int
) -> DataFrame:
    """Find large groups of sets that reach the same ``lowest`` set in their family's first tree."""
    # Bitwise NOT makes the first tree's ids negative, so they are the minimum in any traversal.
    first_trees = dealt.where("part = 0").withColumn("set_id", bitwise_not("set_id"))
    first_trees = materialize(
        first_trees.groupBy("family").agg(_collect_leaves().alias("right"))
    )
    trees = materialize(
        dealt.groupBy("family", "part").agg(_collect_leaves().alias("left"))
    )
    tree_pairs = salted_join(trees, first_trees, ["family"], ["part"]).select(
        "left", "right"
    )
    links = materialize(
        _traverse(tree_pairs, percent)
        .where("set_id >= 0")
        .withColumn("lowest", bitwise_not("lowest"))
    )
    large_groups = (
        links.groupBy("lowest").count().where(col("count") > tree_sets // 4 + 1)
    )
    return salted_join(
        links, large_groups.select("lowest"), ["lowest"], ["set_id"], "semi"
    )


def _build_tree_pairs(dealt: DataFrame, percent: int) -> DataFrame:
    """Return the ``left`` and ``right`` sets of each candidate tree pair.

    ``right`` is null when a tree is compared with itself. A ``unit`` is either a single tree or
    all the trees whose sets are already known to be connected.
    """
    trees = materialize(
        dealt.groupBy("unit", "tree").agg(_collect_leaves().alias("sets"))
    )
    # Prefix filter: the rarest shingle shared by two linked sets must be in both of their prefixes.
    prefix_length = f"int(size(shingles) - ({percent} * n_shingles + 99) DIV 100 + 1)"
    prefix_index = (
        dealt.selectExpr(
            "unit",
            "n_shingles",
            f"explode(slice(shingles, 1, {prefix_length})) AS rare",
        )
        .groupBy("rare", "unit")
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
    )
    unit_trees = trees.select("unit", "tree")
    candidate_pairs = (
        prefix_index.alias("a")
        .join(prefix_index.alias("b"), "rare")
        .where("a.unit < b.unit")
        .where(f"100 * a.largest >= {percent} * b.smallest")
        .where(f"100 * b.largest >= {percent} * a.smallest")
        .selectExpr("a.unit AS left_unit", "b.unit AS right_unit")
        .distinct()
        .join(unit_trees.toDF("left_unit", "left_tree"), "left_unit")
        .join(unit_trees.toDF("right_unit", "right_tree"), "right_unit")
    )
    self_join_trees = trees.where("unit = tree AND size(sets) > 1")
    return (
        candidate_pairs.join(
            trees.selectExpr("tree AS left_tree", "sets AS left"), "left_tree"
        )
        .join(trees.selectExpr("tree AS right_tree", "sets AS right"), "right_tree")
        .unionByName(
            self_join_trees.selectExpr("tree AS left_tree", "sets AS left"), True
        )
        .repartition("left_tree", "right_tree")
        .select("left", "right")
    )


def _traverse(tree_pairs: DataFrame, percent: int) -> DataFrame:
    """Return ``n_links`` and the ``lowest`` reachable set id for each linked set in each tree pair."""

    def unpack_tree(
        tree: pa.ListScalar,
    ) -> tuple[Ragged, np.ndarray, np.ndarray, np.ndarray]:
        sizes, ids, copies, shingles = tree.values.flatten()
        return (
            Ragged.from_lists(shingles),
            sizes.to_numpy(),
            ids.to_numpy(),
            copies.to_numpy(),
        )

    def compare_trees(
        left_tree: pa.ListScalar, right_tree: pa.ListScalar
    ) -> Iterator[np.ndarray]:
        *left, left_ids, left_copies = unpack_tree(left_tree)
        *right, right_ids, right_copies = unpack_tree(
            right_tree if right_tree.is_valid else left_tree
        )
        adjacency = similar_pairs(*left, *right, percent)
        left_min_ids, right_min_ids = min_reachable_ids(adjacency, left_ids, right_ids)
        if right_tree.is_valid:
            yield np.stack([right_ids, right_min_ids, left_copies @ adjacency])
        else:
            np.fill_diagonal(adjacency, False)
        yield np.stack([left_ids, left_min_ids, adjacency @ right_copies])

    def traverse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in filter(len, batches):
            results = np.hstack(
                [
                    result
                    for pair in zip(*batch.columns)
                    for result in compare_trees(*pair)
                ]
            )
            yield results[:, results[2] > 0]

    return map_arrow_batches(
        tree_pairs, traverse_partition, "set_id long, lowest long, n_links long"
    )


def _assign_set_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``fingerprint``, ``n_links`` and the component ``leader`` for sets with linked rows."""
    edges = links.where("set_id != lowest").selectExpr(
        "set_id AS first", "lowest AS second"
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    linked_sets = materialize(
        sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .join(components, "set_id", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint",
            "leader",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component, set_id) AS component",
        )
    )
    leaders = linked_sets.groupBy("component").agg(F.min("leader").alias("leader"))
    assignments = salted_join(
        linked_sets.drop("leader"), leaders, ["component"], ["fingerprint"]
    )
    return materialize(assignments.drop("component"))
