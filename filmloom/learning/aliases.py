"""Suggest which unlisted page keys are aliases of a known field or hold alternate titles.

Aliases of the same field tend to have similar names and values, and rarely co-occur on a page.
Alternate-title keys tend to have similar value formats and frequencies. Feature weights for each
case are learned from the manually curated key lists. Each key is compared with its *anchors*: all
listed keys, plus every more frequent key with a similar name, however rare both are.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    lower,
    map_filter,
    monotonically_increasing_id,
    regexp_replace,
    size,
    transform_values,
    when,
    xxhash64,
    zeroifnull,
)

from filmloom.functions.cells import cell_to_string_array
from filmloom.functions.names import typed_lit
from filmloom.operators.ordering import dedup_keep_first
from filmloom.operators.records import filter_by_keys
from filmloom.operators.similarity import jaccard, similar_texts, trigrams
from filmloom.operators.skew import salted_join
from filmloom.plans.pages import (
    ALTERNATE_TITLE_KEYS,
    REQUIRED_FIELDS,
    SERIES_KEY,
    get_source_keys,
    extract_title_id,
)
from filmloom.workspace import frees_its_steps, materialize, materialize_with_count

MIN_NAME_SIMILARITY = 0.3
MIN_EVIDENCE_PAGES = 5
FIT_ITERATIONS = 2_000
SIMILARITY_FEATURES = (
    "name_similarity",
    "value_similarity",
    "shape_similarity",
    "size_similarity",
    "exclusivity",
)
TITLES_FIELD = "alt_titles"
FIELD_BY_KNOWN_KEY = {
    **{key: field for field in REQUIRED_FIELDS for key in get_source_keys(field)},
    **dict.fromkeys(ALTERNATE_TITLE_KEYS, TITLES_FIELD),
}
# Regex replacements that reduce a value to its shape (format pattern), one symbol per run.
SHAPE_SYMBOLS = {"[a-z]+": "a", "[A-Z]+": "A", "[0-9]+": "9", r"[^\p{ASCII}]+": "x"}


@frees_its_steps
def suggest_key_aliases(
    records: DataFrame, listed_field: Mapping[str, str] = FIELD_BY_KNOWN_KEY
) -> DataFrame:
    """Return the most likely field for each unlisted key that holds text on a film page.

    ``closest_key`` is the best-matching key, and ``suggested_field`` is that key's field.
    ``score`` ranges from 0 to 1, and ``recommended`` flags suggestions worth reviewing. Shape and
    size similarity are unreliable for keys on fewer than ``MIN_EVIDENCE_PAGES`` pages, so those
    keys must also share a value with their match to be recommended.
    """
    field_lookup = typed_lit(dict(listed_field), "map<string,string>")
    # Keys on person or series pages never co-occur with film keys, so they would look like aliases.
    films = filter_by_keys(records, none_of=[SERIES_KEY]).where(
        extract_title_id().isNotNull()
    )
    pairs = materialize(
        _compute_anchor_features(films, list(listed_field)).withColumns(
            {
                "key_field": field_lookup[col("key")],
                "anchor_field": field_lookup[col("anchor")],
            }
        )
    )
    # Safe to collect: at most one row per pair of listed keys.
    examples = pairs.dropna(subset=["key_field", "anchor_field"]).collect()
    title_score = _fit_score_expr(
        [row for row in examples if row.anchor_field == TITLES_FIELD]
    )
    alias_score = _fit_score_expr(
        [row for row in examples if row.anchor_field != TITLES_FIELD]
    )
    score = when(col("anchor_field") == TITLES_FIELD, title_score).otherwise(
        alias_score
    )

    # Scale by shape similarity so that other features cannot offset a mismatch in value format.
    candidates = pairs.where("key_field IS NULL").withColumn(
        "score", F.round(score * col("shape_similarity"), 6)
    )
    return dedup_keep_first(candidates, ["key"], [desc("score"), "anchor"]).selectExpr(
        "key AS page_key",
        "n_pages",
        "coalesce(anchor_field, anchor) AS suggested_field",
        "anchor AS closest_key",
        *SIMILARITY_FEATURES,
        "score",
        f"score >= 0.5 AND (value_similarity > 0 OR n_pages >= {MIN_EVIDENCE_PAGES}) AS recommended",
    )


def _fit_score_expr(examples: Sequence[Row]) -> Column:
    """Fit a logistic regression with non-negative weights and return its scoring expression.

    The weights are initialized equally and stay unchanged unless the examples cover both classes.
    """
    labels = np.array(
        [row.key_field == row.anchor_field for row in examples], dtype=float
    )
    features = np.array(
        [[row[name] for name in SIMILARITY_FEATURES] for row in examples]
    )
    weights, bias = np.full(len(SIMILARITY_FEATURES), 3.0), -10.0
    if len(set(labels)) == 2:
        for _ in range(FIT_ITERATIONS):
            error = 1 / (1 + np.exp(-features @ weights - bias)) - labels
            weights = np.maximum(weights - 4 * features.T @ error / len(error), 0)
            bias -= 4 * error.mean()
    terms = (
        col(name) * weight
        for name, weight in zip(SIMILARITY_FEATURES, weights.tolist())
    )
    return 1 / (1 + exp(-sum(terms, float(bias))))


def _compute_anchor_features(
    records: DataFrame, listed_keys: Sequence[str]
) -> DataFrame:
    """Compute ``SIMILARITY_FEATURES`` for each ``key`` and ``anchor`` that share a value shape."""
    texts = transform_values("record", lambda _, cell: cell_to_string_array(cell))
    texts = map_filter(texts, lambda _, strings: size(strings) > 0)
    pages, total_pages = materialize_with_count(
        records.select(
            monotonically_increasing_id().alias("page"), texts.alias("texts")
        )
    )
    cells = pages.select("page", explode("texts").alias("key", "strings"))
    key_counts = materialize(cells.groupBy("key").agg(count("*").alias("n_pages")))

    pairs = materialize(
        _overlaps(
            _build_key_profiles(cells),
            listed_keys,
            _find_similar_keys(key_counts, listed_keys),
        )
    )
    pairs = salted_join(
        pairs, key_counts.toDF("anchor", "n_anchor"), ["anchor"], ["key"]
    )
    expected_cooccurrences = col("n_pages") / total_pages * col("n_anchor")
    observed_cooccurrences = expr(
        "round(page_similarity * sqrt(n_pages) * sqrt(n_anchor))"
    )
    exclusivity = 1 - (observed_cooccurrences + 1) / (expected_cooccurrences + 1)
    name_similarity = jaccard(
        trigrams(_normalize_key("key")), trigrams(_normalize_key("anchor"))
    )
    return (
        pairs.where("shape_similarity > 0")
        .join(key_counts, "key")
        .withColumns(
            {
                "name_similarity": zeroifnull(name_similarity),
                "size_similarity": expr(
                    "least(n_pages, n_anchor) / greatest(n_pages, n_anchor)"
                ),
                "exclusivity": greatest(exclusivity, lit(0.0)),
            }
        )
    )


def _normalize_key(key_col: str) -> Column:
    return concat(
        lit("  "), regexp_replace(lower(key_col), r"\(s\)|\bby\b|[^\p{L}\p{N}]", "")
    )


def _find_similar_keys(key_counts: DataFrame, listed_keys: Sequence[str]) -> DataFrame:
    """Pair each unlisted ``key`` with every more frequent, similarly named unlisted ``anchor``."""
    unlisted = key_counts.where(~col("key").isin(*listed_keys)).select(
        "key", "n_pages", lit(0).alias("block"), _normalize_key("key").alias("text")
    )
    return (
        similar_texts(unlisted, unlisted, MIN_NAME_SIMILARITY)
        .join(unlisted.selectExpr("key", "n_pages", "text AS left_text"), "left_text")
        .join(unlisted.toDF("anchor", "n_anchor", "block", "right_text"), "right_text")
        .where("n_anchor > n_pages OR n_anchor = n_pages AND anchor < key")
        .select("key", "anchor")
    )


def _build_key_profiles(cells: DataFrame) -> DataFrame:
    """Build each key's value, shape and page distributions, as square roots of item proportions."""
    shape = col("value")
    for pattern, symbol in SHAPE_SYMBOLS.items():
        shape = regexp_replace(shape, pattern, symbol)
    counts = materialize(
        cells.select("key", explode("strings").alias("value"))
        .withColumn("shape", shape)
        .unpivot("key", ["value", "shape"], "aspect", "text")
        .groupBy("key", "aspect", xxhash64("text").alias("item"))
        .count()
        .union(cells.selectExpr("key", "'page'", "page", "1"))
    )
    totals = materialize(
        counts.groupBy("key", "aspect").agg(F.sum("count").alias("total"))
    )
    return materialize(
        salted_join(counts, totals, ["key", "aspect"], ["item"]).selectExpr(
            "key", "aspect", "item", "sqrt(count / total) AS weight"
        )
    )


def _overlaps(
    profiles: DataFrame, listed_keys: Sequence[str], similar_keys: DataFrame
) -> DataFrame:
    """Compute value, shape and page Bhattacharyya coefficients (0 to 1) per key and anchor."""
    anchor_profiles = profiles.toDF("anchor", "aspect", "item", "anchor_weight")
    listed_matches = salted_join(
        profiles,
        anchor_profiles.where(col("anchor").isin(*listed_keys)),
        ["aspect", "item"],
        ["key"],
    )
    similar_key_matches = salted_join(
        profiles, materialize(similar_keys), ["key"], ["item"]
    ).join(anchor_profiles, ["anchor", "aspect", "item"])
    similarity_exprs = (
        expr(
            f"least(sum(if(aspect = '{aspect}', weight * anchor_weight, 0)), 1)"
        ).alias(f"{aspect}_similarity")
        for aspect in ("value", "shape", "page")
    )
    return (
        listed_matches.unionByName(similar_key_matches)
        .where("key != anchor")
        .groupBy("key", "anchor")
        .agg(*similarity_exprs)
    )
