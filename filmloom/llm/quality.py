"""Heuristic quality rules and a likelihood-ratio filter, using only built-in Spark functions.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets models trusted
documents and another models the whole corpus. A document's score is the mean log-likelihood ratio
of its n-grams under the two models. The score threshold is derived from the trusted documents'
scores. Texts are deduplicated when fitting both the models and the threshold, so the number of
duplicates does not affect which documents are kept.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    expr,
    getbit,
    greatest,
    inline,
    lit,
    percentile,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from filmloom.functions.names import typed_lit, quoted

N_BUCKETS = 2**16
MAX_TRUSTED_DOCS = 100_000
# Store weights as fixed-point integers (millionths) so that sums are order-independent.
WEIGHT_SCALE = 10**6
LOW_QUANTILE = 0.05
# Trusted documents are scored in-sample, so unseen good documents score lower.
SCORE_MARGIN = 0.1
BITMAP_WORDS = 2**16

WHITESPACE_CHARS = r"\\x20\\x09-\\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]"
WORDS_SQL = f"array_remove(split(coalesce(text, ''), '[{WHITESPACE_CHARS}]+'), '')"
LINES_SQL = f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE '[^{WHITESPACE_CHARS}]')"


@dataclass(frozen=True)
class QualityRules:
    """Length, repetition and score thresholds that a document must meet to be kept.

    Scores are corpus-dependent; use :func:`fit_rules` to calibrate ``min_score``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -SCORE_MARGIN


def _sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _ngrams_sql(hashes: str) -> str:
    next_words = f"slice({hashes}, 2, size({hashes}))"
    return f"concat({hashes}, transform({next_words}, (word, i) -> xxhash64({hashes}[i], word)))"


def _repeated_word_count_sql(hashes: str) -> str:
    """Build SQL that counts the words covered by repeated trigrams, detected by sorting.

    Integers sort much faster than structs, so each trigram is first packed into one integer: a
    32-bit hash and a 32-bit position. Only trigrams whose truncated hashes collide are sorted
    again by their full hash.
    """
    trigram_hash = f"xxhash64({hashes}[i], {hashes}[i + 1], {hashes}[i + 2])"
    packed = f"transform(slice({hashes}, 3, size({hashes})), (_, i) -> shiftleft({trigram_hash}, 32) | i)"
    candidates = """filter(packed, (one, i) ->
        shiftright(one ^ get(packed, i - 1), 32) = 0
        OR shiftright(one ^ get(packed, i + 1), 32) = 0)"""
    starts = f"transform({candidates}, one -> int(one & {2**31 - 1}))"
    starts = _sql_let("packed", f"sort_array({packed})", starts)
    windows = f"sort_array(transform({starts}, i -> struct({trigram_hash} AS name, i AS start)))"
    repeated = """filter(windows, (window, i) ->
        window.name = get(windows, i - 1).name OR window.name = get(windows, i + 1).name)"""
    newly_covered = (
        "zip_with(starts, slice(starts, 2, size(starts)), (a, b) -> least(b - a, 3))"
    )
    return _sql_let(
        "starts",
        _sql_let("windows", windows, f"sort_array({repeated}.start)"),
        f"aggregate({newly_covered}, 0L, (total, n) -> total + n)",
    )


def _might_contain(hash_col: Column, hashes_df: DataFrame) -> Column:
    """Test membership in ``hashes_df.hash`` using a fixed-size bitmap; allows false positives."""

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), BITMAP_WORDS)

    bitmask = expr("bit_or(shiftleft(1L, int(hash & 63)))")
    masks_by_index = dict(
        hashes_df.groupBy(word_index(col("hash"))).agg(bitmask).collect()
    )
    bitmap = typed_lit(
        [masks_by_index.get(n, 0) for n in range(BITMAP_WORDS)], "array<bigint>"
    )
    return (
        getbit(bitmap[word_index(hash_col)], hash_col.bitwiseAND(63).cast("int")) == 1
    )


def _deduplicate_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, setting ``in_target`` if any duplicate is in ``target``.

    Only texts that may be duplicates are shuffled.
    """
    text_hash = xxhash64("text")
    duplicate_hashes = docs.groupBy(text_hash.alias("hash")).count().where("count > 1")
    maybe_duplicate = _might_contain(text_hash, duplicate_hashes)
    flagged = (
        docs.select("doc_id", "text")
        .join(broadcast(target), "doc_id", "left")
        .drop("doc_id")
    )
    deduplicated = (
        flagged.where(maybe_duplicate)
        .groupBy("text")
        .agg(F.max("in_target").alias("in_target"))
    )
    return flagged.where(~maybe_duplicate).unionByName(deduplicated)


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = N_BUCKETS,
    max_trusted: int = MAX_TRUSTED_DOCS,
) -> list[int]:
    """Estimate each bucket's log-likelihood ratio, in millionths, from the distinct texts.

    ``trusted`` holds the IDs of high-quality documents. The ``max_trusted`` IDs with the lowest
    hashes form the target sample, which bounds the broadcast size. Each target count is shrunk by
    up to one standard error toward its expected value under the corpus distribution; otherwise,
    sampling noise would penalize every document outside a small target sample. All ratios are zero
    if there are no trusted documents.
    """
    trusted_ids = trusted.select("doc_id").dropna().distinct()
    # Prefilter by hash range, oversampling a few times, to keep the final sort small.
    sample_fraction = (4 * max_trusted + 100) / max(trusted_ids.count(), 1)
    target = (
        trusted_ids.where(xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("in_target", lit(True))
    )
    hashes = f"transform({WORDS_SQL}, word -> xxhash64(word))"
    ngrams = _sql_let("hashes", hashes, _ngrams_sql("hashes"))
    counts = (
        _deduplicate_texts(docs, target)
        .selectExpr("in_target", f"explode({ngrams}) AS ngram")
        .groupBy(pmod("ngram", n_buckets))
        .agg(count("*"), count("in_target"))
        .collect()
    )
    n_corpus, n_target = (sum(row[column] for row in counts) for column in (1, 2))
    weights = [0] * n_buckets
    for bucket, corpus_count, target_count in counts:
        expected = corpus_count * n_target / n_corpus
        std_error = math.sqrt(expected)
        shrunk_count = min(
            max(expected, target_count - std_error), target_count + std_error
        )
        weights[bucket] = round(
            WEIGHT_SCALE * math.log((shrunk_count + 1) / (expected + 1))
        )
    return weights


def fit_rules(
    docs: DataFrame,
    trusted: DataFrame,
    log_ratios: Sequence[int],
    rules: QualityRules = QualityRules(),
) -> QualityRules:
    """Return ``rules`` with ``min_score`` set to a low quantile of trusted scores minus a margin.

    Each distinct trusted text that passes the other rules counts once. If there are none,
    ``rules`` is returned unchanged.
    """
    trusted_ids = (
        trusted.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
        .dropna()
        .distinct()
    )
    id_hash = xxhash64("doc_id")
    candidates = docs.where(
        _might_contain(id_hash, trusted_ids.select(id_hash.alias("hash")))
    )
    candidates = candidates.select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    scores = (
        evaluate_quality(candidates, log_ratios, rules, ["doc_id", "text_hash"])
        .where("NOT base_failed")
        .join(trusted_ids, "doc_id")
        .select("text_hash", "score")
        .distinct()
    )
    # Round to bound the number of distinct values the percentile aggregate holds in memory.
    quantile = scores.agg(percentile(F.round("score", 4), LOW_QUANTILE)).first()[0]
    return (
        rules if quantile is None else replace(rules, min_score=quantile - SCORE_MARGIN)
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[int],
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics and apply ``rules`` to each row, without a shuffle.

    Words are split on ASCII whitespace. Returns the columns in ``keep``, followed by:

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once;
    - ``base_failed``: whether the document is too short or too repetitive;
    - ``kept``: whether it passes those rules and ``score`` is at least ``rules.min_score``;
    - ``score``: the mean log-likelihood ratio of its n-grams.

    Null or empty texts get zero counts and a score of 0. Duplicate rows and null IDs are preserved,
    and the new columns replace any with the same names in ``keep``.
    """
    metrics_sql = f"""struct(
        bigint(size(words)) AS n_words,
        bigint(length(array_join(words, ''))) AS word_chars,
        bigint(regexp_count(coalesce(text, ''), '{SYMBOL_PATTERN}')) AS n_symbols,
        {_sql_let("lines", LINES_SQL, "bigint(size(lines) - size(array_distinct(lines)))")} AS n_dup_lines,
        {_repeated_word_count_sql("hashes")} AS n_repeat_words,
        {_ngrams_sql("hashes")} AS ngrams)"""
    metrics_sql = _sql_let(
        "hashes", "transform(words, word -> xxhash64(word))", metrics_sql
    )
    # Use a generator so the optimizer does not duplicate the expression at every use of a metric.
    metrics_df = docs.select(
        struct(*map(quoted, keep)).alias("carried"),
        inline(array(expr(_sql_let("words", WORDS_SQL, metrics_sql)))),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    scored_df = metrics_df.withColumns(
        {
            "base_failed": (n_words < rules.min_words)
            | (100 * n_repeat_words > rules.max_repeat_percent * n_words),
            "score": _mean_weight(col("ngrams"), log_ratios),
        }
    ).withColumn("kept", ~col("base_failed") & (col("score") >= rules.min_score))
    new_cols = [*metrics_df.columns[1:-1], "base_failed", "kept", "score"]
    passthrough_cols = [
        col("carried")[name].alias(name)
        for name in keep
        if name.lower() not in new_cols
    ]
    return scored_df.select(*passthrough_cols, *new_cols)


def _mean_weight(ngrams: Column, log_ratios: Sequence[int]) -> Column:
    weights = typed_lit(list(log_ratios), "array<bigint>")

    def add_weight(acc: Column, ngram: Column) -> Column:
        return acc + weights[pmod(ngram, len(log_ratios))]

    total = aggregate(ngrams, lit(0).cast("bigint"), add_weight)
    return total / greatest(size(ngrams), lit(1)) / WEIGHT_SCALE
