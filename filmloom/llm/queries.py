"""Entry points that run each corpus job with production settings on a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from filmloom.llm.credentials import find_credentials
from filmloom.llm.decontamination import find_leaks
from filmloom.llm.jaccard import SimilarityConfig, jaccard_components
from filmloom.llm.language import fit_language_model, identify_languages
from filmloom.llm.licenses import find_licenses, strictest_category
from filmloom.llm.packing import split_into_pieces, assign_pieces_to_sequences
from filmloom.llm.quality import fit_log_ratios, fit_rules, evaluate_quality
from filmloom.llm.repeats import remove_repeated_spans
from filmloom.llm.shards import read_shards, write_shards
from filmloom.llm.tokens import SharedTokenizer
from filmloom.workspace import new_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
END_ID = 2
END_OF_TEXT_ID = 50256
SHUFFLE_KEY = "epoch-1"
STRONG_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards, then read back every record with a token checksum."""
    shard_dir = new_scratch_path(spark, "shards")
    tokenizer = SharedTokenizer.load(spark, END_OF_TEXT_ID)
    write_shards(
        read_table(spark, data_dir, "documents"), shard_dir, tokenizer, SHUFFLE_KEY
    )
    return (
        read_shards(spark, shard_dir).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and max containment."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    containments = "transform(leaks, leak -> leak.n_shared / leak.n_shingles)"
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS item_ids",
        f"coalesce(array_max({containments}), 0) AS containment",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, SimilarityConfig(shingle_words=4, percent=85))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter.

    The filter is fitted on documents labeled high-quality and not toxic. However, ``kept`` does
    not screen for toxicity: a well-written toxic document scores about as high as any good one.
    """
    docs = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )
    log_ratios = fit_log_ratios(docs, trusted)
    return evaluate_quality(docs, log_ratios, fit_rules(docs, trusted, log_ratios))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for ``STRONG_KINDS``."""
    spans = col("spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans_col: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans_col, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        size(F.filter(spans, lambda span: span["linked"]))
        .cast("bigint")
        .alias("n_linked"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and its placement in a 1,024-token sequence."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, SharedTokenizer.load(spark, END_ID))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, most restrictive category and match spans."""
    spans_sql = "transform(matches, match -> concat_ws(':', match.license, match.start, match.end))"
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        expr("bigint(size(matches)) AS n_matches"),
        expr(
            "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses"
        ),
        strictest_category(col("matches")).alias("category"),
        expr("coalesce(array_max(matches.dice), 0) AS dice"),
        expr(f"array_join({spans_sql}, ',') AS spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using prototypes fitted with a one-third holdout."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
