"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their
input columns.
"""

from collections.abc import Callable
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from filmloom.llm.credentials import redact_credentials
from filmloom.llm.decontamination import drop_contaminated
from filmloom.llm.jaccard import drop_near_duplicates
from filmloom.llm.language import drop_unidentified, fit_language_model
from filmloom.llm.packing import split_into_pieces, assign_pieces_to_sequences
from filmloom.llm.queries import END_ID, read_table
from filmloom.llm.tokens import SharedTokenizer
from filmloom.workspace import frees_its_steps, set_local_fallback_dir

set_local_fallback_dir(TemporaryDirectory(prefix="filmloom-"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on 5-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``."""
    return redact_credentials(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each piece a position in a sequence."""
    pieces = split_into_pieces(docs, SharedTokenizer.load(spark, END_ID))
    return assign_pieces_to_sequences(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@frees_its_steps
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


@frees_its_steps
def _apply_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)
