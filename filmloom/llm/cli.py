"""Inspect and clean a text corpus, and turn it into training data. Tables are Parquet."""

import argparse
from collections.abc import Callable, Sequence
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from filmloom.llm import queries
from filmloom.llm.chat import format_conversations
from filmloom.llm.credentials import redact_credentials
from filmloom.llm.decontamination import drop_contaminated
from filmloom.llm.jaccard import SimilarityConfig, drop_near_duplicates
from filmloom.llm.packing import (
    SEQUENCE_CAPACITY,
    split_into_pieces,
    assemble_sequences,
    assign_pieces_to_sequences,
)
from filmloom.llm.shards import write_shards
from filmloom.llm.tokens import SharedTokenizer
from filmloom.session import build_session
from filmloom.workspace import set_local_fallback_dir, scratch_scope

REPORTS = {
    "languages": queries.document_languages,
    "quality": queries.quality_verdicts,
    "near-duplicates": queries.near_duplicate_components,
    "repeats": queries.repeated_passages,
    "leaks": queries.benchmark_leaks,
    "secrets": queries.credential_spans,
    "licenses": queries.document_licenses,
}


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one row of findings per document. The input is a folder of tables."""
    REPORTS[options.kind](spark, options.input).write.parquet(options.output)


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop near duplicates and documents that hold benchmark items, and redact secrets."""
    similarity_config = SimilarityConfig(options.shingle_words, options.percent)
    docs = drop_near_duplicates(spark.read.parquet(options.input), similarity_config)
    if options.benchmark:
        docs = drop_contaminated(docs, spark.read.parquet(options.benchmark))
    redact_credentials(docs).write.parquet(options.output)


def _chat(spark: SparkSession, options: argparse.Namespace) -> None:
    """Format a table of turns as conversations with a loss mask."""
    turns = spark.read.parquet(options.input)
    format_conversations(turns, trained_roles=options.trained_roles).write.parquet(
        options.output
    )


def _pack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pack documents into as few token sequences as possible, one row each."""
    tokenizer = SharedTokenizer.load(spark, options.end_id, options.tokenizer)
    pieces = split_into_pieces(
        spark.read.parquet(options.input), tokenizer, options.tokens
    )
    assemble_sequences(
        assign_pieces_to_sequences(pieces, options.tokens)
    ).write.parquet(options.output)


def _shards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write documents as binary shards of token sequences in a shuffled order."""
    tokenizer = SharedTokenizer.load(spark, options.end_id, options.tokenizer)
    docs = spark.read.parquet(options.input)
    layout = write_shards(docs, options.output, tokenizer, options.key, options.tokens)
    print(
        f"tokens: {layout.n_tokens}, sequences: {layout.n_sequences}, shards: {layout.n_shards}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m filmloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("report", _report).add_argument(
        "--kind", choices=REPORTS, required=True
    )
    clean_parser = add_command("clean", _clean)
    clean_parser.add_argument("--benchmark", help="a table of item_id and text")
    clean_parser.add_argument(
        "--shingle-words", type=int, default=SimilarityConfig.shingle_words
    )
    clean_parser.add_argument(
        "--percent", type=int, default=SimilarityConfig.percent, help="least similarity"
    )
    add_command("chat", _chat).add_argument(
        "--trained-roles", nargs="+", default=["assistant"]
    )
    pack_parser = add_command("pack", _pack)
    shards_parser = add_command("shards", _shards)
    shards_parser.add_argument(
        "--key", required=True, help="any text; it decides the order"
    )
    for command_parser in (pack_parser, shards_parser):
        command_parser.add_argument(
            "--tokenizer", help="a tokenizer file; else one in TOKENIZER_DIR"
        )
        command_parser.add_argument(
            "--end-id", type=int, default=queries.END_OF_TEXT_ID
        )
        command_parser.add_argument(
            "--tokens", type=int, default=SEQUENCE_CAPACITY, help="per sequence"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    set_local_fallback_dir(TemporaryDirectory(prefix="filmloom-"))
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.handler(spark, options)
