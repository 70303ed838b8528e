"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from filmloom.llm.tokens import default_tokenizer_path
from tests.rows import make_df

VOCABULARY = [
    a + b + c for a in "bdfgklmnpß" for b in "aeiouéü" for c in ("", "n", "tionality")
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept words spans matches leaks row row_key others carried hash offset sequence_id "
    "fingerprint n_words lang_pred suspects section block"
).split()


def generate_text(
    rng: random.Random, n_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    return " ".join(rng.choices(vocabulary, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choices(VOCABULARY, k=rng.randrange(3))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, rare characters and long texts."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 30)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f"),
        (-4, "one"),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, generate_text(rng, 30)),
        (None, duplicate_text),
        (None, None),
        (
            -6,
            "İ ǅ \N{CLAPPER BOARD}\N{NO-BREAK SPACE}x\x00y\x1c z\N{LINE SEPARATOR}é\x85",
        ),
        (-7, "w" * 100_000),
        (2**62, generate_text(rng, 120_000)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose name collisions."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(
        n_partitions
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def encode_text(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
