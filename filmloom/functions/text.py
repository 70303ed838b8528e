r"""Regex helpers for scraped text.

In every pattern passed to this module, ``\s`` matches any Unicode whitespace (scraped pages contain
many non-breaking spaces), ``\d`` matches 0-9, and ``.`` matches anything except a line feed.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
)

# Matches the name of one entry in a list literal such as [{'id': 101, 'name': 'Drama'}].
ENTRY_NAME_PATTERN = r"""'name': (['"])([\s\S]*?)\1"""


def _to_java_pattern(pattern: str, ignore_case: bool = False) -> str:
    unicode_classes = {r"\s": r"\p{IsWhite_Space}", r"\S": r"\P{IsWhite_Space}"}
    translated = re.sub(
        r"\\.", lambda escape: unicode_classes.get(escape[0], escape[0]), pattern
    )
    return ("(?di)" if ignore_case else "(?d)") + translated


def combine_patterns(patterns: Iterable[str]) -> str:
    """Combine ``patterns`` into one alternation. At a given position, earlier patterns win."""
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` so it must match the entire string, including any trailing line feed."""
    return rf"\A(?:{pattern})\z"


def matches_pattern(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Return whether ``pattern`` matches anywhere in the text."""
    return text.rlike(_to_java_pattern(pattern, ignore_case))


def replace_pattern(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match; ``$1`` in ``replacement`` refers to the first capture group."""
    return regexp_replace(text, _to_java_pattern(pattern), replacement)


def first_match(text: Column, pattern: str) -> Column:
    """Return the first match, or an empty string if there is none.

    Spark evaluates the expression only once, however often it is referenced.
    """
    return regexp_extract(text, _to_java_pattern(pattern), 0)


def extract_first(text: Column, pattern: str) -> Column:
    """Return the first match, or null if there is none."""
    return nullif(first_match(text, pattern), lit(""))


def extract_groups(text: Column, pattern: str, names: Sequence[str]) -> Column:
    """Return the first match's capture groups as a struct; empty or unmatched groups are null."""
    java_pattern = _to_java_pattern(pattern)
    empty = lit("")
    return struct(
        *(
            nullif(regexp_extract(text, java_pattern, group), empty).alias(name)
            for group, name in enumerate(names, start=1)
        )
    )


def trim_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return replace_pattern(text, r"\A\s+|(?<!\s)\s++\z", "")


def text_shape(text: Column) -> Column:
    """How a text is written, without what it says: ``$12.5 million`` has the shape ``$9.9 a``."""
    return replace_pattern(replace_pattern(text, r"\d+", "9"), "[A-Za-z]+", "a")


def entry_names(list_literal: Column) -> Column:
    """Extract the distinct, non-empty names from a catalogue list literal, preserving order."""
    names = regexp_extract_all(list_literal, lit(ENTRY_NAME_PATTERN), 2)
    return array_distinct(array_remove(names, ""))
