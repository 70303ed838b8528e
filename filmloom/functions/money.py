"""Parse dollar amounts from free text. Any dollar sign matches; currencies are not converted."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from filmloom.functions.names import typed_lit
from filmloom.functions.text import combine_patterns, first_match, replace_pattern

# Supported amount formats: "$12.5 million" (also misspelt "millon") and "$4,250,000".
MONEY_PATTERNS = {
    "word": r"(?i)\$\s*\d+\.?\d*\s*[mb]illi?on",
    "digit": r"(?i)\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)",
}
# The lower bound of a range, as in "$10–12 million", and a citation marker, as in "[3]".
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = r"\[\d+\]\s*"
# Multipliers keyed by the first letter of the unit (million or billion).
UNIT_MULTIPLIERS = {"": 1.0, "m": 1e6, "M": 1e6, "b": 1e9, "B": 1e9}


def collapse_range(text: Column) -> Column:
    """Replace a range with its upper bound.

    The match is greedy up to the last dash on the line, so a later year range removes the amount.
    """
    return replace_pattern(text, RANGE_START_PATTERN, r"\$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers, which can appear between a number and its unit."""
    return replace_pattern(text, CITATION_PATTERN, "")


def parse_money(text: Column) -> Column:
    """Parse the first dollar amount in the text, returning null if there is none.

    A single dot is a decimal point, so ``$1.234`` is 1.234 and ``$1.234.567`` is null.
    """
    amount = first_match(text, combine_patterns(MONEY_PATTERNS.values()))
    number = when(
        amount != "", replace_pattern(amount, r"[^\d.]", "").try_cast("double")
    )
    unit = first_match(amount, "(?i)[mb]")
    return number * typed_lit(UNIT_MULTIPLIERS, "map<string,double>")[unit]
