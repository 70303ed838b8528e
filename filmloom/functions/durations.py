"""Parse running times from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import when, zeroifnull

from filmloom.functions.text import combine_patterns, extract_groups

# Supported running time formats: "1 hour 30 minutes" or "1h 30min", and "102 minutes".
DURATION_PATTERNS = {
    "hours": r"(\d+)\s*ho?u?r?s?\s*(\d*)",
    "minutes": r"(\d+)\s*m",
}


def parse_duration(text: Column) -> Column:
    """Parse the first running time into minutes, returning 0 if there is none and null for null.

    Only the integer next to the unit is used, so ``90–95 minutes`` is 95.
    """
    names = ("hours", "extra_minutes", "minutes")
    groups = extract_groups(text, combine_patterns(DURATION_PATTERNS.values()), names)
    hours, extra_minutes, minutes = (
        zeroifnull(groups[name].cast("double")) for name in names
    )
    # The capture groups of the pattern that did not match are all zero.
    return when(text.isNotNull(), 0.0) + hours * 60 + extra_minutes + minutes
