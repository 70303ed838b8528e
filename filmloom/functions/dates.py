"""Parse calendar dates from free text."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit, split, when

from filmloom.functions.names import typed_lit
from filmloom.functions.text import (
    combine_patterns,
    first_match,
    matches_pattern,
    replace_pattern,
    anchor_pattern,
)


class DateFormat(NamedTuple):
    """A date regex and the replacement template that orders its groups as ``year-month-day``."""

    pattern: str
    parts: str


# English month names, in calendar order.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
MONTH_PATTERN = "|".join(MONTHS)

# Release date formats, most precise first. Days 1 to 9 and day-first dates are not matched, so
# such dates fall back to month or year precision.
DATE_FORMATS = {
    "full": DateFormat(rf"({MONTH_PATTERN})\s([123]\d),\s(\d{{4}})", "$3-$1-$2"),
    "numeric": DateFormat(r"(\d{4}).([01]\d).([123]\d)", "$1-$2-$3"),
    "month": DateFormat(rf"({MONTH_PATTERN})\s(\d{{4}})", "$2-$1-1"),
    "year": DateFormat(r"(\d{4})", "$1-1-1"),
}
# Extended formats that preserve the day whenever the text includes one.
EXTENDED_DATE_FORMATS = {
    "full": DateFormat(rf"({MONTH_PATTERN})\s([0-3]?\d),\s(\d{{4}})", "$3-$1-$2"),
    "day_first": DateFormat(
        rf"(?<!\d)([0-3]?\d)\s({MONTH_PATTERN})\s(\d{{4}})", "$3-$2-$1"
    ),
    "numeric": DateFormat(r"(\d{4})[-/.]([01]\d)[-/.]([0-3]\d)", "$1-$2-$3"),
    "month": DATE_FORMATS["month"],
    "year": DATE_FORMATS["year"],
}


def _extract_first_date(text: Column, forms: Mapping[str, DateFormat]) -> Column:
    return first_match(text, combine_patterns(fmt.pattern for fmt in forms.values()))


def detect_date_format(
    text: Column, forms: Mapping[str, DateFormat] = DATE_FORMATS
) -> Column:
    """Return the format name of the first date in the text, or null if there is none."""
    date_text = _extract_first_date(text, forms)
    return coalesce(
        *(
            when(matches_pattern(date_text, anchor_pattern(fmt.pattern)), name)
            for name, fmt in forms.items()
        )
    )


def parse_date_text(
    text: Column, forms: Mapping[str, DateFormat] = DATE_FORMATS
) -> Column:
    """Parse the first date in the text, returning null if there is none or it is invalid.

    A missing month or day defaults to 1.
    """
    normalized = _extract_first_date(text, forms)
    for fmt in forms.values():
        # The trailing dash prevents later formats from matching an already normalized date.
        normalized = replace_pattern(
            normalized, anchor_pattern(fmt.pattern), fmt.parts + "-"
        )
    year, month, day = (get(split(normalized, "-"), index) for index in range(3))
    month_numbers = {name: str(number) for number, name in enumerate(MONTHS, start=1)}
    month = coalesce(typed_lit(month_numbers, "map<string,string>")[month], month)
    dash = lit("-")
    return concat(when(year != "0000", year), dash, month, dash, day).try_cast("date")
