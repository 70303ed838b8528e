"""Test the text parsers and casts on synthetic values."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, parse_json, struct

from filmloom.functions import casts, cells, text
from filmloom.functions.dates import (
    EXTENDED_DATE_FORMATS,
    MONTHS,
    detect_date_format,
    parse_date_text,
)
from filmloom.functions.durations import parse_duration
from filmloom.functions.money import parse_money
from filmloom.functions.names import sanitize_column_names
from filmloom.plans.pages import FREE_TEXT_FIELDS
from filmloom.session import temporary_settings
from tests.rows import make_df


def assert_function_outputs(spark, function, cases, data_type="string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_parses_budgets(spark):
    cases = {
        "$12.5 million": 12_500_000,
        "$1.5 billion": 1_500_000_000,
        "US$ 2 Millon": 2_000_000,
        "$3\N{NO-BREAK SPACE}million": 3_000_000,
        "$4,250,000": 4_250_000,
        "$1,234.56": 1_234,
        "$10–12 million": 12_000_000,
        "$10-$12 million": 12_000_000,
        "$3 million (re-release)": 3_000_000,
        "$3 million\n(1999–2000)": 3_000_000,
        "$5 million (1999–2000)": None,
        "$6 [2] million": 6_000_000,
        "$1.234": 1.234,
        "$1.234.567": None,
        "$500": None,
        "£3 million": None,
        "$1,234 million": None,
        "": None,
        None: None,
    }
    assert_function_outputs(spark, FREE_TEXT_FIELDS["budget"].parse, cases)


def test_box_office_parser_does_not_strip_citations(spark):
    cases = {"$6 [2] million": None, "$6 million [2]": 6_000_000}
    assert_function_outputs(spark, FREE_TEXT_FIELDS["box_office"].parse, cases)


def test_parses_dates_and_detects_formats(spark):
    cases = {
        "March 15, 2001": ("full", date(2001, 3, 15)),
        "2001/03/15": ("numeric", date(2001, 3, 15)),
        "March\N{NO-BREAK SPACE}2001": ("month", date(2001, 3, 1)),
        "march 15, 2001": ("year", date(2001, 1, 1)),
        "July 4, 1996": ("year", date(1996, 1, 1)),
        "1996-07-04": ("year", date(1996, 1, 1)),
        "15 March 2001 ( 2001-03-15 )": ("month", date(2001, 3, 1)),
        "February 31, 2001": ("full", None),
        "2001-00-15": ("numeric", None),
        "0000": ("year", None),
        "TBA": (None, None),
        None: (None, None),
    }
    assert_function_outputs(
        spark,
        lambda value: struct(detect_date_format(value), parse_date_text(value)),
        cases,
    )


def test_parses_durations(spark):
    cases = {
        "102 min.": 102,
        "1 hour 30 minutes": 90,
        "1h 30min": 90,
        "2 hours": 120,
        "90–95 minutes": 95,
        "1.5 hours": 300,
        "102 Minutes": 0,
        "": 0,
        None: None,
    }
    assert_function_outputs(spark, parse_duration, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.integers(1_000, 10**15), min_size=20), st.lists(st.dates(), min_size=20)
)
def test_formatted_amounts_and_dates_round_trip(spark, amounts, dates):
    assert_function_outputs(
        spark, parse_money, {f"about ${amount:,} (est.)": amount for amount in amounts}
    )
    date_cases = {}
    for dt in dates:
        month = MONTHS[dt.month - 1]
        year = f"{dt.year:04d}"
        date_strings = (
            f"{month} {dt.day}, {year}",
            f"{dt.day} {month} {year}",
            dt.isoformat(),
        )
        date_cases |= dict.fromkeys(date_strings, dt)
    assert_function_outputs(
        spark, lambda value: parse_date_text(value, EXTENDED_DATE_FORMATS), date_cases
    )


def test_regex_extraction_returns_null_when_unmatched(spark):
    cases = {"x/tt12345678/": "tt1234567", "TT1234567": None, None: None}
    assert_function_outputs(
        spark, lambda value: text.extract_first(value, r"tt\d{7}"), cases
    )
    cases = {"a1": ("a", "1"), "a": ("a", None), "-": (None, None)}
    assert_function_outputs(
        spark, lambda value: text.extract_groups(value, r"(a)(\d*)", "xy"), cases
    )


def test_matches_pattern_supports_ignore_case_and_escaped_backslash(spark):
    cases = {"A\N{EM SPACE}\\s": True, "a  ": False, None: None}
    assert_function_outputs(
        spark, lambda value: text.matches_pattern(value, r"a\s\\s", True), cases
    )


def test_text_shape_trim_space_and_entry_names(spark):
    assert_function_outputs(
        spark, text.text_shape, {"$12.5 million": "$9.9 a", "é1:42": "é9:9"}
    )
    assert_function_outputs(
        spark, text.trim_space, {"\N{NO-BREAK SPACE} a  b\n": "a  b", " ": ""}
    )
    literal = """[{'name': 'A, B'}, {'name': "It's"}, {'name': ''}, {'name': 'A, B'}]"""
    assert_function_outputs(
        spark, text.entry_names, {literal: ["A, B", "It's"], "[]": [], None: None}
    )


def test_variant_cell_accessors(spark):
    def apply_accessors(value):
        cell = parse_json(value)
        accessors = (
            cells.cell_kind,
            cells.join_list,
            cells.cell_whole_number,
            cells.is_filled,
        )
        return struct(*(accessor(cell) for accessor in accessors))

    cases = {
        '"[7]"': ("string", "[7]", None, True),
        '["a", null, 7, ["b"], "c"]': ("list", "a c", None, True),
        "[]": ("list", "", None, True),
        "2001.0": ("number", None, 2001, True),
        "1.5": ("number", None, None, True),
        "true": ("boolean", None, None, True),
        '{"a": "b"}': ("object", None, None, True),
        "null": (None, None, None, False),
        None: (None, None, None, False),
    }
    assert_function_outputs(spark, apply_accessors, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_do_not_depend_on_ansi_mode(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cases = {
            "-1.5e2": -150,
            " 1": None,
            "1\n": None,
            "NaN": None,
            "1d": None,
            None: None,
        }
        assert_function_outputs(
            spark, lambda value: casts.cast_lenient(value, "double"), cases
        )
        assert_function_outputs(
            spark, casts.parse_iso_date, {"2000-02-29": date(2000, 2, 29), None: None}
        )
        with pytest.raises(
            SparkRuntimeException, match="Cannot read '2001-02-29' as date"
        ):
            assert_function_outputs(spark, casts.parse_iso_date, {"2001-02-29": None})
        with pytest.raises(SparkRuntimeException, match="as bigint"):
            assert_function_outputs(
                spark,
                lambda v: casts.cast_strict(v, "bigint", required=True),
                {None: 0},
            )


def test_parses_flags_and_epoch_seconds(spark):
    assert_function_outputs(
        spark, casts.parse_flag, {"True": True, "true": False, None: False}
    )
    cases = {4_102_444_799: datetime(2099, 12, 31, 23, 59, 59), 0: datetime(1970, 1, 1)}
    assert_function_outputs(spark, casts.epoch_to_timestamp, cases, "bigint")
    cases = {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1), 2**62: None}
    assert_function_outputs(spark, casts.epoch_to_date, cases, "bigint")


def test_sanitized_column_names_are_unique():
    keys = ["Release Date", "Release date", "release date 2", "", "page pos"]
    names = sanitize_column_names(keys, taken=["page_pos"])
    assert sorted(names.values()) == sorted(keys)
    assert all(name.isidentifier() and name.islower() for name in names)
    assert "page_pos" not in names
