"""Tests for semi-structured JSON records. The malformed JSON used here is synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import to_json

from filmloom.operators.columns import MissingColumnError
from filmloom.operators.records import merge_key_aliases
from filmloom.plans import pages
from filmloom.plans.inputs import read_clean_pages
from filmloom.sources.stored import create_scratch_table
from tests.rows import ABSENT, page, records
from tests.support import assert_same_rows
from tests.support import data_dir


def collect_as_dicts(df, column="record"):
    json_rows = df.orderBy("page_pos").select(to_json(column)).collect()
    return [text and json.loads(text) for (text,) in json_rows]


def parse_json_strict(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parsing_matches_python_on_malformed_json(spark):
    rng = random.Random(1)
    valid_json = '{"one": "x\\u00e9", "Two": [1, "b", null], "three": {"c": -2.5e3}, "four": true}'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix
        for suffix in (" ", " x", ",", "," + valid_json, "]", "]}", "}")
    ]
    for _ in range(1_500):
        index = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:index]
            + rng.choice(["", *"{}[]\",:'\t0 "])
            + valid_json[index + 1 :]
        )
    assert collect_as_dicts(records(spark, *texts)) == [
        parse_json_strict(text) for text in texts
    ]


def test_duplicate_key_or_nan_invalidates_record(spark):
    assert collect_as_dicts(records(spark, '{"a": 1, "a": 2}', '{"a": NaN}')) == [
        None,
        None,
    ]


def test_first_present_alias_takes_precedence_even_if_null(spark):
    input_df = records(
        spark,
        {"Screenplay by": "A", "Story by": "B", "Writer(s)": "C", "other": 1},
        {"Release date": "C", "Release Date": "B", "Released": "A"},
        {"Story by": "B", "Written by": None},
        "{",
    )
    expected = [
        {"Writer(s)": "B", "other": 1},
        {"Release date": "A"},
        {"Writer(s)": None},
        None,
    ]
    assert collect_as_dicts(merge_key_aliases(input_df, pages.KEY_ALIASES)) == expected


def test_alternate_titles_are_moved_to_map_column(spark):
    titles = {"McCune-Reischauer": "a", "McCune–Reischauer": None}
    result_df = pages.collect_alternate_titles(
        records(spark, {"url": "u", **titles}, {"french": "b"})
    )
    assert collect_as_dicts(result_df) == [{"url": "u"}, {"french": "b"}]
    assert collect_as_dicts(result_df, "alt_titles") == [titles, None]


def test_cleaned_table_keeps_all_dense_fields(spark):
    extra_fields = [{"French": "Le film", "Rare": "x"}, {"Hangul": ["a"]}] + [{}] * 8
    table = create_scratch_table(spark, "pages")
    pages.store_clean_pages(records(spark, *map(page, range(10), extra_fields)), table)
    assert table.read().columns == [
        "page_pos",
        *pages.PAGE_COLUMNS,
        "alt_titles",
        "year",
    ]
    assert collect_as_dicts(table.read(), "alt_titles")[1:3] == [
        {"Hangul": ["a"]},
        None,
    ]


def test_sparse_required_field_is_named_in_error(spark):
    input_df = records(
        spark, page(0), *(page(number, {"Budget": ABSENT}) for number in range(1, 10))
    )
    table = create_scratch_table(spark, "pages")
    with pytest.raises(MissingColumnError, match="keep: Budget$"):
        pages.store_clean_pages(input_df, table)
    with pytest.raises(MissingColumnError, match="keep: Budget$"):
        pages.clean_and_validate_pages(input_df)
    assert not table.exists()


def test_pages_are_parsed_once_and_partially_deduplicated_before_shuffle(spark):
    titles_df = (
        read_clean_pages(spark, data_dir("sf0.001")).select("title").where("title > ''")
    )
    plan = titles_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "Box office" not in plan
    assert "Partial" in plan.partition("Exchange")[2]


def test_trailing_content_after_json_object_invalidates_record(spark):
    suffixes = ['],"x":[1', '],"body":[{}', ",{}]}", ",null", "]", " {}"]
    parsed_df = records(
        spark, *('{"Director": "x"}' + suffix for suffix in [" ", *suffixes])
    )
    assert_same_rows(parsed_df.where("record IS NOT NULL").select("page_pos"), [(0,)])
