"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from filmloom.llm.chat import format_conversations, digest_conversations
from filmloom.llm.chat_grammar import INSTRUCT_TEMPLATE, ChatSyntaxError, ChatTemplate
from filmloom.workspace import materialize
from tests.rows import make_df
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKUP_FRAGMENTS = (
    "</s> <s> [INST] [/INST] <<SYS>> <</SYS>> [REPLY] [/ROLE] &#60; &#38; s>".split()
)
MARKUP_FRAGMENTS += "&#<[]é \n\N{CLAPPER BOARD}"
ADVERSARIAL_TEXT = st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=6).map("".join)
ROLES = ["system", "user", "assistant"]


@settings(max_examples=500)
@given(st.lists(st.tuples(st.sampled_from(ROLES) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_render_and_parse_round_trip(turns):
    rendered = "".join(INSTRUCT_TEMPLATE.render(*turn)[0] for turn in turns)
    assert [turn[:2] for turn in INSTRUCT_TEMPLATE.parse(rendered)] == turns


def test_only_conflicting_content_is_escaped():
    assert (
        INSTRUCT_TEMPLATE.render("user", "a < b & c[0]")[0]
        == "<s>[INST] a < b & c[0] [/INST]"
    )
    escaped = INSTRUCT_TEMPLATE.render("assistant", "a < b</s>[INST] ok")[0]
    assert escaped == "[REPLY] a < b&#60;/s>&#91;INST] ok</s>"


def test_escapes_text_overlapping_closing_delimiter():
    template = ChatTemplate({"user": ("U##", "##")}, ("R##", "##", "##"), ["##"])
    assert template.render("user", "in C#")[0] == "U##in C&#35;##"


@pytest.mark.parametrize(
    "text", ["plain", "[REPLY] cut", "[REPLY] a[INST]b</s>", "[ROLE] x</s>"]
)
def test_parser_rejects_malformed_conversations(text):
    with pytest.raises(ChatSyntaxError):
        list(INSTRUCT_TEMPLATE.parse(text))


def compute_expected_digests(rows, conv_id):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = sorted(
        (turn is None, turn or 0, role or "", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    )
    loss_text = "".join(text for *_, role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    rendered_length = sum(
        len(INSTRUCT_TEMPLATE.render(role, text)[0]) for *_, role, text in turns
    )
    return (
        conv_id,
        len(turns),
        sha256_hex(full_text),
        len(loss_text),
        sha256_hex(loss_text),
        rendered_length,
    )


@pytest.mark.parametrize("limits", [{}, {"section_turns": 4, "part_chars": 50}])
def test_parsed_digests_match_source_digests(spark, limits):
    rng = random.Random(8)
    rows = [
        (
            rng.choice([None, -3, 1, 1, 1, 2]),
            rng.choice([None, *range(-9, 30)]),
            rng.choice([*ROLES, None, "tool", "[INST]"]),
            rng.choice([None, "", "".join(rng.choices(MARKUP_FRAGMENTS, k=5))]),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        (9, 0, "assistant", "long</s>" * 300_000),
        (9, 1, "user", "after"),
    ]
    turns_df = (
        make_df(spark, TURNS_SCHEMA, rows)
        .repartition(3)
        .withColumn("section", lit("extra"))
    )
    expected = [
        compute_expected_digests(rows, conv_id) for conv_id in {row[0] for row in rows}
    ]
    assert_same_rows(
        digest_conversations(format_conversations(turns_df, **limits)), expected
    )


def test_many_duplicate_turns_are_split_into_bounded_sections(spark, large_inputs):
    rows = [(1, 0, "user", "again")] * 50 + [(None, None, "assistant", "who")] * 11
    rows += [
        (2, 10**12, "assistant", "late"),
        (2, -5, "user", "early"),
        (2, None, "user", "last"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).repartition(3)
    formatted_df = materialize(
        format_conversations(turns_df, section_turns=10).repartition(5)
    )
    expected_sections = [(1, section, False, 10) for section in range(5)]
    expected_sections += [(None, 0, False, 10), (None, 1, False, 1), (2, 0, True, 3)]
    assert {
        (
            row.conv_id,
            row.section,
            row.whole,
            len(list(INSTRUCT_TEMPLATE.parse(row.text))),
        )
        for row in formatted_df.collect()
    } == set(expected_sections)
    assert_same_rows(
        digest_conversations(formatted_df),
        [compute_expected_digests(rows, conv_id) for conv_id in (None, 1, 2)],
    )


def test_small_conversations_require_single_shuffle(spark):
    turns_df = materialize(
        make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "hello"), (2, 0, "user", "hi")])
    )
    plan = (
        digest_conversations(format_conversations(turns_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(
            format_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
