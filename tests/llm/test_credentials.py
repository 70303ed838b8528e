"""Tests for credential detection, linking and redaction. All credentials here are fake."""

import hashlib
import random
import re

from filmloom.llm.credentials import find_credentials, redact_credentials
from filmloom.llm.queries import credential_spans
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows

ACCESS_ID = "AKIA" + "MADEUP0123456789"
BARE_KEY = "Made/Up+0" * 4 + "Key9"
HIGH_CONFIDENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
KEY_LINKING_CASES = {
    f"é {BARE_KEY} alone": [],
    f"é {ACCESS_ID}\n{BARE_KEY}": [
        ("access", ACCESS_ID, True),
        ("bare_key", BARE_KEY, True),
    ],
    f"{ACCESS_ID}\n \n{BARE_KEY}": [("access", ACCESS_ID, False)],
    ACCESS_ID
    + " " * 200
    + BARE_KEY: [("access", ACCESS_ID, True), ("bare_key", BARE_KEY, True)],
    f"{BARE_KEY}{' ' * 201}{ACCESS_ID}": [("access", ACCESS_ID, False)],
    f"{ACCESS_ID} {'word' * 12}": [("access", ACCESS_ID, False)],
    "user=ann host=db.example": [],
    "password: hunter2 and pwd=other": [],
    "login: ann, password: hunter2": [
        ("account", "ann", True),
        ("short_secret", "hunter2", True),
    ],
    "see https://docs.example/page": [],
    "pg://ann:pw1@db.example:5432/x": [
        ("url_user", "ann", True),
        ("url_password", "pw1", True),
        ("url_host", "db.example:5432", True),
    ],
    "server=db.example token=MadeUpToken12": [
        ("host", "db.example", True),
        ("assign", "token=MadeUpToken12", True),
    ],
}


def test_low_confidence_matches_are_reported_only_when_linked(spark):
    result_rows = find_credentials(
        make_documents_df(spark, enumerate(KEY_LINKING_CASES)), keep=["text", "spans"]
    ).collect()
    actual = {
        text: [(span.kind, text[span.start : span.end], span.linked) for span in spans]
        for text, spans in result_rows
    }
    assert actual == KEY_LINKING_CASES


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "AKIA",
        "ABCDEF7",
        "0123abcd",
    ]
    fragments += ["\N{CLAPPER BOARD}", " ", "\n", "token="]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (-9, f"{ACCESS_ID} pwd=abcd " * 20_000),
    ]
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(HIGH_CONFIDENCE_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        expected.append((doc_id, *counts, digest))
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        credential_spans(spark, str(tmp_path)).drop("spans", "n_linked"), expected
    )


def test_redaction_preserves_other_text_and_columns(spark):
    cases = {
        f"é password={'ab' * 9}, then {ACCESS_ID}": "é [REDACTED], then [REDACTED]",
        f"{ACCESS_ID} first": "[REDACTED] first",
        "pg://ann:pw1@db.example/x": "pg://[REDACTED]:[REDACTED]@[REDACTED]/x",
        "password: short": "password: short",
        "": "",
        None: None,
    }
    expected_df = make_documents_df(spark, enumerate(cases.values()))
    redacted_df = redact_credentials(make_documents_df(spark, enumerate(cases)))
    assert redacted_df.columns == expected_df.columns
    assert_same_rows(redacted_df, expected_df.collect())
    assert find_credentials(redacted_df).where("size(spans) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(make_documents_df(spark, [])).collect() == []
    assert redact_credentials(make_documents_df(spark, [])).collect() == []
