"""All addresses and numbers in these tests are synthetic or published examples that belong to no real person."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from skyledger.llm.pii import redact, with_personal_data
from skyledger.llm.reports import personal_data_spans
from tests.llm.support import (
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    get_physical_plan,
    read_docs,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_card(text: str) -> bool:
    luhn_terms = [
        digit * (index % 2 + 1)
        for index, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_spans(spark, texts: list[str | None]) -> list[list]:
    return [
        row.pii_spans
        for row in with_personal_data(make_docs_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    ]


def test_spans_match_leftmost_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        "x.y",
        "_",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "🙂é",
        "\n",
        "0",
        "25",
        "255.",
    ]
    fragments += [
        "256.",
        "1.2.3.",
        "007",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "order ",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)] + [
        None,
        "",
        "é 10.0.0.1; " * 700,
    ]
    actual = [
        [tuple(span[:3]) for span in spans if span.kind in REFERENCE_RULES]
        for spans in detect_pii_spans(spark, texts)
    ]
    assert actual == [expected_pii_spans(text) for text in texts]


def test_long_inputs_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        "x" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "a@b" + ".c" * 150_000,
    ]
    assert [
        [span.kind for span in spans] for spans in detect_pii_spans(spark, texts)
    ] == [[], [], [], [], ["email"]]


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "it is 10.1.2.3": [("ip", 0.75)],
        "Version 10.1.2.3": [("ip", 0.55)],
        "Amex 3782 822463 10005": [("shortcard", 0.65)],
        "Amex 3782 822463 10006": [],
        "discard 3782 822463 10005": [],
        "(202) 555-0143 (mobile)": [("localphone", 0.6)],
        "(202) 555-0143": [],
        "SSN 078-05-1120": [("ssn", 0.65)],
        "SSN 000-05-1120": [],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in detect_pii_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_redact_masks_only_pii_spans(spark):
    redactions = {
        "é🙂 jo@example.org, +1 202 555 0143!": "é🙂 [EMAIL], [PHONE]!",
        "x10.0.0.1@example.org": "[EMAIL]",
        "192.0.2.173 4111111111111111": "[IP] [CARD]",
    }
    docs_df = make_docs_df(spark, [*enumerate(redactions), *make_edge_case_docs()])
    redacted_df = redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [*enumerate(redactions.values()), *make_edge_case_docs()]
    )


@pytest.mark.parametrize("operator", [with_personal_data, redact])
def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, sample_dir, operator
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(operator(docs_df)))
    assert operator(make_docs_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    def expected_row(doc_id: int, text: str | None) -> tuple:
        spans = expected_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    report_df = personal_data_spans(spark, sample_dir)
    assert to_multiset(report_df.drop("spans")) == to_multiset(
        expected_row(*doc) for doc in read_docs(sample_dir)
    )
