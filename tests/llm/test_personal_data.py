"""Tests for anchor-based PII detection against full-text regex scans. All addresses, numbers and keys are synthetic."""

import random
import re

from foldwright.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import get_physical_plan, collect_sorted_rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(candidate):
    weighted_digits = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(digits(candidate)))
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 14 <= len(digits(candidate)) <= 19 and passes_luhn(candidate),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 10 <= len(digits(candidate)) <= 15,
    ),
}


def find_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_common_pii_types_match_full_text_regex_scan(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()aZ_07é\U0001f600",
        "255",
        "256",
        "1.2.3.004",
        "a.b",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(2_000)]
    rows += [*EDGE_CASE_ROWS, (9_100, "filler " * 300_000 + "last@example.org")]
    result_df = find_personal_data(documents(spark, rows))
    text_by_id = dict(rows)
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind in PATTERNS])
        for doc_id, spans in result_df.collect()
    ]
    assert len(actual) == len(rows) and all(
        spans == find_pii_spans(text_by_id[doc_id]) for doc_id, spans in actual
    )
    assert {span[0] for _, spans in actual for span in spans} == set(PATTERNS)


def test_redacts_validated_pii_from_context_keywords_and_url_schemes(spark):
    expected = {
        "write to jo [at] example [dot] org now": "write to <MASKED_EMAIL> now",
        "from 2001:db8::8a2e:7334, at 12:30:45": "from <IPV6>, at 12:30:45",
        "ftp://jo:s3cret@host/file": "ftp://<LOGIN>@host/file",
        "at 12 Made Up Street, not on a street": "at <STREET>, not on a street",
        "Tel: 030 555 0100, hotel 030 555 0100": "Tel: <LOCAL_PHONE>, hotel 030 555 0100",
        "IBAN GB82 WEST 1234 5698 7654 32": "IBAN <IBAN>",
        "IBAN GB83 WEST 1234 5698 7654 32": "IBAN GB83 WEST 1234 5698 7654 32",
        "Account no. 00123456, account 12": "Account no. <ACCOUNT>, account 12",
        "SSN: 123-45-6789, SSN: 000-45-6789": "SSN: <SSN>, SSN: 000-45-6789",
        'auth_token = "0a1b2c3d4e5f", secret: happiness': 'auth_token = "<SECRET>", secret: happiness',
        "10.0.0.1@example.org overlaps": "<EMAIL> overlaps",
        None: "",
    }
    docs_df = documents(spark, list(enumerate(expected)))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns and collect_sorted_rows(
        redacted_df, "doc_id", "text"
    ) == [*enumerate(expected.values())]


def test_long_anchor_sequences_yield_no_matches_in_linear_time(spark):
    rows = list(
        enumerate(
            [
                "1" * 200_000,
                "@" * 100_000,
                "a" * 200_000 + "@",
                "+1" * 50_000,
                "9" * 9_000 + ".1.1.1",
            ]
        )
    )
    assert (
        collect_sorted_rows(find_personal_data(documents(spark, rows)), "size(spans)")
        == [(0,)] * 5
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    result_df = find_personal_data(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert result_df.collect() == [] and "Exchange" not in get_physical_plan(result_df)
