"""Tests for PII detection and masking. All addresses, numbers and credentials here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from collabgraph.llm.personal_data import PiiScanner, mask_personal_data
from collabgraph.llm.queries import BASE_PII_KINDS, get_personal_data_spans
from tests.helpers import assert_same_rows
from tests.llm.samples import make_documents, read_parquet_rows

SCANNER = PiiScanner()
FRAGMENTS = [
    *"@.+- ()a19é😀\n",
    "a.b",
    "@c.d",
    "1.2",
    ".255",
    ".256",
    "+1",
    "0000",
    "4111 1111 ",
]
REPEATED_ANCHORS = [
    "a",
    "@",
    "a@",
    "1",
    "1.",
    "1:",
    "+1 ",
    "://a",
    "token=",
    "token: a",
    " Road",
    "(at)",
]


def is_valid_card_number(digits: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: is_valid_card_number(re.sub("[^0-9]", "", candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 8 <= len(re.sub("[^0-9]", "", candidate)) <= 15,
    ),
}


def find_regex_matches(text: str) -> list[tuple]:
    rules = {
        kind: rule for kind, rule in PATTERNS.items() if kind != "email" or "@" in text
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_pii_query_matches_regex_reference(spark, corpus):
    expected = []
    for doc_id, text in read_parquet_rows(corpus, "documents", "doc_id", "text"):
        spans = find_regex_matches(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_PII_KINDS),
                digest,
            )
        )
    assert_same_rows(get_personal_data_spans(spark, corpus).drop("spans"), expected)


@settings(max_examples=2000, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8))
def test_anchor_scan_matches_regex_reference(fragments):
    text = "".join(fragments)
    assert [
        span for span in SCANNER.spans(text) if span[0] in BASE_PII_KINDS
    ] == find_regex_matches(text)


@pytest.mark.parametrize(
    "text, masked",
    [
        ("😀 ann.b+x@mail.example.org, or 10.0.0.255.", "😀 [EMAIL], or [IP]."),
        (
            "pay 4111-1111-1111-1111 or call +1 (202) 555-0100",
            "pay [CARD] or call [PHONE]",
        ),
        ("root@10.1.2.3", "[EMAIL]"),
        ("write ann [at] example (dot) org now", "write [SPELLED_EMAIL] now"),
        ("from 2001:db8::8a2e:7334 today", "from [IPV6] today"),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", "IBAN: [IBAN]."),
        (
            "Account no. 0012-345678, SSN 000-12-3456",
            "Account no. [ACCOUNT], SSN [ACCOUNT]",
        ),
        ("at 12B North Madeup Street, left", "at [ADDRESS], left"),
        ("db://ann:madeup@localhost/x", "db://[URL_LOGIN]@localhost/x"),
        (
            'token = "0123abcd" password=madeupword',
            'token = "[SECRET]" password=[SECRET]',
        ),
        ("id AKIA" + "MADEUP0" * 2 + "XX here", "id [KEY] here"),
    ],
)
def test_masks_exact_pii_spans(text, masked):
    assert "".join(SCANNER.masked(text)) == masked


def test_no_false_positives_on_near_matches():
    text = (
        "Version 2.0.1 of 256.1.1.1 at 12:30:45 costs 4111 1111 1111 1112, says @ann, +1 5. The secret: patience. "
        "IBAN GB00 WEST 1234 5698 7654 32 is on account 12 of Main Street, at 3 Old Streetcar, https://example.org/a:b"
    )
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize("unit", REPEATED_ANCHORS)
def test_scan_time_is_linear_on_repeated_anchors(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_masking_preserves_nulls_duplicate_rows_and_other_columns(spark):
    docs = make_documents(
        spark, [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c")]
    ).withColumn("spans", lit(7))
    expected = [(1, None, 7), (2, "", 7), (None, "[EMAIL]", 7), (None, "[EMAIL]", 7)]
    assert_same_rows(docs.select("doc_id", mask_personal_data(), "spans"), expected)


# These are published example IBANs, embedded in synthetic sentences.
@pytest.mark.parametrize(
    "text, masked",
    [
        ("Pay DE89370400440532013000 today", "Pay [IBAN] today"),
        ("IBAN: ES91 2100 0418 4502 0005 1332 BIC follows", "IBAN: [IBAN] BIC follows"),
        ("NO93 8601 1117 947, GB82 WEST 1234 5698 7654 32.", "[IBAN], [IBAN]."),
        (
            "DE88370400440532013000 XDE89370400440532013000 DE893704004405320130001",
            None,
        ),
    ],
)
def test_iban_detection_needs_no_keyword_and_uses_country_length(text, masked):
    assert "".join(PiiScanner().masked(text)) == (masked or text)
