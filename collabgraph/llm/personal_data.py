"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes, and keywords such as "password"
or "Street". A small deterministic parser expands each anchor to a full match and validates it. Text without anchors
needs no further processing, and the running time is linear in the text length.

Matches of the same kind are leftmost and never overlap. A match that fails validation is discarded entirely, and none
of its substrings are retried. Matches of different kinds may overlap.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from collabgraph.llm.documents import sanitize_text
from collabgraph.llm.ragged import apply_in_slices

# Keywords that precede an identifier or a secret, street name suffixes, and well-known API key prefixes.
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "konto",
    "compte",
    "cuenta",
    "routing",
    "passport",
    "ssn",
    "social security",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passwort",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
STREET_TYPES = (
    "Street",
    "St.",
    "Avenue",
    "Ave.",
    "Road",
    "Rd.",
    "Boulevard",
    "Blvd.",
    "Lane",
    "Drive",
)
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "xoxb-", "xoxp-")
# Single Euro Payments Area countries by IBAN length. Their IBANs are detected without the "IBAN" keyword.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}

_MAILBOX_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+", re.IGNORECASE
)
_IPV4_TRAILING_OCTETS = re.compile(r"(?:\.[0-9]+){3}")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*[0-9A-Fa-f]")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_AFTER_KEYWORD = re.compile(
    r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_IBAN_BY_COUNTRY = {
    country: re.compile(rf"\b([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}})\b")
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}
_ACCOUNT = re.compile(
    r"(?i: (?:number|no\.?|nr\.?|id))?(?: is)?[ :#=]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,19})\b"
)
_SECRET_ASSIGNMENT = re.compile(r"""["']? {0,3}[:=] {0,3}["']?([^\s"',;]{6,})""")
_API_KEY = re.compile(
    r"\b(?:A[KS]IA[A-Z0-9]{16}\b|ghp_[A-Za-z0-9]{36}\b|xox[bp]-[A-Za-z0-9-]{10,})"
)
_USER_INFO = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@")
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]{0,19}|[0-9]{1,3}(?:st|nd|rd|th))){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 70


class PiiMatch(NamedTuple):
    """A candidate span parsed from an anchor, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


def _find_run_start(text: str, end: int, floor: int, allowed_chars) -> int:
    """Return the start of the run of `allowed_chars` ending at `end`, scanning back no further than `floor`."""
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]


def _parse_email(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    local_start = _find_run_start(text, start, floor, _MAILBOX_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        PiiMatch(local_start, domain.end()) if local_start < start and domain else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> PiiMatch | None:
    local_end = start - text.endswith(" ", floor, start)
    local_start = _find_run_start(text, local_end, floor, _MAILBOX_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        PiiMatch(local_start, domain.end())
        if local_start < local_end and domain
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    if not (suffix := _IPV4_TRAILING_OCTETS.match(text, start + 1)):
        return None
    ip_start = _find_run_start(text, start, floor, digits)
    octets = [octet.lstrip("0") for octet in text[ip_start : suffix.end()].split(".")]
    return PiiMatch(
        ip_start,
        suffix.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    ip_start = _find_run_start(text, start, floor, hexdigits + ":")
    ip_end = _HEX_GROUPS.match(text, start).end()
    try:
        ipaddress.IPv6Address(text[ip_start:ip_end])
    except ValueError:
        return PiiMatch(ip_start, ip_end, False)
    is_delimited = (
        not text[ip_start - 1 : ip_start].isalnum()
        and not text[ip_end : ip_end + 1].isalnum()
    )
    return PiiMatch(
        ip_start, ip_end, is_delimited and text.count(":", ip_start, ip_end) >= 3
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    if not (match := _DIGIT_RUN.match(text, start)):
        return None
    card_digits = _extract_digits(match[0])
    luhn_sum = sum(card_digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return PiiMatch(
        start, match.end(), 16 <= len(card_digits) <= 19 and luhn_sum % 10 == 0
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    match = _PHONE.match(text, start)
    return match and PiiMatch(
        start, match.end(), 8 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    """Parse an IBAN anchored at the keyword or a country code.

    If the keyword pattern picks the wrong end offset, the country-specific pattern may still match.
    """
    country_regex = _IBAN_BY_COUNTRY.get(text[start : start + 2])
    if not (
        match := (
            country_regex.match(text, start)
            if country_regex
            else _IBAN_AFTER_KEYWORD.match(text, end)
        )
    ):
        return None
    iban = match[1].replace(" ", "")
    remainder = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
    return PiiMatch(*match.span(1)) if remainder == 1 else None


def _parse_account(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    match = _ACCOUNT.match(text, end)
    return match and PiiMatch(*match.span(1), not text[start - 1 : start].isalpha())


def _parse_address(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    match = _STREET_ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    return match and PiiMatch(match.start(), end, not text[end : end + 1].isalnum())


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> PiiMatch | None:
    match = _USER_INFO.match(text, end)
    return match and PiiMatch(*match.span(1))


def _parse_secret(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    """Parse the value after a secret keyword. An alphabetic word after a colon is treated as prose."""
    match = _SECRET_ASSIGNMENT.match(text, end)
    return match and PiiMatch(
        *match.span(1), "=" in match[0] or not match[1].rstrip(".!?").isalpha()
    )


def _key(text: str, start: int, end: int, floor: int) -> PiiMatch | None:
    match = _API_KEY.match(text, start)
    return match and PiiMatch(*match.span())


def _get_case_variants(*keywords: str) -> set[str]:
    return {
        case_fn(keyword)
        for keyword in keywords
        for case_fn in (str.lower, str.upper, str.title, str.capitalize)
    }


# Maps each PII kind to its anchors and parser. A parser takes the text, the anchor's start and end offsets, and
# `floor`, the end offset of the previous match of that kind.
PII_DETECTORS: dict[
    str, tuple[set[str], Callable[[str, int, int, int], PiiMatch | None]]
] = {
    "email": ({"@"}, _parse_email),
    "ip": ({digit + "." for digit in digits}, _parse_ipv4),
    "card": (set(digits), _parse_card),
    "phone": ({"+" + digit for digit in digits}, _parse_phone),
    "spelled_email": (_get_case_variants("[at]", "(at)"), _parse_obfuscated_email),
    "ipv6": ({digit + ":" for digit in digits}, _parse_ipv6),
    "iban": (
        _get_case_variants("iban")
        | {country + digit for country in _IBAN_BY_COUNTRY for digit in digits},
        _parse_iban,
    ),
    "account": (_get_case_variants(*ACCOUNT_KEYWORDS), _parse_account),
    "address": ({" " + street_type for street_type in STREET_TYPES}, _parse_address),
    "url_login": ({"://"}, _parse_url_credentials),
    "secret": (_get_case_variants(*SECRET_KEYWORDS), _parse_secret),
    "key": (set(KEY_PREFIXES), _key),
}


class PiiScanner:
    """Scan text for PII using an Aho-Corasick automaton built from all anchors."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for kind, (anchors, _) in PII_DETECTORS.items():
            for anchor in anchors:
                self._automaton.add_word(anchor, (kind, len(anchor)))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return `(kind, start, end)` for each valid match, in `PII_DETECTORS` order and then by start offset."""
        prev_ends = dict.fromkeys(PII_DETECTORS, 0)
        spans_by_kind = {kind: [] for kind in PII_DETECTORS}
        for last_idx, (kind, length) in self._automaton.iter(text):
            start = last_idx + 1 - length
            if start >= prev_ends[kind] and (
                match := PII_DETECTORS[kind][1](
                    text, start, last_idx + 1, prev_ends[kind]
                )
            ):
                prev_ends[kind] = match.end
                if match.valid:
                    spans_by_kind[kind].append((kind, match.start, match.end))
        return [span for spans in spans_by_kind.values() for span in spans]

    def masked(self, text: str) -> Iterator[str]:
        """Yield segments of `text` with PII replaced by placeholders. Overlapping spans share the first placeholder."""
        cursor = 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                yield f"{text[cursor:start]}[{kind.upper()}]"
            cursor = max(cursor, end)
        yield text[cursor:]


def find_personal_data(text: Column | str = "text") -> Column:
    """Return all PII spans in the text as structs of `kind`, `start` and `end` (exclusive), in code points.

    Spans are sorted in `PII_DETECTORS` order, then by start offset. Null or empty text yields an empty array. Rows are
    processed independently.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(PiiScanner().spans, texts.to_pylist())), pa.list_(span_type)
        )

    return apply_in_slices(
        find_spans,
        sanitize_text(text),
        "array<struct<kind: string, start: long, end: long>>",
    )


def mask_personal_data(text: Column | str = "text") -> Column:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Nulls are preserved."""

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map("".join, map(PiiScanner().masked, texts.to_pylist())), pa.string()
        )

    return when(
        isnotnull(text), apply_in_slices(mask_texts, sanitize_text(text), "string")
    )
