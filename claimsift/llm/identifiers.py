"""Detect PII in a text: email addresses, IP addresses, card numbers and phone numbers. All scans run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span in code point offsets (end exclusive) and its replacement string."""

    kind: str
    start: int
    end: int
    replacement: str


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, matching the domain before the local part; a single regex would retry at every character."""
    search_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = match.start()
        if start < match.start():
            search_start = match.end()
            yield start, match.end()


def _is_ipv4_address(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    digits = _NON_DIGITS_PATTERN.sub("", candidate)
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _is_phone_number(candidate: str) -> bool:
    return 10 <= len(_NON_DIGITS_PATTERN.sub("", candidate)) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return the identifier spans in a text, sorted by start offset and then in :data:`IDENTIFIER_KINDS` order.

    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap. A match is
    discarded entirely if it fails validation: IP octets must be at most 255, card numbers need 14 to 19 digits that
    pass the Luhn check, and phone numbers need 10 to 15 digits after a plus sign.
    """
    offsets = {
        "email": _find_emails(text),
        "ip": (
            match.span()
            for match in _IPV4_PATTERN.finditer(text)
            if _is_ipv4_address(match[0])
        ),
        "card": (
            match.span()
            for match in _CARD_PATTERN.finditer(text)
            if _is_card_number(match[0])
        ),
        "phone": (
            match.span()
            for match in _PHONE_PATTERN.finditer(text)
            if _is_phone_number(match[0])
        ),
    }
    spans = [
        Span(kind, start, end, f"[{kind.upper()}]")
        for kind in IDENTIFIER_KINDS
        for start, end in offsets[kind]
    ]
    return sorted(spans, key=lambda span: span.start)


def normalize_entity(text: str, span: Span) -> str:
    """Return a span's canonical ``kind:value`` key: digits only for cards and phones, lowercase otherwise."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_NON_DIGITS_PATTERN.sub('', value) if span.kind in ('card', 'phone') else value.lower()}"


def replace_spans(text: str, spans: list[Span]) -> str:
    """Replace spans, which must be sorted by start. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
