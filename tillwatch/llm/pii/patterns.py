"""Detect PII in standard formats using regex patterns and validation rules."""

from __future__ import annotations

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also match their leading run of characters alone, which validation then rejects. This
# consumes a long invalid run once, instead of rescanning it from each of its characters.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A PII span of one of the ``KINDS``, covering code points ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in a text as integers."""
    return list(map(int, re.findall("[0-9]", text)))


def luhn_remainder(digits: list[int]) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def is_valid_match(kind: str, text: str) -> bool:
    """Check whether a regex match passes the validation rule for its PII kind."""
    if kind == "email":
        return "@" in text
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", text)]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        )
    digits = extract_digits(text)
    return (
        13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        if kind == "card"
        else 9 <= len(digits) <= 15
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, ordered by kind and start.

    A match that fails validation is dropped, and its text is not rescanned for that kind.
    """
    return [
        Span(kind, *match.span())
        for kind in KINDS
        if kind != "email" or "@" in text
        for match in _PATTERNS[kind].finditer(text)
        if is_valid_match(kind, match[0])
    ]
