"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Luhn checksum contribution of each digit after doubling.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_NON_DIGIT_PATTERN = regex.compile("[^0-9]+")


class Identifier(NamedTuple):
    """A detected identifier with its code point offsets (``end`` is exclusive).

    ``value`` is normalized, so different formats of the same identifier compare equal.
    """

    kind: str
    start: int
    end: int
    value: str


class _DetectionRule(NamedTuple):
    """A rule for detecting one kind of identifier.

    ``hint`` is a cheap prefilter regex; only texts that match it are searched for ``pattern``. ``value`` normalizes
    a match, or returns None to drop it.
    """

    hint: str
    pattern: regex.Pattern
    value: Callable[[str], str | None]


def _normalize_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(match: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if not 14 <= len(digits) <= 19:
        return None
    checksum = sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2]
    )
    return digits if checksum % 10 == 0 else None


def _normalize_phone_number(match: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return digits if 10 <= len(digits) <= 15 else None


# The patterns never rescan a run of characters after a failed match at its start, which keeps the search linear.
_DETECTION_RULES = {
    "email": _DetectionRule(
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        str.lower,
    ),
    "ip": _DetectionRule(
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _normalize_ip_address,
    ),
    "card": _DetectionRule(
        r"([0-9][ -]?){14}",
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        _normalize_card_number,
    ),
    "phone": _DetectionRule(
        r"\+[0-9]", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalize_phone_number
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTION_RULES)


def find_identifiers(texts: pa.Array) -> list[list[Identifier]]:
    """Return the identifiers in each text, ordered by kind.

    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap.
    """
    identifiers = [[] for _ in range(len(texts))]
    for kind, rule in _DETECTION_RULES.items():
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).tolist():
            for match in rule.pattern.finditer(texts[row_idx].as_py()):
                if value := rule.value(match[0]):
                    identifiers[row_idx].append(Identifier(kind, *match.span(), value))
    return identifiers
