"""Regex detection of fixed-format PII: email and IP addresses, card numbers and international phone numbers."""

import re
import string
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# The first two patterns also consume incomplete matches, which the engine would otherwise retry from each character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return match[1] is not None and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match[0]))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(_DIGIT.findall(match[0])) <= 15


# Kind -> (trigger characters, regex, validator). Every valid match contains a trigger, which allows a cheap prefilter.
_PATTERN_SPECS = {
    "email": ("@", _EMAIL, _is_email),
    "ip": (string.digits, _IP, _is_ip),
    "card": (string.digits, _CARD, _is_card),
    "phone": ("+", _PHONE, _is_phone),
}
PATTERN_KINDS = tuple(_PATTERN_SPECS)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation, ordered by start, then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, (trigger_chars, pattern, is_valid) in _PATTERN_SPECS.items()
        if any(char in text for char in trigger_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)
