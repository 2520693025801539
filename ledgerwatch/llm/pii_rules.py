"""Rule-based PII detection: one regex per kind, followed by validation of each match.

Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
without retrying a shorter one. Every search runs in time linear in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Every `_NUMBER_PATTERNS` match lies within one of these runs, except a phone number's plus sign.
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9][ ().0-9-]+")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """Return whether a matched value passes validation for its kind."""
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find each domain, then match its local part backwards, stopping at the previous match."""
    if "@" not in text:
        return
    reversed_text, prev_end = text[::-1], 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_PATTERN.match(
            reversed_text, len(text) - domain.start(), len(text) - prev_end
        ):
            prev_end = domain.end()
            yield Span("email", len(text) - local_part.end(), prev_end)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the spans of all pattern matches, without validation."""
    yield from _find_emails(text)
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern in _NUMBER_PATTERNS.items():
            for match in pattern.finditer(
                text, max(numeric_run.start() - 1, 0), numeric_run.end()
            ):
                yield Span(kind, *match.span())


def find_validated_spans(text: str) -> list[Span]:
    """Return the spans of the pattern matches that pass validation."""
    candidates = find_pattern_spans(text)
    return [
        span for span in candidates if is_valid(span.kind, text[span.start : span.end])
    ]
