"""Regex-based PII detection and validation for emails, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of a given ``kind``, covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(found: str) -> str:
    return re.sub(r"[^0-9]+", "", found)


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    return 14 <= len(digits := _extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


class _PatternRule:
    """A regex and a match validator, applied only to texts containing any of ``trigger_chars``.

    ``leading_class`` is the repeated character class the pattern starts with, if any. A match that
    fails at the start of such a run fails throughout it, so retrying would take quadratic time.
    """

    def __init__(
        self,
        pattern: str,
        validator: Callable[[str], bool],
        trigger_chars: str,
        leading_class: str = "",
    ) -> None:
        self._here = re.compile(pattern)
        self._further = re.compile(
            f"(?<!{leading_class}){pattern}" if leading_class else pattern
        )
        self._accepts = validator
        self._needs = trigger_chars

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches, skipping invalid ones."""
        if not any(character in text for character in self._needs):
            return
        position = 0
        while match := self._here.match(text, position) or self._further.search(
            text, position
        ):
            position = match.end()
            if self._accepts(match[0]):
                yield match.span()


_DIGITS = "0123456789"
_RULES = {
    "email": _PatternRule(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
        "@",
        "[A-Za-z0-9._%+-]",
    ),
    "ip": _PatternRule(r"[0-9]++(?:\.[0-9]++){3}", _is_ip, _DIGITS, "[0-9]"),
    "card": _PatternRule(r"[0-9](?:[ -]?[0-9])++", _is_card, _DIGITS),
    "phone": _PatternRule(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, "+"),
}
PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return the matched PII spans, grouped by kind. Spans of different kinds may overlap."""
    return [
        Span(kind, *span) for kind, rule in _RULES.items() for span in rule.find(text)
    ]
