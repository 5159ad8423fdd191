"""Expressions for visitor-entered text: contact details, URLs, words and payment card numbers."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

_MIN_PHONE_DIGITS = 7
_NON_WORD_CHAR = r"[^\p{L}\p{Nd}]"

# 13 to 19 digits, optionally separated by single spaces or hyphens, not part of a longer sequence.
# The lookbehinds follow the first digit so the regex engine can skip non-numeric text quickly.
_CARD_NUMBER_PATTERN = (
    r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
)


def non_empty(text: Column) -> Column:
    """Check whether text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces. Return null for null input."""
    return trim(text) == ""


def email_key(email: Column) -> Column:
    """Trim and lowercase an email for matching. Return null for placeholders without an ``@``."""
    return when(email.contains("@"), lower(trim(email)))


def phone_key(phone: Column) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders with too few digits."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= _MIN_PHONE_DIGITS, digits)


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without the port or leading ``www.``, or null if missing."""
    host = regexp_extract(url, r"\A[A-Za-z]+://([^/?#:]+)", 1)
    return when(host != "", regexp_replace(lower(host), r"\Awww\.", ""))


def strip_url_query(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces and trim the result."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowered, r"[ \t\r\n]+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase letter sequences. Return an empty array for null input."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def has_any_word(text: Column, *keywords: str) -> Column:
    """Check whether any keyword occurs with no adjacent letter or digit, ignoring ASCII case."""
    pattern = "|".join(re.escape(word) for word in keywords)
    whole_word_pattern = (
        rf"(?:\A|{_NON_WORD_CHAR})(?i:{pattern})(?:\z|{_NON_WORD_CHAR})"
    )
    # Run the cheaper substring match first, since it rules out most rows.
    return text.rlike(f"(?i:{pattern})") & text.rlike(whole_word_pattern)


def card_number_count(text: Column) -> Column:
    """Count payment card numbers: matches of the card pattern that pass the Luhn check."""
    candidates = regexp_extract_all(text, lit(_CARD_NUMBER_PATTERN), 0)
    return array_size(F.filter(candidates, _passes_luhn))


def mask_card_numbers(text: Column) -> Column:
    """Replace each digit of a payment card number with ``*``, leaving other text unchanged."""

    def append_masked(prefix: Column, candidate: Column) -> Column:
        masked = when(
            _passes_luhn(candidate), regexp_replace(candidate, "[0-9]", "*")
        ).otherwise(candidate)
        return concat_ws("", prefix, masked)

    candidates = regexp_extract_all(text, lit(_CARD_NUMBER_PATTERN), 0)
    return array_join(
        zip_with(split(text, _CARD_NUMBER_PATTERN), candidates, append_masked), ""
    )


def _passes_luhn(run: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    reversed_digits = reverse(regexp_extract_all(run, lit("[0-9]"), 0))
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )
