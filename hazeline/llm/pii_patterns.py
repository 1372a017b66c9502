"""Regex-based detection of PII in standard formats."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind is only an optimisation: it skips match attempts inside a long number, which would fail anyway.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_NUMBER_PATTERN = re.compile(r"[0-9]+")
_AT_SIGN_PATTERN = re.compile(r"@|\bat\b", re.IGNORECASE)
_DOT_PATTERN = re.compile(r"\.\w|\bdot\b", re.IGNORECASE)

# Card number prefixes and lengths for Visa, Mastercard, American Express and Discover.
_CARD_ISSUER_PATTERN = re.compile(
    r"4[0-9]{15}|(?:5[1-5]|2[2-7])[0-9]{14}|3[47][0-9]{13}|6011[0-9]{12}|65[0-9]{14}"
)


class Span(NamedTuple):
    """An occurrence of one of the ``PII_KINDS``, from code point offset ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start.

    An IP address needs four octets up to 255, a card 13 to 19 digits with a valid Luhn checksum, and a phone number a
    plus sign and 9 to 15 digits. Invalid matches are dropped without retrying their substrings. Runs in linear time.
    """
    spans = list(_find_emails(text))
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def is_plausible(text: str, span: Span) -> bool:
    """Return whether a span has the minimal structure required for its kind, regardless of formatting.

    Digits embedded in a longer alphanumeric token are rejected. A number that fails the Luhn check is accepted as a
    mistyped card only if its prefix and length match a card network, which filters out most order and tracking numbers.
    """
    kind, start, end = span
    if kind == "email":
        at_sign = _AT_SIGN_PATTERN.search(text, start + 1, end)
        return bool(at_sign and _DOT_PATTERN.search(text, at_sign.end(), end))
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    numbers = _NUMBER_PATTERN.findall(text, start, end)
    if kind == "ip":
        return text.count(":", start, end) >= 2 or (
            len(numbers) == 4 and _is_ip(".".join(numbers))
        )
    digits = "".join(numbers)
    if kind == "card":
        return _is_card(digits) or bool(_CARD_ISSUER_PATTERN.fullmatch(digits))
    return 7 <= len(digits.removeprefix("00")) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain, then scanning back for the local part, stopping at the previous match."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(value))


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
