"""PII identifier types: detection patterns, validation and format-preserving pseudonymization.

Each `replace` function returns another valid value in the same format, or None if the input is invalid.
It permutes the normalized value, so a card number or date gets the same pseudonym regardless of formatting.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tillhouse.llm.feistel import Feistel

# Inclusive range of recognized dates. Pseudonymized dates fall in the same range.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    name: number
    for number, month in enumerate(MONTHS, 1)
    for name in (month, month[:3])
}

# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Allowed digits at each position of a North American number: neither area code nor exchange starts with 0 or 1.
_NORTH_AMERICAN_DIGITS = [digits[2:], digits, digits] * 2 + [digits] * 4
# IPv4 octet ranges, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _fill_template(template: str, pattern: str, symbols: Iterable[str]) -> str:
    """Replace each match of `pattern` in `template` with the next item from `symbols`."""
    replacements = iter(symbols)
    return re.sub(pattern, lambda _: next(replacements), template)


def _permute_characters(text: str, cipher: Feistel, tweak: str) -> str:
    """Permute ASCII digits and letters, preserving character class and case. Other characters are unchanged."""
    chars = re.findall("[0-9A-Za-z]", text)
    alphabets = [
        (
            digits
            if char.isdigit()
            else ascii_uppercase if char.isupper() else ascii_lowercase
        )
        for char in chars
    ]
    return _fill_template(
        text, "[0-9A-Za-z]", cipher.permute_symbols(chars, alphabets, tweak)
    )


def luhn_digit(number: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(text: str, cipher: Feistel) -> str | None:
    number = re.sub(r"\D", "", text)
    if luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_characters(number[1:-1], cipher, f"card {number[0]}")
    return _fill_template(text, r"\d", payload + luhn_digit(payload))


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(text: str, cipher: Feistel) -> str | None:
    compact = text.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(account) < 11:
        return None
    if iban_check_digits(country, account) != check_digits:
        # Retry without the last group, which may be a trailing word such as a currency code.
        prefix, separator, suffix = text.rpartition(" ")
        return (
            replaced := _pseudonymize_iban(prefix, cipher)
        ) and replaced + separator + suffix
    account = _permute_characters(account, cipher, f"iban {country}")
    return _fill_template(
        text, r"\w", country + iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(text: str, cipher: Feistel) -> str | None:
    fields = [int(field) for field in text.split("-")]
    if not all(field in allowed for field, allowed in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_symbols(fields, _SSN_FIELDS, "ssn")
    )


def _pseudonymize_phone(text: str, cipher: Feistel) -> str | None:
    number = re.sub(r"\D", "", text)
    if text.startswith("+") and not number.startswith("1"):
        if not 8 <= len(number) <= 15:
            return None
        return _fill_template(
            text,
            r"\d",
            number[:2] + _permute_characters(number[2:], cipher, f"phone {number[:2]}"),
        )
    country, national = number[:-10], number[-10:]
    alphabets = [
        allowed if digit in allowed else "01"
        for digit, allowed in zip(national, _NORTH_AMERICAN_DIGITS)
    ]
    # A plus sign or parentheses indicate a phone number even if the area code or exchange is unassigned.
    if alphabets != _NORTH_AMERICAN_DIGITS and not re.search(r"[+(]", text):
        return None
    return _fill_template(
        text, r"\d", [*country, *cipher.permute_symbols(national, alphabets, "phone 1")]
    )


def _pseudonymize_ipv4(text: str, cipher: Feistel) -> str | None:
    parts = text.split(".")
    octets = [int(octet) for octet in parts]
    alphabets = [_OCTETS[len(octet)] for octet in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip")))


def _pseudonymize_ipv6(text: str, cipher: Feistel) -> str | None:
    """Permute an IPv6 address except its first (registry) group. Zeros are kept so every notation keeps its format."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    prefix = text[:4]
    suffix = text[4:]
    group_pattern = "(?i)[1-9a-f][0-9a-f]*"
    hex_groups = re.findall(group_pattern, suffix)
    # With fewer groups, the match is more likely slice syntax in source code, such as 2000::2.
    if len(hex_groups) < 2:
        return None
    alphabets = [
        range(16 ** (len(group) - 1), 16 ** len(group)) for group in hex_groups
    ]
    groups = cipher.permute_symbols(
        [int(group, 16) for group in hex_groups], alphabets, "ipv6"
    )
    return prefix + _fill_template(
        suffix,
        group_pattern,
        (format(group, "X" if text.isupper() else "x") for group in groups),
    )


def _pseudonymize_date(text: str, cipher: Feistel) -> str | None:
    tokens = re.findall(r"\w+", text)
    field_order = _infer_date_order(text)
    try:
        day = date(
            **{
                field: _MONTH_NUMBERS.get(token) or int(token)
                for field, token in zip(field_order, tokens)
            }
        )
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    permuted = _permute_day(day, cipher)
    width = 2 if all(token.isdigit() and len(token) > 1 for token in tokens) else 1

    def format_field(field: str, token: str) -> str:
        if token.isdigit():
            return str(getattr(permuted, field)).zfill(width)
        return MONTHS[permuted.month - 1][: None if token in MONTHS else 3]

    return _fill_template(text, r"\w+", map(format_field, field_order, tokens))


def _infer_date_order(text: str) -> tuple[str, str, str]:
    """Infer the order of the date fields. Ambiguous slash- or hyphen-separated dates are parsed month first."""
    if text[:4].isdigit():
        return "year", "month", "day"
    month_first = re.match(r"[A-Z]|(?:0?\d|1[0-2])[/-]\d", text)
    return ("month", "day", "year") if month_first else ("day", "month", "year")


def _permute_day(day: date, cipher: Feistel) -> date:
    """Permute a date. Days after the 12th map only to each other, so the inferred field order is preserved."""
    permuted = day
    while True:
        permuted = FIRST_DAY + timedelta(
            cipher.permute(
                (permuted - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
            )
        )
        if (permuted.day > 12) == (day.day > 12):
            return permuted


def _pseudonymize_email(text: str, cipher: Feistel) -> str:
    mailbox, _, domain = text.partition("@")
    name, _, tld = domain.rpartition(".")
    return f"{_permute_characters(mailbox, cipher, 'mailbox')}@{_permute_characters(name, cipher, 'domain')}.{tld}"


class IdentifierType(NamedTuple):
    pattern: str
    replace: Callable[[str, Feistel], str | None]


def _standalone_number_pattern(*patterns: str) -> str:
    """Build a regex that matches any of `patterns`, except inside a longer word or number."""
    return rf"(?<!\w)(?<!\d[.-])(?:{'|'.join(patterns)})(?:(?=T\d\d:)|(?!\w|[.-]\d))"


_MONTH = f"(?:{'|'.join(_MONTH_NUMBERS)})"

IDENTIFIER_TYPES = {
    "email": IdentifierType(
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
        _pseudonymize_email,
    ),
    "iban": IdentifierType(
        _standalone_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    "card": IdentifierType(
        _standalone_number_pattern(
            r"[2-6]\d{12,18}",
            r"[2-6]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymize_card,
    ),
    "ssn": IdentifierType(
        _standalone_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    "phone": IdentifierType(
        _standalone_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+1 ?\d{10}",
            r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        ),
        _pseudonymize_phone,
    ),
    "ip_address": IdentifierType(
        _standalone_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    "ipv6_address": IdentifierType(
        _standalone_number_pattern(
            r"(?<![\dA-Fa-f]{4}:)[23][\dA-Fa-f]{3}(?:::?[\dA-Fa-f]{1,4}){2,7}+"
        ),
        _pseudonymize_ipv6,
    ),
    "date": IdentifierType(
        _standalone_number_pattern(
            r"\d{4}-\d\d-\d\d",
            r"\d{4}/\d\d/\d\d",
            r"\d\d?\.\d\d?\.\d{4}",
            r"\d\d?/\d\d?/\d{4}",
            rf"\d\d?-(?:\d\d?|{_MONTH})-\d{{4}}",
            rf"\d\d? {_MONTH} \d{{4}}",
            rf"{_MONTH} \d\d?, \d{{4}}",
        ),
        _pseudonymize_date,
    ),
}
