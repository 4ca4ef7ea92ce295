from __future__ import annotations

import re
from datetime import date, timedelta
from ipaddress import IPv6Address

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted, settings
from tillhouse.llm import pseudonyms, queries
from tillhouse.llm.feistel import Feistel

# The key and all PII in this module are synthetic test data or published sample numbers.
KEY = "test key"
VALID = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (316) 555-2121"),
    ("phone", "316.555.2121"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "203.0.113.77"),
    ("email", "Ann.lee+7@mail2.example.com"),
    ("date", "1984-02-29"),
    ("date", "31.12.1999"),
    ("date", "25/12/1990"),
    ("date", "25-12-1990"),
    ("date", "12-25-1990"),
]


def pseudonym(text: str, key: str = KEY) -> str:
    return pseudonyms.rewrite_text(text, Feistel(key))[0]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_cipher_is_invertible_permutation(size):
    encrypted = [Feistel(KEY).permute(value, size, "t") for value in range(size)]
    decrypted = [
        Feistel(KEY, inverse=True).permute(ciphertext, size, "t")
        for ciphertext in encrypted
    ]
    assert sorted(encrypted) == decrypted == list(range(size))


@pytest.mark.parametrize("kind, value", VALID)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"é😀 see {value}, or\nagain {value}."
    pseudonymized, spans = pseudonyms.rewrite_text(text, Feistel(KEY))
    first, second = (pseudonymized[start:end] for _, start, end in spans)
    assert (
        first == second != value
        and format_mask(pseudonymized) == format_mask(text)
        and spans[0][0] == kind
    )
    assert pseudonyms.rewrite_text(pseudonymized, Feistel(KEY, inverse=True)) == (
        text,
        spans,
    )
    assert pseudonym(value, "another key") != first


def test_pseudonyms_have_valid_check_digits():
    assert passes_luhn(pseudonym("4111111111111111")) and passes_luhn(
        pseudonym("378282246310005")
    )
    iban = pseudonym("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", pseudonym("+1 (316) 555-2121")) == "1" + pseudonym(
        "316-555-2121"
    ).replace("-", "")
    assert pseudonym("ANN@Example.com").lower() == pseudonym("ann@example.com")
    day = date.fromisoformat(pseudonym("1980-03-05"))
    assert pseudonym("March 5, 1980") == f"{day:%B} {day.day}, {day.year}"
    assert (
        pseudonym("03/05/1980 05.03.1980 1980-03-05T10:00")
        == f"{day:%m/%d/%Y %d.%m.%Y} {day}T10:00"
    )


def test_date_pseudonyms_are_unique_consistent_and_reversible():
    days = [date(1996, 1, 1) + timedelta(offset) for offset in range(366)]
    encrypted_days = [date.fromisoformat(pseudonym(str(day))) for day in days]
    assert len(set(encrypted_days)) == len(days)
    for day, encrypted in zip(days, encrypted_days):
        assert day.day <= 12 or pseudonym(f"{day:%d/%m/%Y}") == f"{encrypted:%d/%m/%Y}"
        assert (
            day.month == 5
            or pseudonym(f"{day.day}-{day:%b-%Y}")
            == f"{encrypted.day}-{encrypted:%b-%Y}"
        )
        assert (
            day.month == 5
            or pseudonym(f"{day:%b} {day.day}, 1996")
            == f"{encrypted:%b} {encrypted.day}, {encrypted.year}"
        )
        text = f"{day:%d/%m/%Y, %m-%d-%Y, %d.%m.%Y}"
        assert (
            pseudonyms.rewrite_text(pseudonym(text), Feistel(KEY, inverse=True))[0]
            == text
        )


def test_ipv6_pseudonyms_are_consistent_across_formats():
    address = IPv6Address("2001:db8:85a3::8a2e:370:7334")
    encrypted = IPv6Address(pseudonym(str(address)))
    text = f"from [{address}]:443, ip:{address.exploded.upper()}."
    assert (
        encrypted != address
        and pseudonym(text)
        == f"from [{encrypted}]:443, ip:{encrypted.exploded.upper()}."
    )
    assert (
        pseudonyms.rewrite_text(pseudonym(text), Feistel(KEY, inverse=True))[0] == text
    )


def test_adjacent_values_are_replaced_independently():
    values = [
        "+1 (605) 555-9305",
        "4111111111111111",
        "86.227.24.100",
        "a.b@example.org",
        "BE68 5390 0754 7034",
        "EUR",
    ]
    values += ["2024", "4111 1111 1111 1111"]
    assert pseudonym(" ".join(values)) == " ".join(map(pseudonym, values))


def test_invalid_values_are_unchanged():
    text = "4111111111111112, DE88370400440532013000, 666-12-3456, 256.1.1.1, 1.2.3.4.5, 2023-02-29, "
    text += "100 200 3000, v4.0 @x, 31/02/1990, 13/13/1990, 0/5/1990, rows[2000::2], 2024:10:30:15, 2001::1::2"
    assert pseudonyms.rewrite_text(text, Feistel(KEY)) == (text, [])


def test_corpus_pseudonymization_replaces_pii_and_round_trips(spark, medium_dir):
    originals = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "text"))
    with settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY}):
        pseudonymized_df = queries.pseudonymized_texts(spark, medium_dir)
    pii_pattern = re.compile(
        r"\S+@\S+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+"
    )
    for row in pseudonymized_df.collect():
        pii_values = [
            match
            for match in pii_pattern.findall(originals[row.doc_id])
            if not match.isdigit() or passes_luhn(match)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == originals[row.doc_id]
    assert (
        dict(
            collect_sorted(
                pseudonyms.depseudonymize(pseudonymized_df, KEY), "doc_id", "text"
            )
        )
        == originals
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    long_text = make_prose(0, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, f"{long_text} 10.0.0.1"),
        (None, "10.0.0.1"),
        (None, "10.0.0.1"),
    ]
    result = pseudonyms.pseudonymize(
        with_conflicting_columns(make_documents(spark, rows), "n_replaced", "spans"),
        KEY,
    )
    address = pseudonym("10.0.0.1")
    assert collect_sorted(result, "doc_id", "text", "n_replaced") == [
        *((doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (50, f"{long_text} {address}", 1),
        (None, address, 1),
        (None, address, 1),
    ]
    assert pseudonyms.pseudonymize(make_documents(spark, []), KEY).collect() == []
