"""Test that pseudonyms are format-preserving, valid, consistent and reversible. All keys and PII are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tillbook.llm.feistel import FeistelPermutation
from tillbook.llm.pseudonyms import Pseudonyms, pseudonymise, depseudonymise

KEY = b"made up for the tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "219-09-9999": "ssn",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "12/25/1990": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "Ann.Lee+7@mail.example.com": "email",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "10.01.1.1",
    "2023-02-29",
    "1815-06-18",
    "a4111111111111111",
    "3.4111111111111111",
    "1,234,567 or 555-0143 at 12:30, @home",
]


def format_mask(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def pseudonymise_value(value: str, key: bytes = KEY) -> str:
    return Pseudonyms(key).rewrite(value)[0]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_a_permutation_for_any_domain_size(size):
    cipher = FeistelPermutation(KEY, "test", size)
    encrypted = [cipher.encrypt(value) for value in range(size)]
    assert (
        sorted(encrypted)
        == [cipher.decrypt(value) for value in encrypted]
        == list(range(size))
    )
    assert size == 1 or all(cipher.shift(value, 1) != value for value in range(size))


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
def test_pseudonym_is_a_different_valid_value_with_same_format(value, kind):
    text = f"é, ({value})."
    rewritten, spans = Pseudonyms(KEY).rewrite(text)
    assert spans == [(kind, 4, 4 + len(value))]
    assert value not in rewritten and format_mask(rewritten) == format_mask(text)
    assert Pseudonyms(KEY, steps=-1).rewrite(rewritten) == (text, spans)
    assert pseudonymise_value(text, b"another key") != rewritten


@pytest.mark.parametrize("text", NON_PII_SAMPLES)
def test_values_failing_validation_are_unchanged(text):
    assert Pseudonyms(KEY).rewrite(text) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_value("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_value("4111111111111111")
    assert pseudonymise_value("ANN@example.com").lower() == pseudonymise_value(
        "ann@example.com"
    )
    assert pseudonymise_value("+1 202-555-0143") == "+1 " + pseudonymise_value(
        "202-555-0143"
    )
    assert date.fromisoformat(pseudonymise_value("1984-02-29")).strftime(
        "%d/%m/%Y"
    ) == pseudonymise_value("29/02/1984")


def test_detects_adjacent_pii_values():
    values = [
        "+1 (202) 555-0143",
        "4111111111111111",
        "192.0.2.17",
        "ann@example.com",
        "1984-02-29",
    ]
    values.insert(2, "BE68 5390 0754 7034")
    for text in (
        " ".join(values),
        " ".join(reversed(values)),
        "### ".join(values),
        " AND ".join(values),
    ):
        _, spans = Pseudonyms(KEY).rewrite(text)
        assert sorted(text[start:end] for _, start, end in spans) == sorted(values)


@settings(max_examples=200)
@given(st.ip_addresses(v=4), st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_ip_addresses_and_dates_round_trip(address, day):
    text = f"{address} on {day}T12:00 or {day:%m/%d/%Y}"
    rewritten, spans = Pseudonyms(KEY).rewrite(text)
    assert len(spans) == 3 and Pseudonyms(KEY, steps=-1).rewrite(rewritten)[0] == text


def test_pseudonymise_is_consistent_reversible_and_preserves_non_pii(spark):
    texts = [
        "pay 4111111111111111",
        f"{generate_text(1, 50_000)} {'7' * 50_000} 4111111111111111",
        *EDGE_CASE_TEXTS,
    ]
    pseudonymised_df = pseudonymise(documents(spark, texts).repartition(3), KEY)
    first, second, *non_pii_rows = collect_sorted_by_id(pseudonymised_df)
    assert (
        first.text[-16:] == second.text[-16:] == pseudonymise_value("4111111111111111")
    )
    assert first.pii_spans == [("card", 4, 20)]
    assert [(row.text, row.pii_spans) for row in non_pii_rows] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert [
        row.text for row in collect_sorted_by_id(depseudonymise(pseudonymised_df, KEY))
    ] == texts


def test_rejects_empty_key():
    with pytest.raises(ValueError, match="key"):
        Pseudonyms(b"")
