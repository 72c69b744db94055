"""Test that pseudonyms are format-preserving, consistent and collision-free. All PII and keys here are synthetic."""

import hashlib
import ipaddress
import re
from calendar import isleap
from datetime import date, datetime, timedelta

import pytest

from auscult.errors import InvalidInputError
from auscult.llm.pii import pseudonymise
from auscult.llm.queries import pseudonymised_documents
from tests.llm.brute_force import with_clashing_columns

PII_SAMPLES = {
    "Jo.Doe+7@mail.example.org": "email",
    "josé.12@example.com": "email",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782 822463 10005": "card",
    "4111111111111112": "account",
    "192.0.2.77": "ip_address",
    "219-09-9999": "ssn",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
}

NON_PII_TEXTS = [
    None,
    "",
    "Version 2.0, page 12 of 345, at 10:30 in 1999",
    "2023-02-30 31.04.2020 1850-01-01",
    "256.1.1.1 1.2.3.4.5 v1.2.3.4",
    "666-12-3456 GB83WEST12345698765432 9780306406158 4111111111111112",
    "3.1415926535897932 12345678901234567890123",
    "@home, a@b and the key: short",
]


def is_luhn_valid(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def rewrite(documents_of):
    def pseudonymise_texts(texts, key="test key", **options):
        return sorted(
            pseudonymise(documents_of(enumerate(texts)), key, **options).collect()
        )

    return pseudonymise_texts


@pytest.fixture(scope="module")
def pseudonyms(rewrite):
    rows = rewrite(
        [f"See {value}, or ({value})." for value in PII_SAMPLES],
        kinds=set(PII_SAMPLES.values()),
    )
    for row, kind in zip(rows, PII_SAMPLES.values()):
        assert [entry.kind for entry in row.pii] == [kind, kind], row
        assert row.text == "See {0}, or ({0}).".format(row.pii[0].pseudonym)
    return {value: row.pii[0].pseudonym for value, row in zip(PII_SAMPLES, rows)}


def test_replaces_values_and_preserves_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if PII_SAMPLES[value] in ("card", "account"):
            assert (
                is_luhn_valid(pseudonym) == is_luhn_valid(value)
                and pseudonym[0] == value[0]
            )
        if PII_SAMPLES[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(character, 36)) for character in rearranged)) % 97
                == 1
            )
    assert ipaddress.ip_address(pseudonyms["192.0.2.77"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202-555-0143"
    ].replace("-", "")
    formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
        "29/02/2024": "%d/%m/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in formats.items()
            }
        )
        == 1
    )


def test_feistel_network_is_reversible_with_key(pseudonyms):
    def sha256_hex(*parts):
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    digits = [int(digit) for digit in pseudonyms["202-555-0143"] if digit != "-"]
    for round_index in reversed(range(10)):
        seed = sha256_hex(
            sha256_hex("test key") + "phone",
            round_index,
            len(digits),
            *digits[1 - round_index % 2 :: 2],
        )
        for position in range(round_index % 2, len(digits), 2):
            digits[position] = (
                digits[position] - int(sha256_hex(seed, position)[:15], 16)
            ) % 10
    assert "".join(map(str, digits)) == "2025550143"


def test_distinct_values_never_collide(rewrite):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    days = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 23)
    ]
    new_addresses, new_days = (
        row.text.split() for row in rewrite([" ".join(addresses), " ".join(days)])
    )
    assert (
        sorted(new_addresses) == addresses
        and sum(old == new for old, new in zip(addresses, new_addresses)) < 10
    )
    assert len(set(new_days)) == len(days) and all(
        1900 <= date.fromisoformat(day).year <= 2099 for day in new_days
    )


@pytest.mark.parametrize("form", ["%d/%m/%Y", "%m/%d/%Y"])
def test_day_first_and_month_first_dates_remain_valid_and_unique(rewrite, form):
    years = (1900, 1996, 1999, 2000, 2023, 2024, 2099)
    days = [
        date(year, 1, 1) + timedelta(offset)
        for year in years
        for offset in range(365 + isleap(year))
    ]
    (row,) = rewrite([" ".join(day.strftime(form) for day in days)])
    new_days = [datetime.strptime(day, form).date() for day in row.text.split()]
    assert len(set(new_days)) == row.n_pii == len(days)
    assert sum(old == new for old, new in zip(days, new_days)) < 5
    assert {day.year for day in new_days} == set(range(1900, 2100))


def test_detects_secrets_by_key_name(rewrite):
    secret = "0123abcd" * 5
    secret_row, commit_row = rewrite(
        [f'API_TOKEN = "{secret}" and password: {secret}', f"commit {secret}"]
    )
    pseudonym = re.fullmatch(
        r'API_TOKEN = "([0-9a-f]{40})" and password: \1', secret_row.text
    )[1]
    assert pseudonym != secret and commit_row.n_pii == 0


def test_respects_key_and_kinds_arguments(rewrite, pseudonyms):
    (row,) = rewrite(["2024-02-29 192.0.2.77"], key="another key", kinds=["ip_address"])
    day, address = row.text.split()
    assert day == "2024-02-29" and address not in (
        "192.0.2.77",
        pseudonyms["192.0.2.77"],
    )


def test_non_pii_and_invalid_values_are_unchanged(rewrite):
    assert [(row.text, row.pii, row.n_pii) for row in rewrite(NON_PII_TEXTS)] == [
        (text, [], 0) for text in NON_PII_TEXTS
    ]


def test_edge_case_rows(documents_of, pseudonyms):
    long_text = "a" * 500_000 + " 7" * 100_000 + " 192.0.2.77"
    documents = with_clashing_columns(
        documents_of([(None, long_text)] * 2), "pii", "n_pii"
    )
    first, second = pseudonymise(documents, "test key").collect()
    assert first == second and first.n_pii == 1 and first["odd.name"] == "extra"
    assert first.text == long_text.replace("192.0.2.77", pseudonyms["192.0.2.77"])
    assert pseudonymise(documents_of([]), "test key").collect() == []


def test_replaces_only_pii_in_sample_corpus(spark, plain_dir, sample_documents):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\b[0-9a-fA-F]{40}\b"
    )
    rows_by_id = {
        row.doc_id: row for row in pseudonymised_documents(spark, plain_dir).collect()
    }
    assert sum(row.n_pii for row in rows_by_id.values()) > 50
    for document in sample_documents:
        candidates, row = (
            pii_pattern.findall(document["text"]),
            rows_by_id[document["doc_id"]],
        )
        pii_values = [
            value for value in candidates if not value.isdigit() or is_luhn_valid(value)
        ]
        assert all(value in row.text for value in candidates if value not in pii_values)
        assert row.n_pii == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", document["text"])


def test_rejects_empty_key(documents_of):
    with pytest.raises(InvalidInputError):
        pseudonymise(documents_of([]), "")
