import re

import pytest

from buspulse.llm.entities import GIVEN_NAMES
from buspulse.llm.pii import pseudonymize, surrogate_texts
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)

# All names, addresses and numbers below are synthetic test data.
TEXTS = {
    "formats": "😀 Mail Jo.Doe42@mail.example.org, 192.0.2.17. Card 4111 1111 1111 1111; SSN 000-12-3456!",
    "again": "jo.doe42@MAIL.example.org from 192.000.002.017 paid with 4111111111111111",
    "phones": "+1 (202) 555-0143 or 202.555.0143, abroad +44 20 7946 0958",
    "account": "IBAN DE89 3704 0044 0532 0130 00",
    "credentials": 'token = "00c0ffee00c0ffee00c0ffee", PASSWORD: Made-Up_Pass42',
    "latin": "Mary Quibble met James Quibble. Then Mrs. Quibble left, and Mary slept.",
    "cyrillic": "Ольга Петрова и Иван Петров",
    "clean": "Version 1.2.3.4.5 of 2024-01-15 cost 1234567 at 999.1.1.1; Mary was @ home. token=------------",
    "null": None,
    "empty": "",
    "long": generate_text(0, 50_000) + " 192.0.2.17" * 2_000 + " end",
    "crowded": " ".join(
        f"1.{number // 81 + 1}.{number // 9 % 9 + 1}.{number % 9 + 1}"
        for number in range(300)
    ),
}


def extract_surrogates(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.replacements]


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.fixture(scope="module")
def rows(spark):
    input_rows = [
        (doc_id, text, None, case_name)
        for doc_id, (case_name, text) in enumerate(TEXTS.items())
    ]
    input_rows += [input_rows[0], (None, TEXTS["formats"], None, "formats")]
    return pseudonymize(
        add_conflicting_columns(documents(spark, input_rows), "replacements"), "one key"
    ).collect()


@pytest.fixture(scope="module")
def case(rows):
    return {row.source: row for row in rows}


def test_surrogates_preserve_entity_type_and_format(case):
    assert [span.kind for span in case["formats"].replacements] == [
        "email",
        "ipv4",
        "card",
        "ssn",
    ]
    for name in ("formats", "phones", "account", "credentials"):
        assert shape(case[name].text) == shape(TEXTS[name])
        assert case[name].replacements and not any(
            value in TEXTS[name] for value in extract_surrogates(case[name])
        )
    assert extract_surrogates(case["phones"])[2].startswith("+44 ")
    assert re.fullmatch(
        r"[0-9a-f]{24} \w{4}-\w{9}", " ".join(extract_surrogates(case["credentials"]))
    )


def test_surrogates_have_valid_check_digits(case):
    digits = [int(digit) for digit in reversed(extract_surrogates(case["again"])[2])]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = extract_surrogates(case["account"])[0].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def test_surrogates_are_consistent_across_formats_and_documents(case):
    (email, ip_address, card, _), repeat_surrogates = extract_surrogates(
        case["formats"]
    ), extract_surrogates(case["again"])
    assert [repeat_surrogates[0].lower(), *repeat_surrogates[1:]] == [
        email.lower(),
        ip_address,
        card.replace(" ", ""),
    ]
    with_country_code, without_country_code, _ = (
        re.sub(r"\D", "", phone) for phone in extract_surrogates(case["phones"])
    )
    assert with_country_code == "1" + without_country_code


def test_name_surrogates_preserve_gender_script_and_shared_surnames(case):
    mary, surname, james, *later_mentions = extract_surrogates(case["latin"])
    assert (
        later_mentions == [surname, surname, mary]
        and surname != "Quibble"
        and surname.istitle()
    )
    assert mary in set(GIVEN_NAMES["latin", "female"].split()) - {"Mary"}
    assert james in set(GIVEN_NAMES["latin", "male"].split()) - {"James"}
    olga, feminine_surname, ivan, masculine_surname = extract_surrogates(
        case["cyrillic"]
    )
    assert (
        olga in GIVEN_NAMES["cyrillic", "female"]
        and ivan in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", masculine_surname)
        and masculine_surname != "Петров"
        and feminine_surname == masculine_surname + "а"
    )


def test_resolves_surrogate_collisions_in_small_value_space(case):
    assert (
        len(set(extract_surrogates(case["crowded"])) - set(TEXTS["crowded"].split()))
        == 300
    )


def test_handles_edge_case_rows(rows, case):
    assert (
        len(rows) == len(TEXTS) + 2
        and len({row.text for row in rows if row.source == "formats"}) == 1
    )
    assert_conflicting_columns_preserved(rows)
    assert all(
        (case[name].text, case[name].replacements) == (TEXTS[name], [])
        for name in ("clean", "null", "empty")
    )
    assert case["long"].text == TEXTS["long"].replace(
        "192.0.2.17", extract_surrogates(case["formats"])[1]
    )


def test_different_key_produces_different_surrogates(spark, case):
    other_key_row = pseudonymize(
        create_documents_from_texts(spark, [TEXTS["formats"]]), "another key"
    ).first()
    assert not set(extract_surrogates(other_key_row)) & set(
        extract_surrogates(case["formats"])
    )


def test_handles_empty_input(spark):
    assert (
        pseudonymize(create_documents_from_texts(spark, []), "one key").collect() == []
    )


def test_replaces_only_pii_in_sample_corpus(spark, corpus):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|[0-9a-f]{40}"
    )
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus, "documents")}
    pseudonymized_rows = surrogate_texts(spark, corpus).collect()
    assert len(pseudonymized_rows) == len(texts) and any(
        row.n_replaced for row in pseudonymized_rows
    )
    for row in pseudonymized_rows:
        pii_values = pii_pattern.findall(texts[row.doc_id])
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])
