"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import re
import unicodedata
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyreel.llm.dates import parse_date
from tallyreel.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from tallyreel.llm.pii import assign_surrogates, pseudonymize_pii, surrogate_report
from tallyreel.llm.surrogates import generate_surrogate, format_surrogate
from tallyreel.sources.literals import create_literal_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

KEY = b"key of the tests"
FRAGMENTS = [*" .-@:='\"+()1ßİ٣漢\n_", "Mr", "Anna", "token", "555", "ab", ".com"]

PII_CASES = [
    ("write to {}.", "Jo.Ann+x@mail7.example.com", "email"),
    ("***{}###", "пошта@пример.рф", "email"),
    ("call +1 {} 9", "(017) 555-7713", "phone"),
    ("call +49{}", " 30 1234567", "phone"),
    ("Tel.: (0{}", "30) 123 45-67", "phone"),
    ("phone {} 24 hours", "202-555-0143", "phone"),
    ("teléfono {}.", "912 345 678", "phone"),
    ("Passport no. {},", "C01X00T47", "national_id"),
    ("{}!!", "4111 1111 1111 1111", "card"),
    ("{}", "9807915762804490", "card"),
    ("from {}.", "192.0.2.17", "ipv4"),
    ("[{}]:80", "2001:db8::8a2e:370:7334", "ipv6"),
    ("{}", "00:1A:2B:3C:4D:5E", "mac"),
    ("no. {}", "078-05-1120", "national_id"),
    ("pay {} now", "DE89 3704 0044 0532 0130 00", "iban"),
    ('token = "{}"', "0b96a8c8d79c4a5085c919698889f59b72ab7bb6", "secret"),
    ("password={}!!", "onlyLettersHere", "secret"),
    ("AKIA{}", "MADEUP0000EXAMPL", "secret"),
    ("Bearer sk_test_{}", "madeUp0000madeUp0000", "secret"),
    ("Authorization: Bearer {}", "madeUp0000madeUp0000", "secret"),
    ("Bearer eyJ{}", "madeUpHead0madeUpHead.madeUpBody1.madeUpSign2", "secret"),
    ("postgres://app:{}@db.example.com/shop", "madeUpWord", "secret"),
    (
        "-----BEGIN PRIVATE KEY-----\n{}-----END PRIVATE KEY-----",
        "madeUp+0/madeUp\n" * 3,
        "secret",
    ),
    ("at 221B {} Street, upstairs", "Old Quillon", "street"),
    ("Die {}straße 12", "Quillon", "street"),
    ("in der {}-Str. 3a", "Anna-Quillon", "street"),
    ("au 8, rue de la {}.", "Quillonne", "street"),
    ("en la calle del {}, 45", "Quillon", "street"),
]


def extract_mentions(text: str) -> list[tuple[str, str]]:
    return [
        (text[mention.start : mention.end], mention.kind)
        for mention in find_mentions(text)
    ]


def shape(text: str) -> list[str]:
    """Map letters and digits to their script and Unicode category; keep other characters as is."""
    return [
        (
            unicodedata.name(char).split()[0] + unicodedata.category(char)
            if char.isalnum()
            else char
        )
        for char in text
    ]


@pytest.mark.parametrize(("context", "spelling", "kind"), PII_CASES)
def test_detects_pii_and_generates_keyed_format_preserving_surrogate(
    context, spelling, kind
):
    text = context.format(spelling)
    assert extract_mentions(text) == [(spelling, kind)]
    [mention] = find_mentions(text)
    surrogate, other_key_surrogate = (
        format_surrogate(kind, generate_surrogate(k, kind, mention.value, 0), spelling)
        for k in (KEY, b"x")
    )
    assert len({spelling, surrogate, other_key_surrogate}) == 3
    assert shape(surrogate) == shape(spelling)
    assert extract_mentions(context.format(surrogate)) == [(surrogate, kind)]


def test_ignores_non_pii_numbers_and_words():
    text = (
        "Version 2.0. On 2024-02-12 at 12:30:45, build 1.2.3.4.5 took 1707740000000 ms; 999.1.1.1; "
        "pi is 3.1415926535897932. Anna. The token is short, a@b is no address. New York Times "
        "saw Wall Street fall 3 days running; see https://example.com:8080/a. My name is unknown."
    )
    assert extract_mentions(text) == []


def test_detects_all_mentions_of_a_name():
    text = "Smith left. Mary Smith met Mr. Quillon Van-Dyke and Dr. Okafor; Mary, Иван Петров."
    assert extract_mentions(text) == [
        *[
            ("Smith", "name"),
            ("Mary", "female_name"),
            ("Smith", "name"),
            ("Quillon", "male_name"),
        ],
        *[
            ("Van", "name"),
            ("Dyke", "name"),
            ("Okafor", "name"),
            ("Mary", "female_name"),
        ],
        *[("Иван", "male_name"), ("Петров", "name")],
    ]


def test_detects_unlisted_names_after_introduction_phrases():
    text = "My name is Quillon Okafor. Call Okafor. Je m'appelle Madame Zubiri, me llamo Carmen."
    assert extract_mentions(text) == [
        *[("Quillon", "name"), ("Okafor", "name"), ("Okafor", "name")],
        *[("Zubiri", "name"), ("Carmen", "female_name")],
    ]


def test_normalizes_street_across_house_numbers_and_formats():
    text = "1 Quillon Street, 22 Quillon St. and Quillonstr. 3"
    assert [mention[2:] for mention in find_mentions(text)] == [
        ("street", "quillon")
    ] * 3


def test_normalizes_local_and_international_phone_numbers_to_same_entity():
    mentions = find_mentions("Telefon 030/1234567 or +49 30 1234567")
    assert [mention[2:] for mention in mentions] == [("phone", "301234567")] * 2


@pytest.mark.parametrize(
    ("context", "spelling", "respelled"),
    [
        ("DOB: {}", "1984-03-01", "1987-08-22"),
        ("geb. {}.", "01.03.1984", "22.08.1987"),
        ("date of birth is {}", "3/1/1984", "8/22/1987"),
        ("Born on {} in town", "March 1st, 1984", "August 22nd, 1987"),
        ("BORN {}", "1 MARCH 1984", "22 AUGUST 1987"),
        ("geboren am {}", "1. März 1984", "22. August 1987"),
        ("née le {}", "1er mars 1984", "22 août 1987"),
        ("nacida el {}", "1 de marzo de 1984", "22 de agosto de 1987"),
    ],
)
def test_normalizes_birth_date_and_preserves_format_in_surrogate(
    context, spelling, respelled
):
    text = context.format(spelling)
    [(start, end, kind, value)] = find_mentions(text)
    assert (text[start:end], kind, value) == (spelling, "birth_date", "1984-03-01")
    assert format_surrogate(kind, "1987-08-22", spelling) == respelled


def test_context_keywords_match_only_valid_dates_and_numbers():
    assert parse_date("13/04/1984").day == date(1984, 4, 13)
    text = "Born 30.02.1984, stubborn 1984-03-01, born in 1984; passport REQUIRED; phone 2024-02-12"
    assert extract_mentions(text) == []


def test_birth_date_surrogates_are_unique_when_corpus_covers_every_day(spark):
    days = [(date(1980, 1, 1) + timedelta(n)).isoformat() for n in range(3653)]
    report_df = surrogate_report(
        create_documents_df(spark, enumerate(f"born {day}" for day in days)), KEY
    )
    surrogates = {
        days[row.doc_id]: row.text.removeprefix("born ") for row in report_df.collect()
    }
    assert sorted(surrogates.values()) == days
    assert all(day != surrogate for day, surrogate in surrogates.items())


def test_name_surrogates_preserve_gender_and_script():
    for kind, name_lists in GIVEN_NAMES.items():
        for names in map(str.split, name_lists):
            surrogates = [generate_surrogate(KEY, kind, name, 0) for name in names]
            assert sorted(surrogates) == sorted(names)
            assert all(map(str.__ne__, surrogates, names))
    assert re.fullmatch("[а-я]{4}ова", generate_surrogate(KEY, "name", "петрова", 0))


def test_surrogates_have_valid_check_digits():
    for attempt in range(12):
        assert (
            luhn_remainder(generate_surrogate(KEY, "card", "4111111111111111", attempt))
            == 0
        )
        assert (
            iban_remainder(
                generate_surrogate(KEY, "iban", "de89370400440532013000", attempt)
            )
            == 1
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_every_detected_mention_has_a_surrogate(fragments):
    text = "".join(fragments)
    for start, end, kind, value in find_mentions(text):
        assert all(
            format_surrogate(
                kind, generate_surrogate(KEY, kind, value, n), text[start:end]
            )
            for n in (0, 20)
        )


def test_surrogates_avoid_collisions_when_value_space_is_nearly_exhausted(spark):
    addresses = [f"1.{i // 100}.{i // 10 % 10}.{i % 10}" for i in range(1000)]
    names = [consonant + vowel for consonant in "bcdfghklmnprstvz" for vowel in "aeiou"]
    rows = [
        *(("ipv4", value) for value in addresses),
        *(("name", value) for value in names),
    ]
    surrogates_df = assign_surrogates(
        create_literal_df(spark, rows, "kind string, value string"), KEY
    )
    pairs = [(row.value, row.surrogate) for row in surrogates_df.collect()]
    assert sorted(value for value, _ in pairs) == sorted(addresses + names)
    assert len({text for pair in pairs for text in pair}) == 2 * len(rows)


def test_surrogates_are_consistent_across_documents_and_formats(spark, either_scale):
    first_text = "😀 Mary Smith|jo@example.com|(202) 555-0143|Smith"
    second_text = (
        "filler " * 50_000 + "Mary Jones|JO@EXAMPLE.COM|202.555.0143|al@example.com"
    )
    rows = [(1, first_text), (2, second_text), (3, "Nothing here."), (4, None), (5, "")]
    rows += [(None, f"{i} jo@example.com") for i in range(30)]
    report_rows = surrogate_report(create_documents_df(spark, rows), KEY).collect()
    by_id = {row.doc_id: row for row in report_rows}

    name, email, phone, surname = by_id[1].text.removeprefix("😀 ").split("|")
    name_2, email_2, phone_2, other_email = (
        by_id[2].text.removeprefix("filler " * 50_000).split("|")
    )
    assert name.split() == [name_2.split()[0], surname] and name_2.split()[1] != surname
    assert email_2 == email.upper() and email != other_email
    assert phone_2 == re.sub(r"\((\d+)\) (\d+)-", r"\1.\2.", phone)
    assert {row.text.split()[1] for row in report_rows if row.doc_id is None} == {email}
    assert not re.search(
        "(?i)mary|smith|jones|example|0143", by_id[1].text + by_id[2].text
    )
    assert by_id[1][2:] == (5, "email,female_name,name,phone")
    assert [tuple(by_id[i]) for i in (3, 4, 5)] == [(*row, 0, "") for row in rows[2:5]]


def test_pseudonymize_pii_preserves_rows_and_columns(spark):
    duplicate_rows = [(1, "at 10.0.0.1")] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*duplicate_rows, (2, None)])
    )
    pseudonymized_row = (1, f"at {generate_surrogate(KEY, 'ipv4', '10.0.0.1', 0)}")
    actual = assert_extra_columns_preserved(pseudonymize_pii(docs_df, KEY), docs_df)
    assert Counter(actual) == {pseudonymized_row: 2, (2, None): 1}


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert surrogate_report(create_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="secret key"):
        surrogate_report(create_documents_df(spark, []), b"")
