"""All names, addresses, numbers and secrets here are made up for the tests."""

import re
import time
from itertools import product

import pytest

from statloom import workspace
from statloom.llm.entities import FEMALE, GIVEN_NAMES, MALE
from statloom.llm.surrogates import replace_personal_data
from tests.support import rows

KEY = "a key for the tests"
SURROGATE_PATTERNS = {
    "kim.78@mail3.corp.test": ("email", r"[a-z]{3}\.\d\d@[a-z]{4}\d\.example\.com"),
    "иван@почта.рф": ("email", r"[а-я]{4}@[а-я]{5}\.example\.com"),
    "+1 (555) 555-0157": ("phone", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
    "555 555 0199": ("phone", r"[2-9]\d\d \d{3} \d{4}"),
    "fe80::1ff:fe23:4567": ("ipv6", r"[a-f]{2}\d\d::\d[a-f]{2}:[a-f]{2}\d\d:\d{4}"),
    "password: madeupwordsforthetest": ("secret", r"password: [a-z]{21}"),
    "+49 30 1234567": ("phone", r"\+49 \d\d \d{7}"),
    "4111 1111 1111 1111": ("card", r"41\d\d( \d{4}){3}"),
    "GB82 WEST 1234 5698 7654 32": ("iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    "221B Quorn Hill Street": (
        "address",
        r"[1-9]\d\d[A-Z] [A-Z][a-z]{4} [A-Z][a-z]{3} Street",
    ),
    "12, rue de la Brume": ("address", r"[1-9]\d, rue de la [A-Z][a-z]{4}"),
    "Calle del Zumbo 7": ("address", r"Calle del [A-Z][a-z]{4} [1-9]"),
    "Quornstraße 14a": ("address", r"[A-Z][a-z]{4}straße [1-9]\d[a-z]"),
    "078-05-1120": ("ssn", r"9\d\d-\d\d-\d{4}"),
    "192.0.2.44": ("ipv4", r"[12]\d\d\.\d\.\d\.\d\d"),
    "2001:db8::8a2e:7334": ("ipv6", r"\d{4}:[a-f]{2}\d::[\da-f]{4}:\d{4}"),
    'token = "00ff00ff00ff00ff1234': ("secret", r'token = "[\da-f]{20}'),
    "ghp_madeUpForTheTest0000": ("secret", r"ghp_[A-Za-z]{16}\d{4}"),
}


def pseudonymize_texts(docs, key=KEY):
    return [
        text for _, text in rows(replace_personal_data(docs, key), "doc_id", "text")
    ]


def test_surrogates_are_valid_and_format_preserving_for_every_entity_kind(texts):
    actual = sorted(
        replace_personal_data(
            texts(*[f"before {value}### after." for value in SURROGATE_PATTERNS]), KEY
        ).collect()
    )
    surrogates = {}
    for row, (value, (kind, pattern)) in zip(
        actual, SURROGATE_PATTERNS.items(), strict=True
    ):
        ((actual_kind, surrogates[kind]),) = row.replaced
        assert (
            actual_kind == kind
            and re.fullmatch(pattern, surrogates[kind])
            and surrogates[kind] != value
        )
        assert row.text == f"before {surrogates[kind]}### after."
    digits = [int(digit) for digit in reversed(surrogates["card"].replace(" ", ""))]
    assert (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )
    iban = surrogates["iban"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_surrogates_are_consistent_across_formats_and_documents(
    texts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    first, second = pseudonymize_texts(
        texts(
            "kim@corp.test|4111-1111-1111-1111|+1 (555) 555-0157|4111111111111112",
            "KIM@CORP.TEST|4111111111111111|555.555.0157|4111111111111112",
        )
    )
    (email, card, phone, order_number), (
        upper_email,
        unformatted_card,
        dotted_phone,
        _,
    ) = first.split("|"), second.split("|")
    assert (
        upper_email == email.upper() != "KIM@CORP.TEST"
        and card.replace("-", "") == unformatted_card
    )
    assert (
        re.sub(r"\D", "", phone) == "1" + dotted_phone.replace(".", "")
        and order_number == "4111111111111112"
    )


def test_name_surrogates_preserve_gender_script_and_coreference(texts):
    latin, cyrillic, with_title = pseudonymize_texts(
        texts(
            "Emma Quorn met Peter Quorn. Later Quorn left Emma.",
            "Ольга Зверева и Иван Зверев",
            "Mrs Ylva Quorn",
        )
    )
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Later \2 left \1\.", latin
    ).groups()
    assert len({female_name, surname, male_name, "Emma", "Peter", "Quorn"}) == 6
    assert female_name in GIVEN_NAMES["Latin", FEMALE] or female_name.endswith("a")
    assert male_name in GIVEN_NAMES["Latin", MALE] or male_name.endswith("o")
    assert re.fullmatch(
        r"[А-Я][а-я]+[ая] [А-Я][а-я]+ева и [А-Я][а-я]+[^ая] [А-Я][а-я]+ев", cyrillic
    )
    assert "Звер" not in cyrillic
    given_name = re.fullmatch(rf"Mrs (\w+) {surname}", with_title)[1]
    assert given_name != "Ylva" and (
        given_name in GIVEN_NAMES["Latin", FEMALE] or given_name.endswith("a")
    )


def test_detects_names_after_initials_and_particles_and_in_uppercase(texts):
    with_initial, with_title, with_particle, with_sharp_s = pseudonymize_texts(
        texts(
            "Emma J. Quorn signed as QUORN.",
            "Dr. A.B. Quorn",
            "Peter van der Quorn",
            "Herr Straßel, or STRASSEL",
        )
    )
    given_name, surname, upper_surname = re.fullmatch(
        r"(\w+) J\. (\w+) signed as (\w+)\.", with_initial
    ).groups()
    assert (
        given_name != "Emma"
        and surname != "Quorn"
        and upper_surname == surname.upper()
        and with_title == f"Dr. A.B. {surname}"
    )
    assert re.fullmatch(rf"(?!Peter)\w+ van der {surname}", with_particle)
    title_case, upper_case = re.fullmatch(
        r"Herr (\w+), or (\w+)", with_sharp_s
    ).groups()
    assert title_case.upper() == upper_case != "STRASSEL"


def test_replaces_middle_names_and_second_surnames_in_any_position(texts):
    with_middle_name, with_two_surnames, without_title, adjacent_names = (
        pseudonymize_texts(
            texts(
                "Mr. John Paul Quorn came. Later Quorn left.",
                "Dr. Juan Carlos Zumbo Brumez came. Later Zumbo and BRUMEZ left.",
                "Emma Ylva Zumbo Brumez",
                "Mr. John Paul Quorn Dr. Zumbo",
            )
        )
    )
    assert not re.search(
        "(?i)Quorn|Zumbo|Brumez|Ylva",
        with_middle_name + with_two_surnames + without_title + adjacent_names,
    )
    given_names, surname = re.fullmatch(
        r"Mr\. (\w+ \w+) (\w+) came\. Later \2 left\.", with_middle_name
    ).groups()
    first_surname, second_surname, upper_surname = re.fullmatch(
        r"Dr\. \w+ \w+ (\w+) (\w+) came\. Later \1 and (\w+) left\.", with_two_surnames
    ).groups()
    assert upper_surname == second_surname.upper() and without_title.endswith(
        f" {first_surname} {second_surname}"
    )
    assert adjacent_names == f"Mr. {given_names} {surname} Dr. {first_surname}"


def test_replaces_names_with_any_number_of_words_and_initials(texts):
    long_name, with_initials = pseudonymize_texts(
        texts("Mrs " + "Ylva " * 5000 + "Quorn", "Dr. A.B.C.D. Zumbo")
    )
    assert len(long_name.split()) == 5002 and not {"Ylva", "Quorn"} & set(
        long_name.split()
    )
    assert re.fullmatch(r"Dr\. A\.B\.C\.D\. (?!Zumbo)\w+", with_initials)


def test_replaces_out_of_vocabulary_names_across_variants_and_documents(texts):
    sentences = [
        "[Torvin] [Okabe] met [Indra] [Velkel] and [Priyal] [Shamra].",
        "[Maria] de la [Cruzel] called.",
        "[Quorn], [Emma] signed.",
        "[EMMA] [ZUMBO] signed.",
        "We asked [Wendel]\n[Brasko] about it.",
        "[Okabe] left the firm. [OKABE] is missed.",
        "[John] [Dearle] Announces The New Tractor.",
        "The tractor is green, the firm announces, and green is brown when the brown mud dries.",
        "Green is what Mr. [Brown] and [Emma] [Green] like. Brown is not.",
        "Große Straße, große Straße. Eine straße ist eine straße, so große wie große es gibt.",
        "They met in Zolta Verdi, near the Quenby Orlop and Harlo University.",
    ]
    actual = pseudonymize_texts(
        texts(*[re.sub(r"[][]", "", sentence) for sentence in sentences])
    )
    surrogates = {}
    for sentence, text in zip(sentences, actual):
        parts = re.split(r"[][]", sentence)
        match = re.fullmatch(r"(\w+)".join(map(re.escape, parts[::2])), text)
        assert match, text
        for name, surrogate in zip(parts[1::2], match.groups()):
            assert (
                surrogates.setdefault(name.lower(), surrogate.lower())
                == surrogate.lower()
            )
            assert name.isupper() == surrogate.isupper()
    assert len({*surrogates, *surrogates.values()}) == 2 * len(surrogates)


def test_text_with_many_names_completes_within_time_limit(texts):
    names = [
        "".join(letters).title()
        for letters in product(*["bdfgklmnprstvzwj", "aeiou"] * 2, "qxjcw")
    ]
    start = time.perf_counter()
    (text,) = pseudonymize_texts(
        texts(" ".join(f"Emma {name} came." for name in names))
    )
    assert time.perf_counter() - start < 60 and len(names) == 32_000
    assert len(set(text.split()[1::3]) - set(names)) == len(names)


def test_surrogates_stay_unique_when_format_space_is_exhausted(texts):
    addresses = [".".join(f"{number:04d}") for number in range(1000, 7000)]
    (text,) = pseudonymize_texts(texts(" ".join(addresses)))
    assert len(set(text.split()) - set(addresses)) == len(addresses)
    assert all(
        re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", address) for address in text.split()
    )


def test_surrogates_are_deterministic_per_key_and_use_no_python_udfs(texts):
    docs = texts("write to kim@corp.test", "or to lee@corp.test")
    assert (
        pseudonymize_texts(docs)
        == pseudonymize_texts(docs.repartition(3))
        != pseudonymize_texts(docs, "another key")
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        replace_personal_data(docs, KEY)._jdf.queryExecution().toString(),
    )


def test_texts_without_personal_data_are_unchanged(texts, awkward, empty):
    clean_texts = [
        "Apache License, Version 2.0.",
        "1999-2004 at 12:30:45, v1.2.3.4.5 or 999.1.1.1",
        "a token: of thanks",
    ]
    clean_texts += [
        "Chapter 12 Of The Story",
        "3 Long Roads and 1 rue",
        "Die Straße 5 km weiter",
    ]
    assert pseudonymize_texts(texts(*clean_texts)) == clean_texts
    assert rows(replace_personal_data(awkward, KEY, report=None)) == rows(awkward)
    assert pseudonymize_texts(empty) == []


def test_pseudonymizes_duplicate_rows_null_id_rows_and_long_texts(table):
    text = "word " * 200_000 + "kim@corp.test"
    docs = table(
        "doc_id bigint, text string, replaced int",
        (1, text, 0),
        (1, text, 0),
        (None, text, 0),
    )
    actual = pseudonymize_texts(docs)
    assert (
        len(actual) == 3
        and len(set(actual)) == 1
        and "kim@" not in actual[0]
        and actual[0].startswith(text[:-13])
    )
