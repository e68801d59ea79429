"""Tests for PII surrogate replacement. All names, numbers and secrets here are synthetic."""

import ipaddress
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import make_df, get_physical_plan, values
from transitlake.llm.entities import find_entities
from transitlake.llm.names import GIVEN_NAMES
from transitlake.llm.surrogates import replace_entities, build_surrogate_table

KEY = "made-up key"
IDENTIFIERS = [
    ("email", "", "Pat.Lee42@mail.example.org"),
    ("email", "", "почта@пример.example"),
    ("phone", "+1 ", "(415) 555-0134"),
    ("phone", "+44 ", "20 7946 0958"),
    ("ipv4", "", "192.0.2.17"),
    ("ipv6", "", "2001:db8::8a2e:7334"),
    ("mac", "", "00:00:5E:00:53:AF"),
    ("card", "", "4111 1111 1111 1111"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "", "987-65-4320"),
    ("secret", 'api_key = "', "0123456789abcdef0123456789abcdef"),
]
PII_FREE_TEXTS = [
    "Version 2.0 of 2024-05-17 costs 1,299.00, up 12.5% at 10:30:15; see section 1.2.3.4.5.",
    "The GNU General Public License applies. A token: something. Anna went home. Write @me.",
]
TEXT_WITH_NAMES = "Anna Petrova met Mr. John O'Hara. Petrova thanked John. Ольга Иванова и Иван Иванов."
FORMAT_VARIANTS = [
    "PAT.LEE42@MAIL.EXAMPLE.ORG",
    "415.555.0134",
    "4111111111111111",
    "Dr. Petrova",
]
TEXTS = [f"é {prefix}{value}!" for _, prefix, value in IDENTIFIERS] + [
    TEXT_WITH_NAMES,
    *FORMAT_VARIANTS,
    *PII_FREE_TEXTS,
    *EDGE_CASE_TEXTS,
]


def layout(text: str) -> str:
    for char_range, symbol in (("0-9", "9"), ("a-z", "a"), ("A-Z", "A"), ("а-я", "я")):
        text = re.sub(f"[{char_range}]", symbol, text)
    return text


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each input text to its output after entity replacement."""
    result = replace_entities(documents(spark, TEXTS), KEY)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    return {
        TEXTS[doc_id]: row.text for doc_id, row in collect_by_doc_id(result).items()
    }


def get_surrogate(replaced: dict, value: str) -> str:
    prefix = next(
        prefix for _, prefix, identifier in IDENTIFIERS if identifier == value
    )
    return replaced[f"é {prefix}{value}!"].removeprefix(f"é {prefix}").removesuffix("!")


def test_find_entities_returns_kind_and_offset(spark):
    text = " ".join(prefix + value for _, prefix, value in IDENTIFIERS)
    entities = values(
        find_entities(documents(spark, [f"😀{text}"])), "start", "kind", "value"
    )
    assert entities == [
        (text.index(value) + 1, kind, value) for kind, _, value in IDENTIFIERS
    ]


@pytest.mark.parametrize("value", [value for *_, value in IDENTIFIERS])
def test_surrogate_differs_but_preserves_format_and_script(replaced, value):
    assert get_surrogate(replaced, value) != value
    assert layout(get_surrogate(replaced, value)) == layout(value)


def test_surrogates_pass_checksum_and_format_validation(replaced):
    card = [
        int(digit)
        for digit in get_surrogate(replaced, "4111 1111 1111 1111")
        if digit != " "
    ]
    assert card[0] == 4
    assert (sum(sum(divmod(2 * d, 10)) for d in card[::2]) + sum(card[1::2])) % 10 == 0
    iban = get_surrogate(replaced, "DE89 3704 0044 0532 0130 00").replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )
    ipaddress.ip_address(get_surrogate(replaced, "192.0.2.17"))
    ipaddress.ip_address(get_surrogate(replaced, "2001:db8::8a2e:7334"))
    assert get_surrogate(replaced, "Pat.Lee42@mail.example.org").endswith(".org")


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) ([A-Z][a-z]+ova) met Mr\. (\w+) \S+ \2 thanked \3\. "
    pattern += r"(\w+) [А-я]+ова и (\w+) [А-я]+ов\."
    latin_female, surname, latin_male, cyrillic_female, cyrillic_male = re.fullmatch(
        pattern, replaced[TEXT_WITH_NAMES]
    ).groups()
    assert latin_female in GIVEN_NAMES["Latin", "female"]
    assert cyrillic_female in GIVEN_NAMES["Cyrillic", "female"]
    assert (
        latin_male in GIVEN_NAMES["Latin", "male"]
        and cyrillic_male in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert set(TEXT_WITH_NAMES.split()) & set(replaced[TEXT_WITH_NAMES].split()) == {
        "met",
        "Mr.",
        "thanked",
        "и",
    }
    assert replaced["Dr. Petrova"] == f"Dr. {surname}"


def test_surrogates_are_consistent_across_documents_and_formats(replaced):
    email, phone, card = (replaced[text] for text in FORMAT_VARIANTS[:3])
    assert email == get_surrogate(replaced, "Pat.Lee42@mail.example.org").upper()
    assert phone.split(".") == re.findall(
        r"\d+", get_surrogate(replaced, "(415) 555-0134")
    )
    assert card == get_surrogate(replaced, "4111 1111 1111 1111").replace(" ", "")


def test_pii_free_and_edge_case_texts_are_unchanged(replaced):
    assert [
        replaced[text] for text in PII_FREE_TEXTS + EDGE_CASE_TEXTS
    ] == PII_FREE_TEXTS + EDGE_CASE_TEXTS


def test_surrogates_are_determined_by_key(spark, replaced):
    docs = documents(spark, FORMAT_VARIANTS[:1])
    same_key_text, other_key_text, derived_key_text = (
        replace_entities(docs, key).first().text for key in (KEY, "other", None)
    )
    assert (
        same_key_text == replaced[FORMAT_VARIANTS[0]]
        and len({FORMAT_VARIANTS[0], same_key_text, other_key_text, derived_key_text})
        == 4
    )


def test_surrogates_are_unique_when_value_space_is_exhausted(spark):
    originals = [f"{number:02}" for number in range(70)]
    identities = make_df(
        spark, "kind string, identity string", [("phone", x) for x in originals * 2]
    )
    surrogates = values(build_surrogate_table(identities, KEY), "surrogate")
    assert len(set(surrogates) - set(originals)) == len(surrogates) == 70
    assert 20 <= sum(len(surrogate) == 2 for surrogate in surrogates) <= 30


def test_replaces_entities_in_long_duplicate_and_null_id_rows(spark):
    rows = [
        (1, "a@example.org"),
        (1, "a@example.org"),
        (1, "x 192.0.2.1"),
        (None, "a@example.org"),
    ]
    rows.append((2, "some words and a@example.org " * 20_000))
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    result = replace_entities(docs, KEY, count_as="n")
    assert result.columns == [*docs.columns, "n"]
    assert values(result, "n") == [1, 1, 1, 1, 20_000]
    assert not any(
        "example" in text or "192.0.2.1" in text for text in values(result, "text")
    )
    assert replace_entities(documents(spark, [])).isEmpty()
