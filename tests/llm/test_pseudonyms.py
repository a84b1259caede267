"""Test that pseudonyms preserve format, validity and linkability and are reversible with the key.

All keys, numbers and addresses in this file are synthetic test data.
"""

import hmac
import math
import re
from datetime import date

import pytest

from namesieve.llm import jobs
from namesieve.llm.feistel import Feistel
from namesieve.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.corpus import documents, sort_rows, collect_sorted
from tests.support import session_settings

KEY = b"sixteen bytes or more"

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "+1 (555) 555-0142": "phone",
    "555.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "29/02/2020": "date",
    "February 29, 2020": "date",
    "29 February 2020": "date",
    "Jo.Doe42@example.com": "email",
    "jo.doe42@example.com": "email",
    "4222 2222 2222 2": "card",
    "6011 0009 9013 9420 007": "card",
    "6011000990139420007": "card",
    "1850-01-01": "date",
    "0012-01-05": "date",
    "31.12.9999": "date",
    "anna@münchen.de": "email",
    "anna@a.b.c.d.e.f.g.h.i.j.example.com": "email",
    "x" * 5_000 + "@example.com": "email",
}
INVALID_PII = (
    "4111111111111112 DE88370400440532013000 000-45-6789 666-45-6789 999.1.2.3 1.2.3.4.5"
    " 2021-02-29 0000-01-05 13/13/2020 version 4.0 x4111111111111111 12345 a@b"
)


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    values, pseudonym_by_value = list(VALID_PII), {}
    docs = documents(
        spark, [(doc_id, f"Für {value}, ok.") for doc_id, value in enumerate(values)]
    )
    for doc_id, text, _, ((pii_type, start, end),) in collect_sorted(
        pseudonymize(docs, KEY)
    ):
        assert (text[:start], pii_type, text[end:]) == (
            "Für ",
            VALID_PII[values[doc_id]],
            ", ok.",
        )
        pseudonym_by_value[values[doc_id]] = text[start:end]
    return pseudonym_by_value


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_is_invertible_permutation_for_any_domain_size(size):
    permuted = [Feistel(KEY).number("t", value, size) for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        Feistel(KEY, True).number("t", value, size) for value in permuted
    ] == sorted(permuted)


def test_changes_values_but_preserves_formats_and_checksums(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert shape(pseudonym) == shape(value) or "February" in value
    card = list(map(int, pseudonyms["4111111111111111"]))
    assert (
        sum(card[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in card[::2])
    ) % 10 == 0
    iban = pseudonyms["DE89370400440532013000"]
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (555) 555-0142"]) == "1" + digits(
        pseudonyms["555.555.0142"]
    )
    assert (
        pseudonyms["Jo.Doe42@example.com"].lower() == pseudonyms["jo.doe42@example.com"]
    )
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert pseudonyms["02/29/2020"] == f"{day:%m/%d/%Y}"
    assert (
        digits(pseudonyms["6011 0009 9013 9420 007"])
        == pseudonyms["6011000990139420007"]
    )
    assert pseudonyms["29/02/2020"] == f"{day:%d/%m/%Y}"
    assert pseudonyms["29.02.2020"] == f"{day:%d.%m.%Y}"
    assert pseudonyms["29 February 2020"] == f"{day.day} {day:%B %Y}"


@pytest.mark.parametrize("day_first", [False, True])
def test_date_pseudonyms_are_unique_and_consistent_across_formats(spark, day_first):
    primary, fallback = ("%m/%d/%Y", "%d/%m/%Y")[:: -1 if day_first else 1]

    def render_all_formats(day: date) -> str:
        formats = ["%Y-%m-%d", "%d.%m.%Y", f"%B {day.day}, %Y", primary] + [
            fallback
        ] * (day.day > 12)
        return "; ".join(map(day.strftime, formats))

    ordinals = range(date(1999, 1, 1).toordinal(), date(2005, 1, 1).toordinal())
    rows = [
        (ordinal, render_all_formats(date.fromordinal(ordinal))) for ordinal in ordinals
    ]
    masked_df = pseudonymize(documents(spark, rows), KEY, day_first)
    texts = [text for _, text, *_ in collect_sorted(masked_df)]
    assert texts == [
        render_all_formats(date.fromisoformat(text[:10])) for text in texts
    ]
    assert len(set(texts)) == len(ordinals)
    assert collect_sorted(
        depseudonymize(masked_df, KEY, day_first).select("doc_id", "text")
    ) == sort_rows(rows)


def test_replaces_entire_email_local_part_in_any_script(spark):
    names = [
        "José.García",
        "Иван.Петров",
        "山田太郎",
        "straße",
        "İlker",
        "jose\u0301phine",
    ]
    rows = [(doc_id, f"({name}@example.com)") for doc_id, name in enumerate(names)]
    masked_df = pseudonymize(documents(spark, rows), KEY)
    for doc_id, text, _, spans in collect_sorted(masked_df):
        assert spans == (("email", 1, len(text) - 1),)
        assert (
            sum(old == new for old, new in zip(names[doc_id], text[1:]))
            <= len(names[doc_id]) // 3
        )
    assert collect_sorted(
        depseudonymize(masked_df, KEY).select("doc_id", "text")
    ) == sort_rows(rows)


def test_detects_pii_regardless_of_surrounding_text(spark):
    iban = "BE68 5390 0754 7034"
    card = "4111 1111 1111 1111"
    cases = [
        ("", iban, " BANK"),
        ("card_", digits(card), "_old"),
        ("2024 ", card, " 2027"),
    ]
    cases += [("", card, f" {code}") for code in range(100, 130)]
    rows = list(
        enumerate(
            f"{value}; {prefix}{value}{suffix}" for prefix, value, suffix in cases
        )
    )
    for doc_id, text, n_pii, _ in collect_sorted(
        pseudonymize(documents(spark, rows), KEY)
    ):
        (prefix, value, suffix), pseudonym = cases[doc_id], text.partition(";")[0]
        assert (text, n_pii) == (
            f"{pseudonym}; {prefix}{pseudonym}{suffix}",
            2,
        ) and pseudonym != value


def test_pseudonymizes_any_parenthesized_area_code_after_country_code(spark):
    rows = [(area_code, f"+1 ({area_code:03d}) 555-0142") for area_code in range(1000)]
    masked_df = pseudonymize(documents(spark, rows), KEY)
    for area_code, text, _, spans in collect_sorted(masked_df):
        assert spans == (("phone", 0, 17),)
        assert text != rows[area_code][1] and shape(text) == shape(rows[area_code][1])
        assert (text[4] in "01") == (area_code < 200)
    assert collect_sorted(
        depseudonymize(masked_df, KEY).select("doc_id", "text")
    ) == sort_rows(rows)


def test_long_text_round_trips_only_with_correct_key(spark):
    text = "; ".join([*VALID_PII, "word " * 50_000, INVALID_PII, *VALID_PII])
    masked_df = pseudonymize(documents(spark, [(1, text)]), KEY)
    assert collect_sorted(depseudonymize(masked_df, KEY).drop("spans")) == [
        (1, text, 2 * len(VALID_PII))
    ]
    assert depseudonymize(masked_df, b"another key of some length").first().text != text


def test_texts_without_valid_pii_are_unchanged(spark, rows):
    rows = rows and [*rows, (12, INVALID_PII)]
    expected = sort_rows((doc_id, text, 0, ()) for doc_id, text in rows)
    assert collect_sorted(pseudonymize(documents(spark, rows), KEY)) == expected


def test_rejects_short_key_and_omits_key_from_repr(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(documents(spark, []), b"short")
    assert "sixteen" not in repr(Feistel(KEY))


def feistel_permute(tweak: str, symbols: list, alphabets: list) -> list:
    """Permute mixed-radix symbols using textbook Feistel rounds (half swaps) and cycle walking."""
    radixes = list(map(len, alphabets))
    weights = [math.prod(radixes[i + 1 :]) for i in range(len(radixes))]
    number = sum(
        weight * alphabet.index(symbol)
        for weight, alphabet, symbol in zip(weights, alphabets, symbols)
    )
    size = math.prod(radixes)
    modulus = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(number, modulus)
        for round_idx in range(10):
            digest = hmac.new(
                KEY, f"{tweak}|{size}|{round_idx}|{right}".encode(), "sha256"
            ).hexdigest()
            left, right = right, (left + int(digest, 16)) % modulus
        if (number := left * modulus + right) < size:
            return [
                alphabet[number // weight % len(alphabet)]
                for weight, alphabet in zip(weights, alphabets)
            ]


def passes_luhn(card: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in card[-2::-2])
    return sum(map(int, doubled + card[::-2])) % 10 == 0


def reference_pseudonymize(text: str) -> str:
    """Pseudonymize the four PII types in the sample data, independently of the library code."""
    digit_chars = "0123456789"
    letters = "abcdefghijklmnopqrstuvwxyz"

    def replace_matches(value: str, pattern: str, replacements: list) -> str:
        return re.sub(pattern, lambda _: str(replacements.pop(0)), value)

    def pseudonymize_match(match: re.Match) -> str:
        value, number = match[0], digits(match[0])
        if match["mailbox"]:
            chars = re.findall("[a-z0-9]", match["mailbox"].lower())
            alphabets = [
                digit_chars if char in digit_chars else letters for char in chars
            ]
            permuted = feistel_permute(
                f"email {match['domain'].lower()}", chars, alphabets
            )
            return (
                replace_matches(match["mailbox"], "[a-z0-9]", permuted)
                + "@"
                + match["domain"]
            )
        if match["phone"]:
            leading_digits = "01" if number[1] in "01" else digit_chars[2:]
            permuted = feistel_permute(
                "phone 1", number[1:], [leading_digits] + [digit_chars] * 9
            )
            return replace_matches(value, r"\d", [1, *permuted])
        if match["ip"]:
            octets = list(map(int, value.split(".")))
            domains = [
                [n for n in range(256) if len(str(n)) == len(str(octet))]
                for octet in octets
            ]
            return replace_matches(
                value, r"\d+", feistel_permute("ip", octets, domains)
            )
        if not passes_luhn(number):
            return value
        payload = number[0] + "".join(
            feistel_permute("card", number[1:-1], [digit_chars] * 14)
        )
        (card,) = filter(
            passes_luhn, (payload + check_digit for check_digit in digit_chars)
        )
        return replace_matches(value, r"\d", list(card))

    pii_pattern = (
        r"(?P<mailbox>[a-z0-9.]+)@(?P<domain>[\w.-]+\.[a-z]+)|(?P<phone>\+1 \(\d{3}\) \d{3}-\d{4})"
        r"|(?P<ip>\b\d+\.\d+\.\d+\.\d+)|\b[2-6]\d{3}(?:[ -]?\d{4}){3}\b"
    )
    return re.sub(pii_pattern, pseudonymize_match, text)


def test_job_raises_without_secret_key(spark, sample_dir, monkeypatch):
    monkeypatch.delenv(jobs.PSEUDONYM_SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret key"):
        jobs.pseudonymized_texts(spark, sample_dir)


def test_job_reads_secret_key_from_session_config(spark, sample_dir, sample_texts):
    with session_settings(spark, {jobs.PSEUDONYM_SECRET_CONF: KEY.decode()}):
        masked_df = jobs.pseudonymized_texts(spark, sample_dir)
    actual = collect_sorted(masked_df)
    assert all(
        text == reference_pseudonymize(sample_texts[doc_id])
        for doc_id, text, *_ in actual
    )
    assert all(
        (text != sample_texts[doc_id]) == (n_pii > 0)
        for doc_id, text, n_pii, _ in actual
    )
    assert {span[0] for *_, spans in actual for span in spans} == {
        "card",
        "email",
        "ip",
        "phone",
    }
    assert (
        dict(collect_sorted(depseudonymize(masked_df, KEY).select("doc_id", "text")))
        == sample_texts
    )
