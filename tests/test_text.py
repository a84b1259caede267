"""Tests for name normalization."""

import sys

import pytest
from pyspark.sql.functions import col, lit

from namesieve.functions import text
from tests.odd_rows import NAMES
from tests.support import normalize_name, texts

EVERY_CHARACTER = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
]


def evaluate_expression(spark, expression, values) -> dict:
    return dict(
        texts(spark, "name", values).select("name", expression(col("name"))).collect()
    )


def test_to_key_normalizes_typical_names(spark):
    expected = {
        " BLUE-dream! ": "bluedream",
        "OG Kush #18": "ogkush18",
        "a\tb\nc_d": "abcd",
        "Piña Colada": "piacolada",
        "Straße": "strae",
        "İce": "ice",
        "ＯＧ": "",
        "***": "",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.to_key, expected) == expected


def test_keys_match_unicode_lowercasing_for_all_characters(spark):
    blocks = [
        "".join(EVERY_CHARACTER[offset : offset + 64])
        for offset in range(0, len(EVERY_CHARACTER), 64)
    ]
    assert evaluate_expression(spark, text.to_key, blocks) == {
        name: normalize_name(name) for name in blocks
    }
    assert evaluate_expression(spark, text.has_key, blocks) == {
        name: bool(normalize_name(name)) for name in blocks
    }


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate_expression(spark, text.to_key, ["INK İÑK"]) == {
            "INK İÑK": "inkik"
        }
        assert evaluate_expression(spark, text.lower, ["INK İÑK"]) == {
            "INK İÑK": "INK İÑK".lower()
        }
    finally:
        locale_class.setDefault(original_locale)


def test_to_key_is_idempotent_and_unaffected_by_trimming(spark):
    keys = evaluate_expression(spark, text.to_key, NAMES)
    assert (
        evaluate_expression(spark, lambda name: text.to_key(text.to_key(name)), NAMES)
        == keys
    )
    assert (
        evaluate_expression(spark, lambda name: text.to_key(text.strip(name)), NAMES)
        == keys
    )


def test_strip_matches_python_whitespace_handling(spark):
    assert set(text.WHITE_SPACE) == set(filter(str.isspace, EVERY_CHARACTER))
    padded = f"{text.WHITE_SPACE}\N{ZERO WIDTH SPACE}a b{text.WHITE_SPACE}"
    assert evaluate_expression(spark, text.strip, [padded]) == {padded: padded.strip()}


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            text.words,
            {"PİNK Ox-Tail!": ["pink", "ox", "tail"], "Piña": ["pi", "a"], " * ": []},
        ),
        (text.words_with_gaps, {"[Ox, 3.5g]": ["Ox, ", "3.", "5g]"], "": []}),
        (
            text.is_key_form,
            {"ox1": True, "ox\n": False, "Ox": False, "": False, None: False},
        ),
        (text.consonants, {"drellqueen": "drlqn", "aa": ""}),
        (
            lambda name: text.find(name, lit("ox")),
            {"ox": 0, "ñoxox": 1, "o": -1, None: None},
        ),
        (
            lambda name: text.distinct_char_ngrams(name, 3),
            {"ababa": ["aba", "bab"], "a🌿\n": ["a🌿\n"], "ab": []},
        ),
        (
            lambda name: text.word_ngrams(name, 2),
            {"og kush 18": ["og kush", "kush 18"], "og": []},
        ),
    ],
)
def test_text_expressions(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected
