"""Tests for the substring containment join, using both automaton and join-based search."""

import pickle
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from namesieve import settings
from namesieve.columns import KEY, TERM
from namesieve.functions import kernels
from namesieve.functions.hits import HITS
from namesieve.operators import dictionary
from namesieve.operators.dictionary import Dictionary, EntryList
from namesieve.operators.term_search import AutomatonSearch, JoinSearch
from tests.support import to_multiset, random_texts, session_settings, texts


def occurrences(keys, terms) -> list[tuple]:
    return [
        (key, start, term)
        for key in filter(None, keys)
        for term in set(filter(None, terms))
        for start in range(len(key.encode()))
        if key.encode().startswith(term.encode(), start)
    ]


def collect_hits(spark, keys, terms):
    hits_df = Dictionary(texts(spark, TERM, terms)).with_hits(texts(spark, KEY, keys))
    return to_multiset(hits_df.select(KEY, inline(HITS)))


def test_finds_all_occurrences(spark, either_plan):
    rng = random.Random(1)
    keys = random_texts(rng, 150, "abñ", 1, 30) + ["ab" * 400, "ab" * 400, "", None]
    terms = random_texts(rng, 80, "abñ", 1, 10) + [
        "ab" * 32,
        "ba" * 70,
        "ab",
        "ab",
        "",
        None,
    ]
    assert collect_hits(spark, keys, terms) == to_multiset(occurrences(keys, terms))


TEXTS = st.lists(st.none() | st.text("ab \x00é🌿", max_size=6), min_size=1, max_size=12)


@given(keys=TEXTS, terms=TEXTS)
@hypothesis_settings(max_examples=15, deadline=None, derandomize=True, database=None)
def test_hits_match_brute_force_for_arbitrary_strings(spark, keys, terms):
    assert collect_hits(spark, keys, terms) == to_multiset(occurrences(keys, terms))


def scan_hits(keys, index):
    hits = kernels.scan(pa.array(keys, pa.binary()), index).to_pylist()
    return to_multiset(
        (key, hit["start"], hit["term"]) for key, row in zip(keys, hits) for hit in row
    )


def test_index_memory_growth_is_bounded_by_text_size():
    text_bytes, index_bytes = [], []
    for n_terms in (30_000, 90_000):
        terms = random_texts(random.Random(2), n_terms, string.ascii_lowercase, 12, 20)
        index = kernels.index_terms(pa.array(terms))
        pickled_bytes = len(pickle.dumps(index))
        assert scan_hits(terms, index) == to_multiset((term, 0, term) for term in terms)
        text_bytes.append(sum(map(len, terms)))
        index_bytes.append(pickled_bytes + index["automaton"].get_stats()["total_size"])
    assert index_bytes[1] - index_bytes[0] < 3 * (text_bytes[1] - text_bytes[0])


@pytest.mark.parametrize("automaton_bytes", [0, 40])
@pytest.mark.parametrize(
    "base", [kernels._HASH_BASE, 1], ids=["good hashes", "equal hashes"]
)
def test_matching_is_exact_when_terms_exceed_automaton_limit(
    monkeypatch, automaton_bytes, base
):
    monkeypatch.setattr(kernels, "_AUTOMATON_TEXT_BYTES", automaton_bytes)
    monkeypatch.setattr(kernels, "_HASH_BASE", base)
    monkeypatch.setattr(kernels, "_TERMS_HASHED_TOGETHER", 7)
    monkeypatch.setattr(kernels, "_OFFSETS_HASHED_TOGETHER", 7)
    rng = random.Random(3)
    terms = random_texts(rng, 120, "ab\x00ñ", 1, 8) + ["ab" * 32]
    index = kernels.index_terms(pa.array(terms))
    for keys in (
        random_texts(rng, 150, "ab\x00ñ", 0, 30) + ["ab" * 200],
        [""],
        ["a"],
        [],
    ):
        assert scan_hits(keys, index) == to_multiset(occurrences(keys, terms))


def test_term_does_not_match_across_row_boundaries(spark):
    df = texts(spark, KEY, ["blue", "dream"] * 50).coalesce(1)
    assert Dictionary(texts(spark, TERM, ["bluedream", "mb"])).matches(df).isEmpty()


def test_preserves_null_and_unmatched_rows(spark, either_plan):
    df = spark.createDataFrame([(1, "ox"), (1, "ox"), (2, "o"), (3, None)], ["id", KEY])
    mapping_df = Dictionary(texts(spark, TERM, ["ox"])).mapping(df)
    assert to_multiset(mapping_df) == to_multiset(
        [(1, "ox", "ox"), (1, "ox", "ox"), (2, "o", ""), (3, None, "")]
    )


def test_selects_search_strategy_by_dictionary_size(spark):
    terms_df = texts(spark, TERM, ["kush", "piña"])
    for limit, expected_strategy in (("9", AutomatonSearch), ("8", JoinSearch)):
        with session_settings(spark, {settings.AUTOMATON_BYTES: limit}):
            assert isinstance(Dictionary(terms_df).search, expected_strategy)


def test_falls_back_to_joins_when_automaton_package_is_missing(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "find_spec", lambda package: None)
    assert isinstance(Dictionary(texts(spark, TERM, ["kush"])).search, JoinSearch)


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        pytest.param([None, "kush"], ["kush"], id="null matches nothing"),
        pytest.param(["OG Kush"], [""], id="terms are not normalised"),
        pytest.param(
            ["kush", "kush"], ["kush", "kush"], id="a repeated term repeats its rows"
        ),
        pytest.param(
            ["", "", "kush"], ["", "", "kush"], id="the empty term is in every key"
        ),
        pytest.param(
            ["o", "gk", "ogkush"], ["gk", "o", "ogkush"], id="short and nested terms"
        ),
        pytest.param(["ogkush18"], [""], id="one direction only"),
        pytest.param(["o_k", "o.k", "%"], [""], id="no wildcards"),
        pytest.param([], [""], id="no terms"),
    ],
)
def test_entries_are_matched_verbatim(spark, either_plan, entries, expected):
    mapping_df = EntryList(texts(spark, TERM, entries)).mapping(
        texts(spark, KEY, ["ogkush"])
    )
    assert to_multiset(mapping_df) == to_multiset(("ogkush", term) for term in expected)
