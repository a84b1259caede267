"""Test edit distance, trigram and word order joins against brute force. All data is synthetic."""

import random
import string
from itertools import combinations

import pytest

from namesieve.columns import KEY, TERM
from namesieve.operators import joins
from namesieve.operators.edit_distance import (
    find_edit_distance_pairs,
    find_one_edit_matches,
)
from namesieve.operators.word_runs import find_rotated_word_matches
from namesieve.plans.curation.gaps import similar_unmatched_keys
from namesieve.settings import BROADCAST_BYTES
from tests.support import (
    to_multiset,
    edit_distance,
    random_texts,
    select,
    session_settings,
    texts,
    extract_trigrams,
)


def with_typo(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text))
    return text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_pairs_for_short_and_long_strings(spark, max_edits):
    rng = random.Random(4)
    values = {*random_texts(rng, 150, "añ🌿", 0, 9), "a" * 40, "a" * 41, "a" * 43}
    for length in (95, 96, 97, 98, 99, 160):
        (text,) = random_texts(rng, 1, "abc", length, length)
        variants = [with_typo(rng, text) for _ in range(2)]
        values |= {
            text,
            text[2:],
            *variants,
            *(with_typo(rng, variant) for variant in variants),
        }
    expected = [
        (a, b, distance)
        for a, b in combinations(sorted(values), 2)
        if abs(len(a) - len(b)) <= max_edits
        and (distance := edit_distance(a, b)) <= max_edits
    ]
    df = texts(spark, "text", values)
    assert to_multiset(find_edit_distance_pairs(df, max_edits)) == to_multiset(expected)
    assert to_multiset(
        find_edit_distance_pairs(df, max_edits, most_variants=96**max_edits)
    ) == to_multiset(expected)


def test_one_edit_matches_when_many_terms_share_prefix_or_suffix(spark, either_plan):
    rng = random.Random(5)
    stems = random_texts(rng, 90, "abc", 5, 7)
    terms = random_texts(rng, 40, "abc", 4, 11)
    terms += [f"velvet{stem}" for stem in stems] + [f"{stem}orvail" for stem in stems]
    keys = {*terms[::9], "velvet", "x"}
    for term in rng.sample(terms, 120):
        brand = rng.choice(["", "a", "farms"])
        keys.add(brand + with_typo(rng, term) + rng.choice(["", "1g"]))
    expected = [
        (key, term)
        for key in keys
        for term in terms
        if edit_distance(term, key, anywhere_in_b=True) == 1
    ]
    actual_df = find_one_edit_matches(
        texts(spark, KEY, keys), texts(spark, TERM, terms)
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_spurious_half_term_matches_are_filtered_before_shuffle(spark, monkeypatch):
    rng = random.Random(6)
    stems = random_texts(rng, 1_300, string.ascii_lowercase, 6, 6)
    rng.shuffle(stems)
    terms = [f"velvet{stem}" for stem in stems[:300]] + ["orvailmarble"]
    keys = {prefix + stem for prefix in ("velvet", "orvail") for stem in stems[300:]}
    misspelt = [(term[:8] + "0" + term[9:], term) for term in terms[::30]]
    input_dfs = texts(spark, KEY, keys | dict(misspelt).keys()), texts(
        spark, TERM, terms
    )
    original_join = joins.salted_join
    shuffled_row_counts = []

    def spy_join(left_df, *args):
        shuffled_row_counts.extend(
            [left_df.count()] if "key_id" in left_df.columns else []
        )
        return original_join(left_df, *args)

    expected = to_multiset(find_one_edit_matches(*input_dfs))
    monkeypatch.setattr(joins, "salted_join", spy_join)
    with session_settings(spark, {BROADCAST_BYTES: "80000"}):
        assert (
            to_multiset(find_one_edit_matches(*input_dfs))
            == expected
            >= to_multiset(misspelt)
        )
    assert 0 < sum(shuffled_row_counts) < len(keys) / 10


def assert_nearly_all_similar_pairs(actual, keys):
    trigrams = {key: extract_trigrams(key) for key in sorted(keys) if len(key) >= 3}
    expected = to_multiset(
        (a, b, similarity)
        for a, b in combinations(trigrams, 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.7
    )
    assert actual <= expected
    assert actual.total() >= 0.98 * expected.total()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_similar_unmatched_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    keys = [key for (key,) in select(data_dir, "FROM unmatched")]
    assert_nearly_all_similar_pairs(
        to_multiset(similar_unmatched_keys(spark, data_dir)), keys
    )


def test_rotated_word_matches(spark, either_plan):
    rng = random.Random(8)
    names = random_texts(rng, 150, "ab ", 0, 20) + ["b " * 300 + "aab"]
    terms = random_texts(rng, 60, "ab", 1, 9) + ["aab" + "b" * 200]
    expected = {
        (name, rotated)
        for name in names
        for words in [name.split()]
        for first, last in combinations(range(len(words)), 2)
        for rotated in [words[last] + "".join(words[first:last])]
        if rotated in terms and rotated not in "".join(words)
    }
    actual_df = find_rotated_word_matches(
        texts(spark, "name", names), texts(spark, TERM, terms)
    )
    assert to_multiset(actual_df) == to_multiset(expected)
