"""Test nearest-term searches against brute force. All names and terms are synthetic."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from namesieve.columns import KEY, RAW_NAME, TERM
from namesieve.plans.matching.tolerant import NEAREST_TERMS_SQL, nearest_terms
from namesieve.settings import BROADCAST_BYTES
from tests.support import (
    to_multiset,
    normalize_name,
    random_texts,
    select,
    extract_trigrams,
)


def all_scores(keys, terms, min_score: float) -> list[tuple]:
    trigram_index = defaultdict(list)
    sizes = {term: len(extract_trigrams(term)) for term in terms}
    for term in terms:
        for trigram in extract_trigrams(term):
            trigram_index[trigram].append(term)
    return [
        (key, term, overlap / sizes[term])
        for key in keys
        for term, overlap in Counter(
            t for gram in extract_trigrams(key) for t in trigram_index[gram]
        ).items()
        if overlap / sizes[term] >= min_score
    ]


def assert_best_scores(actual, scores: list[tuple]) -> None:
    max_scores = {
        key: score for key, _, score in sorted(scores, key=lambda row: row[2])
    }
    actual = to_multiset(actual)
    assert actual <= to_multiset(scores)
    assert to_multiset(row[::2] for row in actual) == to_multiset(max_scores.items())


def random_syllable_texts(rng: random.Random, count: int) -> list[str]:
    syllables = list(map("".join, itertools.product("bdklms", "aeio")))
    sizes = (rng.randint(4, 8) for _ in range(count))
    return sorted({"".join(rng.choices(syllables, k=size)) for size in sizes})


@pytest.fixture(scope="module")
def keys_and_terms():
    rng = random.Random(6)
    keys = random_texts(rng, 200, "abcd", 1, 25)
    keys += random_texts(rng, 1, "abcd", 900, 900)
    terms = random_texts(rng, 200, "abcd", 2, 14) + ["a" * 15, "ab" * 8, "Abcdabcd ñ"]
    return keys, terms


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_returns_one_top_scoring_term_per_unmatched_key(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_best_scores(
        nearest_terms(spark, data_dir), select(data_dir, f"FROM ({NEAREST_TERMS_SQL})")
    )


def name_frame(spark, names):
    rows = [(name, normalize_name(name)) for name in names]
    return spark.createDataFrame(rows, f"{RAW_NAME} string, {KEY} string").coalesce(1)


def term_frame(spark, popularity: dict[str, int]):
    return spark.createDataFrame(
        popularity.items(), f"{TERM} string, popularity long"
    ).coalesce(1)


def may_misspell(words: list[str], term: str) -> bool:
    def get_deletion_variants(text: str) -> set[str]:
        variants = (text[:pos] + text[pos + 1 :] for pos in range(len(text) + 1))
        return {variant for variant in variants if len(variant) >= 3}

    def get_consonants(text: str) -> list[str]:
        return [letter for letter, _ in itertools.groupby(re.sub("[aeiou]", "", text))]

    phrase = "".join(words)
    rotations = ("".join(words[offset:] + words[:offset]) for offset in (0, 1, -1))
    return len(phrase) >= 3 and (
        any(map(term.startswith, rotations))
        or bool(get_deletion_variants(phrase) & get_deletion_variants(term))
        or (
            len(get_consonants(phrase)) >= 3
            and get_consonants(phrase) == get_consonants(term)
        )
    )
