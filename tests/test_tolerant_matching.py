"""Test fuzzy matching against brute-force references. The corrupted names are synthetic."""

import unicodedata

import pytest

from namesieve.plans.matching import tolerant, wordwise
from tests.support import (
    to_multiset,
    run_sql_definition,
    final_plan,
    normalize_name,
    select,
    write_tables,
)


def brute_force_folded_matches(data_dir: str) -> list[tuple]:
    terms = [term for (term,) in select(data_dir, "FROM terms")]
    return [
        (name, term, folded_key)
        for name, key in select(data_dir, "SELECT raw_name, strain FROM name_words")
        for folded_key in [normalize_name(unicodedata.normalize("NFKD", name))]
        for term in terms
        if term in folded_key and term not in key
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_accent_folding_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_folded_matches(data_dir)
    assert expected
    assert to_multiset(tolerant.match_folded_accents(spark, data_dir)) == to_multiset(
        expected
    )


def test_accent_folded_search_uses_one_python_worker_per_task(spark, odd_dir):
    assert (
        final_plan(tolerant.match_folded_accents(spark, odd_dir)).count("EvalPython")
        == 1
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_key_recovery_matches_reference_implementations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    completions = run_sql_definition(tolerant.match_truncated_names, data_dir)
    matches_by_method = {
        "normalized_term": run_sql_definition(
            tolerant.match_normalized_terms, data_dir
        ),
        "folded_accents": brute_force_folded_matches(data_dir),
        "swapped_words": run_sql_definition(wordwise.match_swapped_words, data_dir),
        "typo": run_sql_definition(tolerant.match_with_typos, data_dir),
        "truncated": [
            (key, term) for key, term, n_terms in completions if n_terms == 1
        ],
    }
    unmatched_keys = {key for (key,) in select(data_dir, "FROM unmatched")}
    expected = {}
    for method, rows in matches_by_method.items():
        for text, term, *_ in sorted(rows, key=lambda row: (-len(row[1]), row[1])):
            if term and (key := normalize_name(text)) in unmatched_keys:
                expected.setdefault(key, (key, term, method))
    assert to_multiset(tolerant.recover_unmatched_keys(spark, data_dir)) == to_multiset(
        expected.values()
    )


def test_each_corruption_type_is_recovered_by_expected_method(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        retail=["OG Kush", "Piña Colada", "Dream, Blue", "Blue Drem", "Pina Co"],
        product=["Sour Die", "Pina Colada", "ＯＧ Ｋｕｓｈ"],
        master_strain_list=[
            "OG Kush",
            "pinacolada",
            "bluedream",
            "sourdiesel",
            "sourdiesel2",
        ],
    )
    assert to_multiset(tolerant.recover_unmatched_keys(spark, data_dir)) == to_multiset(
        [
            ("ogkush", "ogkush", "normalized_term"),
            ("piacolada", "pinacolada", "folded_accents"),
            ("dreamblue", "bluedream", "swapped_words"),
            ("bluedrem", "bluedream", "typo"),
            ("pinaco", "pinacolada", "truncated"),
        ]
    )
