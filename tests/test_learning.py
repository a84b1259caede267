"""Test that ML jobs are accurate on held-out data and do not leak it into training."""

import logging
import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from namesieve.functions.kernels import SWAP, align
from namesieve.learning.match_scores import learned_match_scores
from namesieve.learning.name_fields import learned_name_fields
from namesieve.learning.strain_types import learned_strain_type, with_predicted_type
from tests.support import (
    to_multiset,
    edit_distance,
    normalize_name,
    random_texts,
    read_tables,
    select,
    write_tables,
)

HELD_OUT = "SELECT strain, master_strain, accepted FROM verdicts WHERE reviewed_at >= '2025-07-01'"
KEYS_WITH_REVIEWED = """(
    FROM all_keys
    UNION
    SELECT regexp_replace(lower(strain), '[^a-z0-9]', '', 'g') FROM match_reviews
    WHERE regexp_matches(lower(strain), '[a-z0-9]')
)"""
KNOWN_TYPES = """SELECT product_id, updated_at, (
        SELECT first(strain_type ORDER BY length(master_strain) DESC, strain_type) FROM entries
        WHERE master_strain <> '' AND strain_type IS NOT NULL
            AND contains(regexp_replace(lower(strain), '[^a-z0-9]', '', 'g'), master_strain)
    ) FROM product WHERE description IS NOT NULL"""


@pytest.fixture(params=["odd_dir", "empty_dir"])
def awkward_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def flipped_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, inverting held-out verdicts and renaming held-out products."""
    tables = read_tables(sample_dir)
    for review in tables["match_reviews"]:
        if (review["reviewed_at"] or datetime.max) >= datetime(2025, 7, 1):
            review["accepted"] = not review["accepted"]
    for product in tables["product"]:
        if (product["updated_at"] or datetime.max) >= datetime(2025, 10, 1):
            tables["retail"].append({"strain": product["strain"]})
            product["strain"] = "Velvet Zumbrel"
    return write_tables(tmp_path_factory.mktemp("flipped"), **tables)


@pytest.fixture
def reported(caplog):
    """Return a function that reads the nth most recent logged metric (the latest by default)."""
    caplog.set_level(logging.INFO, "namesieve")
    return lambda offset=1: caplog.records[-offset].args[0]


def collect_scores(spark, data_dir) -> dict:
    rows = learned_match_scores(spark, data_dir).collect()
    matches_sql = (
        f"FROM {KEYS_WITH_REVIEWED} JOIN terms ON contains(strain, master_strain)"
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        select(data_dir, matches_sql)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return {row[:2]: row.score for row in rows}


def test_match_scores_meet_held_out_auc_without_leakage(
    spark, sample_dir, flipped_dir, reported
):
    scores = collect_scores(spark, sample_dir)
    labeled = [
        (scores[row[:2]], row[2])
        for row in select(sample_dir, HELD_OUT)
        if row[:2] in scores
    ]
    accepted = [score for score, label in labeled if label]
    rejected = [score for score, label in labeled if not label]
    auc = (np.sign(np.subtract.outer(accepted, rejected)).mean() + 1) / 2
    assert auc >= 0.93
    assert reported() == pytest.approx(auc)
    assert collect_scores(spark, flipped_dir) == pytest.approx(scores, abs=2e-4)


def test_match_scores_on_edge_case_tables(spark, awkward_dir):
    collect_scores(spark, awkward_dir)


def collect_held_out_types(spark, data_dir) -> list:
    rows = learned_strain_type(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        select(data_dir, KNOWN_TYPES)
    )
    labeled = [row for row in rows if row.known_type is not None]
    held_out = [
        row
        for row in labeled
        if (row.updated_at or datetime.max) >= datetime(2025, 10, 1)
    ]
    training_types = {row.known_type for row in set(labeled) - set(held_out)}
    assert {row.predicted_type for row in rows} <= (training_types or {None})
    return held_out


def test_strain_type_accuracy_on_held_out_products(spark, sample_dir, reported):
    held_out = collect_held_out_types(spark, sample_dir)
    accuracy = np.mean([row.known_type == row.predicted_type for row in held_out])
    assert accuracy >= 0.67
    assert reported() == pytest.approx(accuracy)


def test_held_out_strain_types_do_not_leak_into_predictions(
    spark, sample_dir, flipped_dir
):
    results = [
        learned_strain_type(spark, data_dir) for data_dir in (sample_dir, flipped_dir)
    ]
    assert to_multiset(results[0]) != to_multiset(results[1])
    assert to_multiset(results[0].drop("known_type")) == to_multiset(
        results[1].drop("known_type")
    )


def test_prediction_does_not_scan_all_model_weights(spark, monkeypatch):
    monkeypatch.setattr(
        LogisticRegressionModel, "transform", lambda *_: pytest.fail("all weights")
    )
    rows = [
        ("calm", "indica", True),
        ("lively", "sativa", True),
        ("even", "hybrid", True),
    ] * 20
    products_df = spark.createDataFrame(
        rows, ["description", "known_type", "trains"]
    ).coalesce(1)
    predictions_df = with_predicted_type(products_df).select(
        "known_type", "predicted_type"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (label, label) for _, label, _ in rows
    )


def test_strain_types_on_edge_case_tables(spark, awkward_dir):
    collect_held_out_types(spark, awkward_dir)


def test_strain_type_from_single_product_without_tokens(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        product=[
            {"strain": "Kush", "description": "!", "updated_at": datetime(2025, 1, 1)}
        ],
        master_strain_list=[{"strain": "kush", "strain_type": "indica"}],
    )
    assert learned_strain_type(spark, data_dir).first().predicted_type == "indica"


def test_alignment_minimizes_edits_across_string_lengths():
    rng = random.Random(10)
    keys = random_texts(rng, 300, "abñ", 0, 40) + ["b" * 5_000 + "aña"]
    terms = [random_texts(rng, 1, "abñ", 0, 18)[0] for _ in keys]
    for term, key, edits in zip(
        terms, keys, align(pa.array(terms), pa.array(keys)).to_pylist()
    ):
        n_swaps = sum(edit["step"] == SWAP for edit in edits)
        assert (
            len(edits)
            <= edit_distance(term, key, anywhere_in_b=True)
            <= len(edits) + n_swaps
        )


def test_name_fields_generalize_to_unseen_brands_and_strains(spark, tmp_path):
    rng = random.Random(11)
    words = [word.title() for word in random_texts(rng, 400, "bdfklmnaeiou", 8, 8)]
    rng.shuffle(words)
    brands = [f"{word} {rng.choice(['Farms', 'Labs'])}" for word in words[:100]]
    strains = [rng.choice(["", "Velvet ", "Amber "]) + word for word in words[100:]]
    products = [
        ("flower", "Buds", "3.5g"),
        ("flower", "Jar", "1/8 oz"),
        ("edible", "Chews", "50mg"),
    ]
    rows, expected_fields = [], {}
    for _ in range(900):
        brand, strain = rng.choice(brands), rng.choice(strains)
        category, form, size = rng.choice(products)
        name = rng.choice(
            [
                f"{brand} | {strain} {form} {size}",
                f"{strain} {form} ({size}) by {brand}",
            ]
        )
        rows.append({"strain": name, "category": category})
        if brand in brands[75:] and strain in strains[220:]:
            expected_fields[name] = (brand, strain, form, size)
    data_dir = write_tables(
        tmp_path,
        retail=rows,
        product=[{"brand": brand} for brand in brands[:75]],
        master_strain_list=[
            strain.lower().replace(" ", "") for strain in strains[:220]
        ],
    )
    actual = {
        row.raw_name: row[1:5] for row in learned_name_fields(spark, data_dir).collect()
    }
    assert (
        np.mean(
            [actual[name] == expected for name, expected in expected_fields.items()]
        )
        >= 0.95
    )


def test_name_fields_match_manual_labels(spark, sample_dir, reported):
    actual = {
        row.raw_name: row for row in learned_name_fields(spark, sample_dir).collect()
    }
    labels = (
        spark.read.parquet(f"{sample_dir}/name_labels.parquet").distinct().collect()
    )
    thresholds = {"size": 0.95, "form": 0.95, "strain_text": 0.85, "brand": 0.95}
    for offset, (field, min_accuracy) in enumerate(thresholds.items(), 1):
        pairs = [
            (row[field], actual[row.strain][field])
            for row in labels
            if row.strain in actual
        ]
        accuracy = np.mean(
            [normalize_name(a or "") == normalize_name(b or "") for a, b in pairs]
        )
        assert accuracy >= min_accuracy and reported(offset) == pytest.approx(accuracy)


def test_name_fields_on_edge_case_tables(spark, awkward_dir):
    names_df = learned_name_fields(spark, awkward_dir).select("raw_name")
    assert to_multiset(names_df) == to_multiset(
        select(awkward_dir, "SELECT raw_name FROM name_words")
    )
