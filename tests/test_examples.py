"""Example-based tests for the match refinement and monitoring jobs. All data is synthetic."""

from datetime import datetime

from namesieve.plans.curation.gaps import new_term_candidates
from namesieve.plans.curation.links import (
    infer_terms_from_products,
    link_listings_to_products,
)
from namesieve.plans.curation.verdicts import apply_review_verdicts, disputed_verdicts
from namesieve.plans.intake.quality import store_match_trend
from namesieve.plans.mapping.history import mapping_history
from namesieve.plans.master.edits import master_edit_impact
from namesieve.plans.master.hygiene import late_term_additions
from namesieve.plans.matching.literal import segment_keys
from namesieve.plans.matching.refined import brand_only_matches, canonical_mapping
from namesieve.plans.matching.wordwise import description_mentions, strain_crosses
from namesieve.plans.reports.usage import (
    match_coverage,
    term_cooccurrence,
    term_menu_periods,
)
from tests.support import SCHEMAS, to_multiset, write_tables


def january(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour)


def make_numbered_rows(table: str, *rows: tuple) -> list[dict]:
    """Build row dicts for a table, prepending a sequential ID to each tuple of values."""
    return [
        dict(zip(SCHEMAS[table], (row_id, *row))) for row_id, row in enumerate(rows)
    ]


def test_brand_only_matches_exclude_terms_also_found_outside_brand(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        retail=["Kush Farms | Blue Dream", "Kush Farms | OG Kush", "Dream 1g"],
        product=[{"brand": "Kush Farms"}, {"brand": "Dream"}],
        master_strain_list=["kush", "dream"],
    )
    expected = [("kushfarmsbluedream", "kush", "kushfarms")]
    assert to_multiset(brand_only_matches(spark, data_dir)) == to_multiset(expected)


def test_cross_parents_are_longest_terms_adjacent_to_separator(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        retail=[
            "OG Kush x Dream 1g",
            *["dream X og-kush"] * 2,
            "Kush x Mystery",
            "Kushx Dream",
        ],
        master_strain_list=["kush", "ogkush", "dream"],
    )
    assert to_multiset(strain_crosses(spark, data_dir)) == to_multiset(
        [("dream", "ogkush", 2, 3)]
    )


def test_aliases_resolve_to_canonical_term_unless_cyclic(spark, tmp_path):
    aliases = {"bd": "azure", "azure": "dream", "dream": None, "kush": "kush"}
    data_dir = write_tables(
        tmp_path,
        retail=["BD (Azure)", "Kush", "Mystery"],
        master_strain_list=[
            {"strain": term, "alias_of": alias} for term, alias in aliases.items()
        ],
    )
    expected = [("bdazure", "dream"), ("kush", "kush"), ("mystery", "")]
    assert to_multiset(canonical_mapping(spark, data_dir)) == to_multiset(expected)


def test_infers_terms_from_products_and_links_listings_to_products(spark, tmp_path):
    catalogue = {1: "Blue Dream", 2: "OG Kush", 3: "og-kush"}
    data_dir = write_tables(
        tmp_path,
        retail=[
            {"strain": "Bl Drm", "product_id": product} for product in (1, 1, 1, 2, 9)
        ],
        retail_historical=[
            {"listing_id": 7, "strain": "BLUE DREAM"},
            {"listing_id": 8, "strain": "OG Kush"},
        ],
        product=[
            {"product_id": product, "strain": name}
            for product, name in catalogue.items()
        ],
        master_strain_list=["dream", "bluedream", "kush"],
    )
    inferred_df = infer_terms_from_products(spark, data_dir)
    assert to_multiset(inferred_df) == to_multiset([("bldrm", "bluedream", 3, 0.75)])
    assert to_multiset(link_listings_to_products(spark, data_dir)) == to_multiset(
        [(7, "bluedream", 1)]
    )


def test_store_match_trend_flags_only_significant_drops(spark, tmp_path):
    matches_by_month = {1: 80, 2: 74, 3: 40}
    rows = [
        {
            "store_id": 1,
            "strain": "Kush" if i < n_matched else "K-sh",
            "loaded_at": datetime(2025, month, 1),
        }
        for month, n_matched in matches_by_month.items()
        for i in range(100)
    ]
    data_dir = write_tables(tmp_path, retail=rows, master_strain_list=["kush"])
    trend_df = store_match_trend(spark, data_dir).select(
        "match_rate", "earlier_rate", "is_drop"
    )
    assert to_multiset(trend_df) == to_multiset(
        [(0.8, None, False), (0.74, 0.8, False), (0.4, 0.77, True)]
    )


def test_finds_term_at_end_of_long_description(spark, tmp_path, either_plan):
    text = "A kushy lot. " * 10_000 + "OG Kush"
    data_dir = write_tables(
        tmp_path,
        product=[{"product_id": 1, "description": text}],
        master_strain_list=["kush", "lot"],
    )
    assert to_multiset(description_mentions(spark, data_dir)) == to_multiset(
        [(1, "kush", 1), (1, "lot", 10_000)]
    )


def test_late_additions_count_only_keys_loaded_before_term_was_first_added(
    spark, tmp_path
):
    loads = [
        ("OG Kush", 2),
        ("og-kush", 20),
        ("Kush 1g", 9),
        ("Kush 2g", 10),
        ("Haze", 1),
    ]
    additions = [
        ("kush", january(10)),
        ("kush", january(30)),
        ("haze", january(5)),
        ("haze", None),
    ]
    data_dir = write_tables(
        tmp_path,
        retail=[{"strain": name, "loaded_at": january(day)} for name, day in loads],
        master_strain_list=[
            {"strain": term, "added_at": added_at} for term, added_at in additions
        ],
    )
    expected = [("kush", january(10), january(2), 2, 8)]
    assert to_multiset(late_term_additions(spark, data_dir)) == to_multiset(expected)


def test_majority_verdicts_override_matches_and_split_votes_are_disputed(
    spark, tmp_path
):
    reviews = make_numbered_rows(
        "match_reviews",
        ("Pink", "ink", False, january(1)),
        ("Ksh", "kush", True, january(2)),
        ("OG Kush", "kush", True, january(3)),
        ("og-kush", "kush", False, january(4)),
        ("OG Kush", "kush", None, january(5)),
        ("Ksh", "unlisted", True, january(6)),
    )
    data_dir = write_tables(
        tmp_path,
        retail=["Pink", "Ksh", "OG Kush"],
        master_strain_list=["ink", "kush"],
        match_reviews=[*reviews, reviews[3]],
    )
    curated = [
        ("pink", "", "none"),
        ("ksh", "kush", "review"),
        ("ogkush", "kush", "match"),
    ]
    assert to_multiset(apply_review_verdicts(spark, data_dir)) == to_multiset(curated)
    disputed = [("ogkush", "kush", 1, 1, january(3), january(4))]
    assert to_multiset(disputed_verdicts(spark, data_dir)) == to_multiset(disputed)


def test_edit_changes_match_status_only_for_keys_without_other_terms(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        retail=["Kush", "Kush Haze", "Haze", "Haze 1g", "Dream"],
        master_strain_list=["kush", "dream"],
        master_strain_edits=make_numbered_rows(
            "master_strain_edits",
            ("kush", "delete", None, january(1)),
            ("haze", "upsert", None, january(1)),
            ("dream", "upsert", None, january(2)),
            ("dream", "delete", None, january(1)),
            ("unsold", "upsert", None, january(1)),
        ),
    )
    expected = [
        ("kush", "removed", 2, 1),
        ("haze", "added", 3, 2),
        ("unsold", "added", 0, 0),
    ]
    assert to_multiset(master_edit_impact(spark, data_dir)) == to_multiset(expected)


def test_segments_keys_by_leftmost_longest_match(spark, tmp_path):
    terms = ["og", "ogkush", "kushdream", "dream"]
    data_dir = write_tables(
        tmp_path, retail=["Big OG Kush Dream 1g"], master_strain_list=terms
    )
    expected = [
        (0, "big", False),
        (3, "ogkush", True),
        (9, "dream", True),
        (14, "1g", False),
    ]
    assert to_multiset(segment_keys(spark, data_dir).drop("strain")) == to_multiset(
        expected
    )


def test_term_candidates_are_frequent_in_unmatched_keys_and_rare_elsewhere(
    spark, tmp_path
):
    unmatched = [
        "Moon Pie 1g",
        "moonpie 2g",
        "Big Moon-Pie",
        "Twice 1g",
        "TWICE 1G",
        "Twice  1g",
    ]
    forms = ["A Flower", "B Flower", "C Flower", "Kush Flower"]
    data_dir = write_tables(
        tmp_path, retail=unmatched + forms, master_strain_list=["kush"]
    )
    assert to_multiset(new_term_candidates(spark, data_dir)) == to_multiset(
        [("moonpie", 3, 3)]
    )


def test_cooccurrence_excludes_nested_terms(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        retail=["OG Kush x Haze", "og kush X haze", "Kush", "Haze", "Mystery"],
        master_strain_list=["ogkush", "kush", "haze"],
    )
    expected = [("haze", "kush", 1, 1.0), ("haze", "ogkush", 1, 2.0)]
    assert to_multiset(term_cooccurrence(spark, data_dir)) == to_multiset(expected)


def test_coverage_counts_each_row_and_each_key_once_per_subtotal(spark, tmp_path):
    flower = [
        {"strain": name, "category": "flower"}
        for name in ("Kush Haze", "kush-haze", None)
    ]
    data_dir = write_tables(
        tmp_path,
        retail=[*flower, "Mystery"],
        product=["Kush Haze"],
        master_strain_list=["kush", "haze"],
    )
    assert to_multiset(match_coverage(spark, data_dir)) == to_multiset(
        [
            ("category", "retail", "flower", 3, 2, 1, 1, 2 / 3),
            ("category", "retail", None, 1, 0, 1, 0, 0.0),
            ("category", "product", None, 1, 1, 1, 1, 1.0),
            ("source", "retail", None, 4, 2, 2, 1, 0.5),
            ("source", "product", None, 1, 1, 1, 1, 1.0),
            ("all", None, None, 5, 3, 2, 1, 0.6),
        ]
    )


def test_mapping_history_fills_unmatched_intervals_with_sentinel(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        retail=["OG Kush", "Mystery"],
        master_strain_list=["kush", {"strain": "og", "added_at": january(5)}],
        master_strain_edits=make_numbered_rows(
            "master_strain_edits",
            ("kush", "upsert", None, january(20)),
            ("kush", "upsert", None, january(5)),
            ("kush", "delete", None, january(5)),
            ("og", "upsert", None, january(7)),
            ("og", "delete", None, january(9)),
        ),
    )
    assert to_multiset(mapping_history(spark, data_dir)) == to_multiset(
        [
            ("ogkush", "kush", None, january(5)),
            ("ogkush", "og", january(5), january(9)),
            ("ogkush", "", january(9), january(20)),
            ("ogkush", "kush", january(20), None),
            ("mystery", "", None, None),
        ]
    )


def test_menu_period_ends_when_gap_exceeds_fourteen_calendar_days(spark, tmp_path):
    observations = [
        (1, january(1)),
        (1, january(1)),
        (2, january(15, 23)),
        (None, january(30)),
    ]
    rows = [
        {
            "listing_id": listing_id,
            "strain": "OG Kush",
            "store_id": 7,
            "seen_at": seen_at,
        }
        for listing_id, seen_at in observations
    ]
    data_dir = write_tables(
        tmp_path, retail=rows, retail_historical=rows[:1], master_strain_list=["kush"]
    )
    assert to_multiset(term_menu_periods(spark, data_dir)) == to_multiset(
        [
            (7, "kush", january(1), january(15, 23), 2),
            (7, "kush", january(30), january(30), 0),
        ]
    )
