"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime

NAMES = [
    *["Blue Dream"] * 12,
    " BLUE-dream! ",
    "blue\N{NO-BREAK SPACE}dream\N{ZERO WIDTH SPACE}",
    "\x1c\N{IDEOGRAPHIC SPACE}Blue\tDream\r\n\x85",
    "Dream, Blue 1g",
    "Queen Dream, Blue x Kush, OG",
    "Blue Draem",
    "Blu Dream",
    "Bluedre",
    "OG Kush #18",
    "OG \N{KELVIN SIGN}ush",
    "Kush Kush",
    "Kush Farms | Mystery",
    "Kush Farms OG Kush",
    "x Blue Dream X OG Kush x Dream",
    "Pink Ox-Tail",
    "P\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}NK OX",
    "Piña Colada",
    "Pin\N{COMBINING TILDE}a Colada",
    "ＯＧ Ｋｕｓｈ™",
    "Straße 🌿",
    "Sour Diesel",
    "Sour Diesel 1g",
    "Sour Diesel 2g",
    "Sour Diesel 2 oz",
    "sour die sel",
    "Mystery",
    "aaaa a aa",
    "N/A",
    "x",
    "***",
    "   ",
    "日本語",
    "",
    None,
    "Lot 7 " * 120 + "Blue Dream Queen",
]

TERMS = [
    *["kush"] * 3,
    "bluedream",
    "bluedreams",
    "bluedreamqueen",
    "dream",
    "dreamqueen",
    "ogkush",
    "pinacolada",
    "pinacoladda",
    "ox",
    "oxtail",
    "ink",
    "aa",
    "tm",
    "7",
    "Sour Diesel",
    "sourdiesel\n",
    "o.k",
    "%",
    None,
]

TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2025, 7, 1),
    datetime(2025, 11, 30, 23),
    None,
]

TYPES = ["hybrid", "indica", "sativa", "", None]
CATEGORIES = ["flower", "FLOWER ", "vape", "", None]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def generate_rows(
        count: int, id_column: str | None = None, **choices
    ) -> list[dict]:
        records = [
            {column: rng.choice(values) for column, values in choices.items()}
            | ({id_column: i} if id_column else {})
            for i in range(count)
        ]
        return records + rng.choices(records, k=count // 5)

    def generate_listings() -> list[dict]:
        return generate_rows(
            200,
            listing_id=[*range(90), None],
            strain=NAMES,
            store_id=[1, 1, 1, 2, 3, 4, -5, None],
            product_id=[*range(14), None],
            category=CATEGORIES,
            price_cents=[-1, 0, 500, 500, 1250, 2**40, None],
            seen_at=TIMESTAMPS,
            loaded_at=TIMESTAMPS,
        )

    descriptions = [
        "<p>Blue\nDream</p> meets blue dream queen",
        "a a a pink ox",
        "",
        None,
    ]
    descriptions += NAMES[-3:]
    stored_keys = [
        "bluedream",
        "kushkush",
        "ogkush",
        "mystery",
        "na",
        "gone",
        "OG kush",
        "",
        None,
    ]
    edited_terms = [*TERMS[:8], "sourdiesel", "diesel1g", "mystery", "blu", "", None]
    aliases = [*TERMS, *[None] * 15, "", "gone"]
    master_choices = {"strain_type": TYPES, "alias_of": aliases, "added_at": TIMESTAMPS}
    return {
        "retail": generate_listings(),
        "retail_historical": generate_listings(),
        "product": generate_rows(
            40,
            product_id=[*range(12), None],
            strain=NAMES,
            brand=["Kush Farms", "", None],
            category=CATEGORIES,
            description=descriptions,
            updated_at=TIMESTAMPS,
        ),
        "master_strain_list": [
            row
            for term in TERMS
            for row in generate_rows(1, strain=[term], **master_choices)
        ],
        "strain_matches": [
            *generate_rows(
                25, strain=stored_keys, master_strain=["kush", "dream", "yst", "", None]
            ),
            *[
                {"strain": key}
                for key in ("pinkoxtail", "pinkoxtail", "x", "Piña kush")
            ],
        ],
        "master_strain_edits": generate_rows(
            60,
            id_column="edit_id",
            strain=edited_terms,
            edit_kind=["upsert", "upsert", "delete", "delete", "DELETE", "", None],
            strain_type=TYPES,
            edited_at=TIMESTAMPS[-4:],
        ),
        "match_reviews": generate_rows(
            300,
            id_column="review_id",
            strain=[*NAMES, "Only Reviewed Kush"],
            master_strain=[*TERMS[:12], "retired", "", None],
            accepted=[True, False, None],
            reviewed_at=TIMESTAMPS,
        ),
    }
