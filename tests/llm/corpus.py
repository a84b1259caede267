"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score ids content fingerprint component count removed doc_order doc_hash is_first label spans"
    " position term start end line _source _column0 _column3"
).split()

_SYLLABLES = "ba ko ri tu me sa lo ni ve da gü zé".split()
_EDGE_CASE_FRAGMENTS = [
    *"    \n\n\r\t\x00\x1c\x85\xa0\u2003\u3000\u2581\ufffd\u0301.,;!?-(){}é中ก🙂",
    *"the A ing 's 'll 7 2024 <s> </s> <unk> <0x41> <|endoftext|> ... );".split(),
    " " * 19,
]


def prose(generator: random.Random, n_words: int) -> str:
    lengths = (generator.randint(1, 4) for _ in range(n_words))
    words = ("".join(generator.choices(_SYLLABLES, k=length)) for length in lengths)
    return " ".join(words).capitalize() + "."


def generate_edge_case_texts(generator: random.Random, n_texts: int) -> list[str]:
    """Generate short texts that randomly mix whitespace, punctuation and Unicode scripts."""
    sizes = (generator.randint(1, 14) for _ in range(n_texts))
    return ["".join(generator.choices(_EDGE_CASE_FRAGMENTS, k=size)) for size in sizes]


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    generator = random.Random(1)
    a, b, c, d = ("\n".join(prose(generator, 30) for _ in range(4)) for _ in range(4))
    return [
        (1, a),
        (1, a),
        (2, a),
        (3, b),
        (3, c),
        (None, b),
        (None, d),
        (None, None),
        (4, None),
        (5, ""),
        (6, " \n\t\r\n"),
        (7, "One"),
        (8, "Two  WORDS"),
        (
            -9,
            "ÉCOLE İstanbul ΟΔΟΣ 中文字 🙂 x  y\x1c\x00z it's 12,345.6 <|endoftext|>\r\n",
        ),
        (2**62, "\n".join(prose(generator, 25) for _ in range(3_000))),
        (10, "ab" * 5_000),
        (11, c + " more"),
    ]


def documents(spark, rows, clashing: bool = True) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding `CONFLICTING_COLUMNS` by default."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS if clashing}
    return spark.createDataFrame(table).repartition(2).withColumns(extra_columns)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting arrays and structs to tuples."""
    return sort_rows(map(_to_tuples, df.toArrow().to_pylist()))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(_to_tuples, rows), key=repr)


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def to_ranges(numbers) -> list[tuple[int, int]]:
    """Collapse a set of integers into the fewest half-open ranges."""
    numbers = set(numbers)
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    return list(
        zip(
            starts,
            sorted(number + 1 for number in numbers if number + 1 not in numbers),
        )
    )
