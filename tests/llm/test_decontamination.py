"""Test positional index search and contamination detection against a brute-force scan."""

import random
import re

from namesieve.llm import jobs
from namesieve.llm.decontamination import find_contamination
from namesieve.llm.postings import PositionalIndex, with_doc_ids
from tests.llm.corpus import documents, sort_rows, odd_rows, to_ranges, collect_sorted
from tests.support import to_multiset


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def words_near(terms: list[bytes], ngrams, max_span: int) -> set[int]:
    positions = set()
    for query in {frozenset(ngram) for ngram in ngrams if set(ngram) <= set(terms)}:
        for start in (position for position, term in enumerate(terms) if term in query):
            ends = (
                end
                for end in range(start, start + max_span + 1)
                if query <= {*terms[start:end]}
            )
            if (end := next(ends, None)) and not query <= set(terms[start + 1 : end]):
                positions.update(range(start, end))
    return positions


def brute_force(rows, items, size: int) -> list[tuple]:
    items_by_ngram = {}
    for item_id, terms in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(len(terms) - size, 0) + 1):
            items_by_ngram.setdefault(tuple(terms[start : start + size]), set()).add(
                item_id
            )
    result = []
    for doc_id, text in rows:
        terms = words(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(terms) - length + 1):
                if item_ids := items_by_ngram.get(tuple(terms[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        n_near = len(words_near(terms, items_by_ngram, size + 4))
        result.append(
            (
                doc_id,
                len(terms),
                len(hits),
                to_ranges(hits),
                sorted(matched_ids),
                n_near,
            )
        )
    return sort_rows(result)


def assert_matches_brute_force(spark, rows, items, size: int = 10) -> None:
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    actual = find_contamination(documents(spark, rows), benchmark, size)
    assert collect_sorted(actual) == brute_force(rows, items, size)


def random_rows(rng, n_rows: int, max_words: int) -> list[tuple]:
    lengths = (rng.randint(0, max_words) for _ in range(n_rows))
    return list(enumerate(" ".join(rng.choices("aaabbcde", k=n)) for n in lengths))


def test_handles_edge_case_documents_and_benchmark_items(spark, rows):
    passage = odd_rows()[0][1].split()
    long_text = max(odd_rows(), key=lambda row: row[0] or 0)[1]
    items = [
        (10, "-".join(passage[5:30]).upper().replace("Ü", "ü").replace("É", "é")),
        (9, " ".join(passage[25:40])),
        (9, " ".join(passage[25:40])),
        (3, " ".join([*passage[50:59], "other"])),
        (None, " ".join(passage[-10:])),
        (2, " ".join([*passage[80:75:-1], *passage[68:73]])),
        (4, "two words"),
        (5, "école"),
        (6, long_text[-200:]),
        (7, None),
        (8, "?!"),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_empty_benchmark_has_no_matches(spark):
    assert_matches_brute_force(spark, odd_rows()[:8], [])


def test_overlapping_matches_of_frequent_terms_without_broadcast(spark, nothing_fits):
    rng = random.Random(2)
    assert_matches_brute_force(
        spark, random_rows(rng, 40, 150), random_rows(rng, 12, 9), size=4
    )


def test_search_reads_each_posting_twice(spark, tmp_path):
    docs = documents(spark, [(1, "a b c d"), (2, "c x b a")])
    index = PositionalIndex.build(docs, str(tmp_path / "index"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    index.postings = index.postings.mapInArrow(count_rows, index.postings.schema)
    queries = spark.createDataFrame(
        [(7, ["b", "c"])], "query_id int, terms array<string>"
    )
    phrase_hits, proximity_hits = (
        collect_sorted(with_doc_ids(df, docs)) for df in index.matches(queries, 3)
    )
    assert (phrase_hits, proximity_hits) == (
        [(7, 1, 3, 1)],
        [(7, 0, 3, 2), (7, 1, 3, 1)],
    )
    assert rows_read.value == 2 * 8


def test_proximity_matches_are_minimal_spans(spark, tmp_path):
    rows = random_rows(random.Random(3), 20, 150)
    max_span = 5
    queries = [
        (1, ["e", "d"]),
        (2, ["a", "c", "e", "a"]),
        (3, ["d"]),
        (4, ["a", "z"]),
        (5, []),
    ]
    expected = [
        (query_id, start, end, doc_id)
        for doc_id, text in rows
        for terms in [text.split()]
        for query_id, query in queries[:-1]
        for start in range(len(terms))
        for end in range(start + 1, min(start + max_span, len(terms)) + 1)
        if [
            set(query) <= set(terms[start + a : end - b])
            for a, b in ((0, 0), (1, 0), (0, 1))
        ]
        == [True, False, False]
    ]
    docs = documents(spark, rows)
    PositionalIndex.build(docs, str(tmp_path / "index"))
    matches = PositionalIndex(spark, str(tmp_path / "index")).proximity_matches(
        spark.createDataFrame(queries, "query_id int, terms array<string>"), max_span
    )
    assert collect_sorted(with_doc_ids(matches, docs)) == sort_rows(expected)


def test_job_matches_reference_sql(spark, sample_dir, sample_sql):
    expected = sample_sql(jobs.BENCHMARK_OVERLAP_SQL)
    actual = jobs.benchmark_overlap(spark, sample_dir)
    assert (actual.columns, to_multiset(actual)) == (
        expected.column_names,
        to_multiset(expected),
    )
    assert any(expected["contaminated"].to_pylist())
