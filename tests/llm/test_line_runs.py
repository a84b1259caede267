"""Test suffix array line deduplication against a brute-force comparison with all earlier lines."""

import os
import random
from collections import defaultdict

from namesieve.llm import jobs
from namesieve.llm.line_runs import drop_repeated_lines, find_repeated_lines
from namesieve.llm.suffix_array import build_suffix_array
from tests.llm.corpus import documents, sort_rows, to_ranges, collect_sorted


def common_prefix_length(a, b) -> int:
    return len(os.path.commonprefix([a, b]))


def brute_force(rows, min_chars: int = 0) -> list[tuple]:
    seen, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        all_lines = (text or "").split("\n")
        line_numbers = [
            i for i, line in enumerate(all_lines) if line.strip(" \t\v\f\r")
        ]
        lines, removed = [all_lines[i] for i in line_numbers], set()
        for start, line in enumerate(lines):
            lcp_lengths = (
                common_prefix_length(lines[start:], other[offset:])
                for other, offset in seen[line]
            )
            length = max(lcp_lengths, default=0)
            if (
                length
                and sum(len(s) + 1 for s in lines[start : start + length]) >= min_chars
            ):
                removed.update(
                    range(line_numbers[start], line_numbers[start + length - 1] + 1)
                )
            seen[line].append((lines, start))
        retained = (line for i, line in enumerate(all_lines) if i not in removed)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained),
            len(removed),
            to_ranges(removed),
        )
    return sort_rows(results[row] for row in rows)


def test_suffix_array_has_correct_order_and_lcp_lengths(spark):
    rng = random.Random(5)
    symbol_rows = []
    first_positions = {}
    sequences = [rng.choices([0, 1], k=rng.randint(1, 14)) for _ in range(25)]
    for sequence in [*sequences, [1] * 21, sequences[0]]:
        start = len(symbol_rows)
        for offset, symbol in enumerate(sequence):
            symbol_rows.append((start + offset, start, start + len(sequence), symbol))
            first_positions.setdefault(tuple(sequence[offset:]), start + offset)
    sorted_suffixes = sorted(first_positions)
    expected = [
        (index, first_positions[suffix], common_prefix_length(previous, suffix))
        for index, (previous, suffix) in enumerate(
            zip([(), *sorted_suffixes], sorted_suffixes)
        )
    ]
    df = spark.createDataFrame(
        symbol_rows, "position long, start long, end long, name long"
    )
    assert collect_sorted(build_suffix_array(df.coalesce(2), 21)) == sort_rows(expected)


def test_removes_repeated_runs_of_at_least_min_chars(spark):
    rows = [
        (1, "intro\nalpha\nbeta\ngamma"),
        (2, "alpha\n\nbeta\nown\ngamma"),
        (3, "echo\necho\necho\necho\n"),
    ]
    assert collect_sorted(
        find_repeated_lines(documents(spark, rows), min_chars=10)
    ) == [
        (1, "intro\nalpha\nbeta\ngamma", 0, ()),
        (2, "own\ngamma", 3, ((0, 3),)),
        (3, "echo\n", 3, ((1, 4),)),
    ]


def test_keeps_only_first_occurrence_of_isolated_short_lines(spark):
    rows = [
        (1, "one\nAll rights reserved.\ntwo\nTop"),
        (2, "three\nAll rights reserved.\nfour"),
        (3, "five\nTop\n\nsix\nAll rights reserved.\nseven\nsix"),
        (4, "eight\n\nnine\n"),
        (5, "All rights reserved."),
    ]
    expected = [
        (*rows[0], 0, ()),
        (2, "three\nfour", 1, ((1, 2),)),
        (3, "five\n\nsix\nseven", 3, ((1, 2), (4, 5), (6, 7))),
        (*rows[3], 0, ()),
        (5, "", 1, ((0, 1),)),
    ]
    docs = documents(spark, rows, clashing=False)
    assert collect_sorted(find_repeated_lines(docs)) == expected
    assert collect_sorted(drop_repeated_lines(docs)) == [
        row[:2] for row in expected[:-1]
    ]


def test_handles_edge_case_documents(spark, rows):
    assert collect_sorted(find_repeated_lines(documents(spark, rows))) == brute_force(
        rows
    )


def test_removes_long_repeated_run_entirely(spark):
    run = "\n".join(f"line {i}" for i in range(5_000))
    rows = [(1, run), (2, f"before\n{run}\nafter")]
    actual = collect_sorted(
        find_repeated_lines(documents(spark, rows), min_chars=len(run))
    )
    assert actual == [(1, run, 0, ()), (2, "before\nafter", 5_000, ((1, 5_001),))]


def test_breaks_ties_between_duplicate_ids_deterministically(spark):
    rows = [(1, "shared\none"), (1, "two\nshared"), (None, "shared\nthree")]
    actual = collect_sorted(drop_repeated_lines(documents(spark, rows, clashing=False)))
    valid_results = [rows[0], (1, "two"), (None, "three")], [
        (1, "one"),
        rows[1],
        (None, "three"),
    ]
    assert actual in valid_results
    assert (
        collect_sorted(
            drop_repeated_lines(documents(spark, rows[::-1], clashing=False))
        )
        == actual
    )


def test_intervals_spanning_many_blocks_without_broadcast(spark, nothing_fits):
    rng = random.Random(6)
    lines = ["a", "a", "bb", "cccc", ""]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=doc_id % 15))) for doc_id in range(90)
    ]
    actual = find_repeated_lines(documents(spark, rows), min_chars=12, block_size=4)
    assert collect_sorted(actual) == brute_force(rows, 12)


def test_job_deduplicates_lines_in_sample_data(spark, sample_dir, sample_texts):
    expected = brute_force(list(sample_texts.items()))
    assert collect_sorted(jobs.repeated_lines(spark, sample_dir)) == expected
    assert 0 < sum(n_removed > 0 for _, _, n_removed, _ in expected) < len(expected) / 2
