"""Test that each corpus pipeline stage correctly processes the previous stage's output."""

import hashlib
import random

import pytest
import tiktoken

import corpus_pipeline
from namesieve.llm import jobs
from namesieve.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from namesieve.workspace import write_scratch
from tests.llm import test_decontamination, test_line_runs, test_simhash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    prose,
    collect_sorted,
)


def stage_results(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := write_scratch(stage(spark, docs, data_dir)))
    return results


def test_each_stage_produces_expected_output(spark, sample_dir, sample_labels):
    docs = jobs.read_table(spark, sample_dir, "documents")
    *filtered, tokens = stage_results(spark, docs, sample_dir)
    assert all(df.dtypes == docs.dtypes for df in filtered)
    assert filtered[-1].filter("n_chars != length(text)").isEmpty()
    non_toxic, line_deduped, near_deduped, clean = (
        collect_sorted(df["doc_id", "text"]) for df in filtered
    )

    dropped_ids = sample_labels.keys() - dict(non_toxic).keys()
    toxic_ids = {doc_id for doc_id, labels in sample_labels.items() if labels["toxic"]}
    assert (
        len(dropped_ids - toxic_ids) <= 2
        and len(dropped_ids & toxic_ids) > len(toxic_ids) / 2
    )
    reference = test_line_runs.brute_force(non_toxic)
    assert line_deduped == [
        (doc_id, text)
        for doc_id, text, n_removed, _ in reference
        if text.strip() or not n_removed
    ]
    canonical_ids = {
        component for _, _, component in test_simhash.brute_force(line_deduped)
    }
    assert near_deduped == [row for row in line_deduped if row[0] in canonical_ids]
    items = collect_sorted(jobs.read_table(spark, sample_dir, "benchmark"))
    contaminated = {
        row[0]
        for row in test_decontamination.brute_force(near_deduped, items, 10)
        if row[2]
    }
    assert contaminated and clean == [
        row for row in near_deduped if row[0] not in contaminated
    ]
    hashes = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in clean
    ]
    assert collect_sorted(tokens["doc_id", "decoded_sha256"]) == hashes
    ranks = read_ranks(jobs.get_tokenizer_path(jobs.BYTE_RANKS))
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = sort_rows(
        (doc_id, encoder.encode_ordinary(text)) for doc_id, text in clean
    )
    assert collect_sorted(tokens["doc_id", "ids"]) == token_ids


def test_multiline_near_duplicate_is_reduced_to_its_changed_line(spark, sample_dir):
    lines = [prose(random.Random(seed), 60) for seed in range(40)]
    changed_line = f"{lines[-1]} Too"
    docs = documents(
        spark, [(1, "\n".join(lines)), (2, "\n".join([*lines[:-1], changed_line]))]
    )
    assert corpus_pipeline.remove_near_copies(spark, docs, sample_dir).count() == 1
    line_deduped = write_scratch(
        corpus_pipeline.remove_repeated_lines(spark, docs, sample_dir)
    )
    result = corpus_pipeline.remove_near_copies(spark, line_deduped, sample_dir)
    assert collect_sorted(result["doc_id", "text"]) == [
        (1, "\n".join(lines)),
        (2, changed_line),
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [1, 1, 2, 3, 3, None, None, None, 4, 5, 6, 7, 8, -9, 2**62, 10]),
        ("line_dedup", [1, 1, 3, 3, None, None, 4, 5, 6, 7, 8, -9, 2**62, 10]),
        ("near_dedup", [1, 3, 3, None, 4, 7, 8, -9, 2**62, 10]),
        (
            "decontamination",
            [1, 1, 2, 3, 3, None, None, None, 4, 5, 6, 7, 8, -9, 2**62, 10],
        ),
        ("byte_bpe", [1, 1, 2, 3, 3, None, None, None, 4, 5, 6, 7, 8, -9, 2**62, 10]),
    ],
)
def test_stage_handles_edge_case_documents(spark, sample_dir, rows, name, kept):
    docs = documents(spark, rows[:-1])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    actual = collect_sorted(result)
    assert sort_rows(row[:1] for row in actual) == sort_rows(
        (doc_id,) for doc_id in rows and kept
    )
    if name != "byte_bpe":
        assert result.columns == docs.columns
        assert all(
            row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS for row in actual
        )
