"""Tests for the corpus pipeline stages, both in sequence and in isolation."""

import pytest

import corpus_pipeline
from brokerbook.sources.scratch import materialize
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    junk,
    make_labels,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, prose(n) if n % 2 else junk(n), "en", "abc"[n % 3]) for n in range(60)]
    rows += [
        (101, prose(1)),
        (102, f"{prose(102)}\n{prose(3, 20)}"),
        (103, prose(5, line_words=14)),
        (104, None),
        (105, ""),
        (None, prose(106), None, None),
        rows[7],
    ]
    make_labels(spark, [(n, n % 2) for n in range(60)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    conflicting_columns = ("score", "kept", "removed_lines", "text_key", "size")
    results = [
        with_conflicting_columns(make_documents(spark, rows), *conflicting_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    documents, filtered, cleaned, deduplicated, mixed, encoded = results

    original_ids = {*range(1, 60, 2), None}
    assert {doc_id for (doc_id,) in to_multiset(filtered, "doc_id")} == original_ids | {
        101,
        102,
        103,
    }
    assert {doc_id for (doc_id,) in to_multiset(cleaned, "doc_id")} == original_ids | {
        102,
        103,
    }
    texts = collect_by_key(deduplicated, "doc_id", "text", "n_chars")
    assert texts.keys() == original_ids | {102} and texts[102] == (
        prose(102),
        len(prose(102)),
    )
    assert (
        abs(mixed.count() - 1.5 * len(texts)) <= 3
        and max(to_multiset(mixed, "doc_id").values()) == 2
    )
    assert to_multiset(
        encoded.where("round_trip AND n_tokens > 0"), "doc_id"
    ) == to_multiset(mixed, "doc_id")
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    assert_passed_through(mixed, *conflicting_columns)


LONG_TEXT = prose("long", 40_000)
# Covers null, empty and very long texts, identical texts under ids 4 and 5, a duplicate row and a mostly null row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (5, prose(4)),
    (4, prose(4)),
    *[(6, prose(6))] * 2,
    (None, "a", None, None),
]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [3, 4, 5, 6, 6, None]),
        (corpus_pipeline.remove_lines, [1, 2, 3, 4, 6, 6, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 2, 3, 4, 6, None]),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, tmp_path, stage, kept):
    make_labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    texts = dict(row[:2] for row in EDGE_CASE_ROWS)
    actual = to_multiset(
        stage(spark, make_documents(spark, EDGE_CASE_ROWS), str(tmp_path)),
        "doc_id",
        "text",
    )
    assert actual == {(doc_id, texts[doc_id]): kept.count(doc_id) for doc_id in kept}


def test_mix_and_encode_stages_handle_edge_case_rows(spark):
    documents = make_documents(spark, EDGE_CASE_ROWS)
    input_counts = to_multiset(documents)
    mixed_counts = to_multiset(corpus_pipeline.mix_sources(spark, documents, ""))
    assert all(
        mixed_counts[row] in (input_counts[row], 2 * input_counts[row])
        for row in mixed_counts
    ) and LONG_TEXT in {row[1] for row in mixed_counts}
    encoded = (
        corpus_pipeline.encode(spark, documents, "")
        .where("round_trip")
        .selectExpr("doc_id", "n_tokens > 0")
    )
    assert to_multiset(encoded) == to_multiset(
        documents.selectExpr("doc_id", "(text != '') IS TRUE")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
