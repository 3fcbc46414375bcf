"""Tests for line quality labelling and per-document text counts."""

from itertools import pairwise, product

import numpy as np

from brokerbook.llm import queries
from brokerbook.llm.documents import read_table
from brokerbook.llm.line_quality import (
    PRIOR_WEIGHTS,
    DEFAULT_LINE_MODEL,
    fit_crf,
    fit_line_model,
    evaluate_documents,
    viterbi,
)
from tests.llm.brute_force import compute_base_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    open_corpus_database,
    make_documents,
    junk,
    make_labels,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_equals_sql, to_multiset, collect_by_key

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    chain_offsets = np.array([0, 1, 1, 8, 14])
    for _ in range(30):
        scores, transitions = rng.normal(size=14), rng.normal(size=(2, 2))
        expected = []
        for start, end in pairwise(chain_offsets):
            paths = list(product((0, 1), repeat=end - start))
            path_scores = [
                scores[start:end] @ path
                + sum(transitions[label_pair] for label_pair in pairwise(path))
                for path in paths
            ]
            expected += paths[np.argmax(path_scores)]
        assert viterbi(scores, chain_offsets, transitions) == expected


def test_crf_learns_pattern_that_requires_transition_weights():
    features = np.zeros((400, len(PRIOR_WEIGHTS)))
    features[::4, list(PRIOR_WEIGHTS).index("first")] = 1
    chain_offsets = np.arange(0, 401, 4)
    alternating_labels = np.arange(400) % 2 == 0
    model = fit_crf(features, chain_offsets, alternating_labels)
    assert (
        viterbi(features @ model.features, chain_offsets, model.transitions)
        == alternating_labels.tolist()
    )


def test_counts_match_brute_force_on_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (None, "c a b c"),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    evaluated = evaluate_documents(
        with_conflicting_columns(make_documents(spark, rows), "kept", "label")
    )
    assert sorted(to_multiset(evaluated, *COUNT_COLUMNS).elements()) == sorted(
        compute_base_counts(text) for _, text in rows
    )
    assert to_multiset(evaluated.where("kept"), "doc_id") == {
        (len(EDGE_CASE_TEXTS) - 1,): 1
    }
    assert_passed_through(evaluated, "label")


def test_filters_on_base_rules_and_content_ratio(spark):
    menu = "HOME | NEWS | SHOP | LOGIN"
    half_repeated = f"{prose(1, 25)}\n{prose(2, 50)}\n{prose(1, 25)}"
    texts = [
        prose(1, 49),
        prose(1, 50),
        half_repeated,
        f"{menu}\n\n{prose(3)}",
        f"{prose(4, 20)}\n{junk(1)}",
    ]
    results = collect_by_key(
        evaluate_documents(make_documents(spark, texts)),
        "doc_id",
        "base_failed",
        "kept",
        "content_lines",
    )
    assert [results[n][:2] for n in range(5)] == [
        (True, False),
        *[(False, True)] * 3,
        (False, False),
    ]
    assert results[3][2] == [False, False, True, True, True, True]


def test_falls_back_to_default_model_without_documents_or_usable_labels(spark):
    unusable_labels = make_labels(spark, [(0, 0), (0, 1), (None, 1), (1, None)])
    for documents in (
        make_documents(spark, []),
        make_documents(spark, [prose(1), None]),
    ):
        model = fit_line_model(documents, unusable_labels)
        assert np.array_equal(model.features, DEFAULT_LINE_MODEL.features)
        assert len(evaluate_documents(documents, model).collect()) == documents.count()


def test_held_out_accuracy(spark, corpus_dir):
    documents, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(documents.where("doc_id % 2 = 0"), labels)
    evaluated = evaluate_documents(documents.where("doc_id % 2 = 1"), model).where(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(evaluated.join(labels, "doc_id"), "quality", "kept")
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


def test_query_matches_reference_sql_and_labels(spark, corpus_dir):
    evaluated = queries.line_quality(spark, corpus_dir)
    counts_df = evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert_equals_sql(
        counts_df, open_corpus_database(corpus_dir), queries.get_sql("text_counts")
    )
    labelled = evaluated.where("NOT base_failed").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled, "quality", "kept")
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.01 * confusion_matrix.total()
    )
