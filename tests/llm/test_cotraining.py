"""Tests for the co-trained quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import xxhash64

from brokerbook.llm import cotraining, queries
from brokerbook.llm.cotraining import fit_quality_model, score_quality
from brokerbook.llm.documents import read_table
from brokerbook.sources.scratch import materialize
from tests.llm.plain_cotraining import compute_cotraining_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    junk,
    make_labels,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key


def test_cotraining_learns_from_few_labels(spark):
    rows = [
        (n, prose(n) if n % 2 else junk(n), "en", "library" if n % 2 else "spam")
        for n in range(400)
    ]
    edge_case_rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS * 2]
    documents = with_conflicting_columns(
        make_documents(spark, rows + rows[:5] + edge_case_rows),
        "score",
        "label",
        "text_key",
    )
    labels = make_labels(
        spark,
        [(n, n % 2) for n in range(40)]
        + [(None, 1), (41, None), (42, 0), (42, 1), (999, 0)],
    )
    model = fit_quality_model(documents, labels, rounds=2, per_round=20)
    assert model.taught == {"text": 40, "page": 40}

    scored = score_quality(documents, model)
    assert set(to_multiset(scored.where("doc_id IS NOT NULL"), "source", "kept")) == {
        ("library", True),
        ("spam", False),
    }
    results = to_multiset(scored.where("doc_id IS NULL"), "text", "score")
    assert set(results.values()) == {2} and all(0 <= score <= 1 for _, score in results)
    assert {(text, 0) for text in EDGE_CASE_TEXTS[:3]} <= set(results)
    assert_passed_through(scored, "label", "text_key")


def test_scores_match_reference_implementation_on_same_features(spark):
    rows = [
        (n, (prose if n % 2 else junk)(n, 30 + n), "en", "abc"[n % 2 + n % 5 // 4])
        for n in range(160)
    ]
    documents = make_documents(spark, rows)
    labels = {n: n % 2 for n in range(0, 160, 5)}
    *inputs, keys = (
        documents.orderBy("doc_id")
        .select(*cotraining._input_columns(), xxhash64("text"))
        .toArrow()
        .columns
    )
    columns = cotraining._extract_features(
        *(column.combine_chunks() for column in inputs)
    )
    features = pa.table(
        [*columns, keys], names=[*cotraining.FEATURE_TYPES, "text_key"]
    ).to_pylist()
    options = {"per_round": 10, "min_confidence": 0.8}

    model = fit_quality_model(
        documents, make_labels(spark, labels.items()), rounds=2, **options
    )
    scores = collect_by_key(
        score_quality(documents, model), "doc_id", "text_score", "page_score", "score"
    )
    actual = np.array([scores[n] for n in range(160)])
    assert (
        np.abs(
            actual - compute_cotraining_scores(features, labels, rounds=2, **options)
        ).max()
        < 0.005
    )
    assert (
        np.abs(
            actual - compute_cotraining_scores(features, labels, rounds=0, **options)
        ).max()
        > 0.02
    )


def test_confidence_ties_are_broken_by_text_hash(spark):
    constant_features = [
        f"array(CAST(1 AS {dtype})) AS {name}"
        for name, dtype in cotraining.FEATURE_TYPES.items()
    ]
    unlabelled_df = spark.range(0, 60, numPartitions=4).selectExpr(
        "id * 7 % 30 AS text_key", *constant_features
    )
    weights = {
        "text": np.full(cotraining.NUM_HASHED_FEATURES + 1, 2.0),
        "page": np.full(cotraining.NUM_HASHED_FEATURES + 1, -2.0),
    }
    pseudo_labels = cotraining._select_pseudo_labels(
        unlabelled_df, weights, {1: 3, 0: 2}, 0.9, materialize
    )
    assert to_multiset(pseudo_labels) == {(key, "page", 1): 1 for key in range(3)} | {
        (key, "text", 0): 1 for key in range(2)
    }


def test_keeps_all_non_blank_texts_when_a_label_class_is_missing(spark):
    documents = make_documents(spark, [junk(1), " ", None])
    labels = make_labels(spark, [(0, 0)])
    assert (
        fit_quality_model(documents, labels)
        is fit_quality_model(documents.limit(0), labels)
        is None
    )
    assert collect_by_key(score_quality(documents, None), "doc_id", "kept") == {
        0: True,
        1: False,
        2: False,
    }


def test_held_out_accuracy(spark, corpus_dir):
    scored = queries.quality_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(scored.where("held_out"), "quality", "kept")
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.03 * confusion_matrix.total()
    )
