"""Tests for source mixing: per-source targets, sampling thresholds and the mixed output."""

import random
import re
from collections import defaultdict
from itertools import accumulate

import pytest

from brokerbook.llm import mixing, queries
from tests.llm.brute_force import tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    open_corpus_database,
    make_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key

WEIGHTS = mixing.cycling_weights([5, 2, 1])


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 20, "é": 100, None: 70, "😀": 0}
    documents = make_documents(
        spark, [(1, "w " * size, "en", source) for source, size in sizes.items()]
    )
    plan = mixing.plan_mix(mixing.measure_documents(documents), WEIGHTS, [1.5, 3])
    # The weights are 5, 2, 1, then 5 for the empty source and 2 for null. B and a reach their caps first, then null.
    assert collect_by_key(plan.where("budget = 1.5"), "source", "target") == {
        "B": 20,
        "a": 40,
        "é": 100,
        None: 140,
        "😀": 0,
    }
    assert collect_by_key(plan.where("budget = 3"), "source", "target") == {
        source: 2 * n for source, n in sizes.items()
    }


def test_histogram_selection_matches_sorting_and_budgets_are_nested(spark):
    rng, budgets = random.Random(1), [0.1, 0.7, 1.3]
    rows = [
        (n, "w " * rng.randint(0, 30), "en", rng.choice("aaaaaabcd"))
        for n in range(30_000)
    ]
    measured = mixing.measure_documents(make_documents(spark, rows))
    plan = mixing.plan_mix(
        measured, mixing.named_weights({"a": 5, "b": 1, "c": 2}), budgets
    )
    sorted_rows_by_source = defaultdict(list)
    for row in measured.where("size > 0").orderBy("draw").collect():
        sorted_rows_by_source[row.source].append(row)

    previous_taken = defaultdict(int)
    for budget in budgets:
        report = collect_by_key(
            mixing.build_mix_report(measured, plan, budget), "doc_id", "taken", "target"
        )
        for source_rows in sorted_rows_by_source.values():
            target = report[source_rows[0].doc_id][1]
            min_error = min(
                abs(total - target)
                for total in accumulate(
                    (row.size for row in source_rows * 2), initial=0
                )
            )
            assert abs(
                sum(report[row.doc_id][0] for row in source_rows) - target
            ) == pytest.approx(min_error)
        assert all(
            taken >= previous_taken[doc_id] for doc_id, (taken, _) in report.items()
        )
        previous_taken = {doc_id: taken for doc_id, (taken, _) in report.items()}


def test_mix_matches_report_on_edge_case_rows_without_python_udfs(spark, capsys):
    rows = [(n, text, None, "ab"[n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", None, None)
    ] * 2
    documents = with_conflicting_columns(
        make_documents(spark, rows), "size", "draw", "passes", "threshold", "budget"
    )
    measured = mixing.measure_documents(documents)
    plan = mixing.plan_mix(measured, WEIGHTS, [1.5])
    report = mixing.build_mix_report(measured, plan, 1.5)
    mixed = mixing.apply_mix(documents, plan, 1.5)

    assert sorted(to_multiset(report, "size").elements()) == sorted(
        (len(tokenize(row[1])),) for row in rows
    )
    assert mixed.columns == documents.columns
    copies = collect_by_key(
        report.groupBy("doc_id").sum("copies"), "doc_id", "sum(copies)"
    )
    assert to_multiset(mixed, "doc_id") == {
        (doc_id,): count for doc_id, count in copies.items() if count
    }
    assert copies[None] == 4
    mixed.explain()
    assert not re.findall("Python|Arrow|Pandas|Sort", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    documents = make_documents(spark, [])
    assert (
        mixing.apply_mix(
            documents,
            mixing.plan_mix(mixing.measure_documents(documents), WEIGHTS, [1.5]),
            1.5,
        ).collect()
        == []
    )


def test_query_meets_reference_sql_targets(spark, corpus_dir):
    mixed = queries.source_mix(spark, corpus_dir).collect()
    for source, size, target in (
        open_corpus_database(corpus_dir)
        .execute(queries.get_sql("source_targets"))
        .fetchall()
    ):
        rows = [row for row in mixed if row.source == source]
        assert (rows[0].source_size, rows[0].target) == (size, pytest.approx(target))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    assert all(row.taken <= 2 * row.size for row in mixed)
