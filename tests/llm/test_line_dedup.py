"""Tests that line deduplication removes exactly the same lines as a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from brokerbook.llm import queries
from brokerbook.llm.counters import NUM_COUNTERS, count_hashes
from brokerbook.llm.documents import (
    FILTER_KEYS,
    attach,
    attach_sparse,
    document_key_columns,
)
from brokerbook.llm.line_dedup import remove_duplicate_lines
from brokerbook.sources.scratch import materialize
from tests.llm.brute_force import remove_near_duplicate_lines
from tests.llm.support import (
    assert_passed_through,
    open_corpus_database,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    NO_COALESCE_CONF,
    assert_equals_sql,
    to_multiset,
    collect_by_key,
    settings,
)

SMALL_BATCH_CONF = NO_COALESCE_CONF | {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50"
}


def generate_near_duplicate_texts(seed):
    """Generate texts by randomly editing a few base lines.

    The vocabulary is small so that many line pairs fall close to any similarity threshold.
    """
    rng = random.Random(seed)
    base_lines = [
        rng.sample(range(1500), size) for size in (1, 4, 5, 9, 10, 20, 60, 900)
    ]

    def generate_line():
        words = rng.choice(base_lines)
        sampled_words = rng.sample(words, round(len(words) * rng.uniform(0.7, 1)))
        return " ".join(
            f"w{n}"
            for n in sampled_words
            + rng.choices(range(2000), k=rng.randint(0, 1 + len(words) // 6))
        )

    return [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(120)
    ]


@pytest.mark.parametrize(
    ("threshold", "shard_sets"), [(0.8, 4096), (0.8, 5), (0.6, 20)]
)
def test_matches_brute_force(spark, threshold, shard_sets):
    texts = generate_near_duplicate_texts(shard_sets)
    with settings(spark, SMALL_BATCH_CONF):
        actual = collect_by_key(
            remove_duplicate_lines(make_documents(spark, texts), threshold, shard_sets),
            "doc_id",
            "text",
        )
    assert actual == dict(enumerate(remove_near_duplicate_lines(texts, threshold)))


def test_handles_edge_case_rows_with_auto_broadcast_disabled(spark):
    long_line = prose(1, 30_000, 30_000)
    many_lines = prose(2, 60_000, 12)
    expected_by_row = {
        (5, "a b c d\n\n \na b c d\n\nx"): ("\n \n\nx", (0, 3)),
        (None, "e d c b a a"): ("e d c b a a", ()),
        (6, "a b c\nA B C D"): ("a b c\nA B C D", ()),
        (7, None): (None, ()),
        (8, ""): ("", ()),
        (9, "x"): ("", (0,)),
        (10, long_line): (long_line, ()),
        (11, f"{many_lines}\n{long_line} more"): (many_lines, (5_000,)),
    }
    documents = with_conflicting_columns(
        make_documents(spark, [*expected_by_row, *expected_by_row]),
        "lines",
        "text_key",
        "id",
        "removed_lines",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned = remove_duplicate_lines(documents)
        actual = to_multiset(
            cleaned.selectExpr("doc_id", "text", "string(removed_lines)")
        )
    assert actual == {
        (doc_id, text, str(list(removed_lines))): 2
        for (doc_id, _), (text, removed_lines) in expected_by_row.items()
    }
    assert_passed_through(cleaned, "lines", "text_key", "id")


@pytest.mark.parametrize("tasks_per_team", [2, 1_000])
def test_hash_counts_match_with_and_without_task_grouping(spark, tasks_per_team):
    numbers_df = spark.range(0, 6_000, numPartitions=5).selectExpr(
        "string(id % 700 * 9973) AS text"
    )
    counts = count_hashes(
        numbers_df, lambda texts: texts.cast("int64").to_numpy(), tasks_per_team
    )
    assert np.array_equal(
        counts,
        np.bincount(
            np.arange(6_000) % 700 * 9973 % NUM_COUNTERS, minlength=NUM_COUNTERS
        ),
    )


@pytest.mark.parametrize(("filter_keys", "joined"), [(FILTER_KEYS, 20), (19, 2_000)])
def test_unmatched_documents_skip_join_when_keys_fit_in_filter(
    spark, monkeypatch, filter_keys, joined
):
    join_input_counts = []

    def attach_spy(df, *args):
        join_input_counts.append(df.count())
        return attach(df, *args)

    monkeypatch.setattr("brokerbook.llm.documents.FILTER_KEYS", filter_keys)
    monkeypatch.setattr("brokerbook.llm.documents.attach", attach_spy)
    documents = spark.range(2_000).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "string(id) AS text"
    )
    lookup_df = documents.where("int(text) % 100 = 0").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    result_df, struct_col = attach_sparse(
        documents,
        materialize(lookup_df.withColumns(document_key_columns())),
        document_key_columns(),
    )
    assert collect_by_key(result_df, "text", f"{struct_col}.text") == {
        str(n): None if n % 100 else str(n) for n in range(2_000)
    }
    assert join_input_counts == [joined]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    cleaned = queries.deduplicated_lines(spark, input_dir)
    assert_equals_sql(
        cleaned, open_corpus_database(input_dir), queries.get_sql("deduplicated_lines")
    )
