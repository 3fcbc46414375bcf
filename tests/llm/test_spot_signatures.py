"""Tests for spot signatures, their Jaccard similarity and near-duplicate clustering."""

import random

import pytest
from pyspark.sql.functions import col

from brokerbook.llm.neighbours import with_next_text
from brokerbook.llm.spot_signatures import (
    SpotSignatureConfig,
    compare_texts,
    fingerprint_documents,
    likeness,
    match_fingerprints,
)
from brokerbook.sources.literals import create_literal_df
from tests.llm.brute_force import (
    jaccard,
    find_similar_pairs,
    label_connected_components,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key


def reference_signatures(text, config):
    words = text.lower().replace(".", " ").split()
    signatures = set()
    has_few_anchors = sum(
        word in config.anchors for word in words
    ) * config.scarce_below < len(words)
    for index, word in enumerate(words):
        if index == 0 or word in config.anchors or has_few_anchors:
            content_words = [
                next_word
                for next_word in words[index + 1 :]
                if next_word not in config.anchors
            ]
            signatures.add(
                (
                    word,
                    *content_words[config.distance - 1 :: config.distance][
                        : config.chain
                    ],
                )
            )
    return signatures


@pytest.mark.parametrize(
    "spots",
    [SpotSignatureConfig(), SpotSignatureConfig(anchors=("the",), chain=3, distance=2)],
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, spots):
    text = prose(1, 200)
    listing = " ".join(f"item{n}" for n in range(60))
    pairs = [
        (text, text.upper()),
        (text, text[:900] + prose(2)),
        (text, prose(3)),
        (listing, listing[:300]),
    ]
    pairs_df = create_literal_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    signatures_df = pairs_df.select(
        "n", *(spots.of(name)["signatures"].alias(name) for name in ("one", "other"))
    )
    actual = collect_by_key(
        signatures_df.withColumn("alike", likeness(col("one"), col("other"))),
        "n",
        "alike",
    )
    expected = [
        float(jaccard(*(reference_signatures(text, spots) for text in pair)))
        for pair in pairs
    ]
    assert [actual[n] for n in range(4)] == pytest.approx(expected)
    assert actual[0] == 1 and actual[2] == 0 and min(actual[1], actual[3]) > 0.3


def test_matches_despite_boilerplate_and_reports_first_failed_filter(spark):
    def make_page_with_menu(site):
        return " ".join(f"{site}{n}" for n in range(60)) + f"\n{prose(1, 150)}"

    cases = {
        "match": make_page_with_menu("b"),
        "unlike": prose(2, 150),
        "pruned": prose(1, 114),
        "apart": prose(1, 30),
    }
    rows = [(name, make_page_with_menu("a"), text) for name, text in cases.items()] + [
        ("empty", None, "")
    ]
    pairs_df = with_conflicting_columns(
        create_literal_df(spark, rows, "name string, text string, other string"),
        "signatures",
    )
    actual = collect_by_key(
        compare_texts(pairs_df, {"other": "other"}),
        "name",
        "other.verdict",
        "other.likeness",
    )
    assert [actual[name][0] for name in (*cases, "empty")] == [*cases, "match"]
    expected = [
        jaccard(
            *(reference_signatures(text, SpotSignatureConfig()) for text in row[1:])
        )
        for row in rows[:-1]
    ]
    assert [actual[name][1] for name in cases] == pytest.approx(
        list(map(float, expected))
    ) and expected[0] > 0.9


def test_pairs_each_document_with_next_and_wraps_around(spark):
    ids = sorted(random.Random(1).sample(range(-5_000, 5_000), 700))
    paired_df = with_next_text(
        make_documents(spark, [(doc_id, str(doc_id)) for doc_id in ids]).repartition(3)
    )
    assert collect_by_key(paired_df, "doc_id", "next_text") == dict(
        zip(ids, map(str, ids[1:] + ids[:1]))
    )
    edge_case_df = with_next_text(
        make_documents(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    )
    assert sorted(row.text + row.next_text for row in edge_case_df.collect()) == [
        "aa",
        "ab",
        "bc",
        "ca",
    ]
    assert with_next_text(make_documents(spark, [])).collect() == []


def test_pairs_are_pruned_by_length(spark):
    rows = [(1, [], []), (2, [], [1]), (3, [1], [1, 2]), (4, [1], [1, 2, 3])]
    pairs_df = create_literal_df(spark, rows, "n int, one array<int>, other array<int>")
    similarity = likeness(col("one"), col("other"), floor=0.5)
    assert collect_by_key(pairs_df.withColumn("alike", similarity), "n", "alike") == {
        1: 1,
        2: 0,
        3: 0.5,
        4: 0,
    }


def test_identical_texts_share_a_fingerprint_regardless_of_row_position(spark):
    documents_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]),
        "fingerprint",
        "size",
    )
    fingerprinted_df = fingerprint_documents(documents_df)
    assert set(to_multiset(fingerprinted_df, "text", "fingerprint").values()) == {2}
    assert set(to_multiset(fingerprinted_df.where("fingerprint = ''"), "text")) == {
        (text,) for text in EDGE_CASE_TEXTS[:3]
    }
    assert_passed_through(fingerprinted_df, "size")


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        prose(n % 6, 300)[: rng.randint(150, 1700)] + prose(n, rng.randint(0, 60))
        for n in range(70)
    ]
    texts += [texts[0], "", ""]
    expected = label_connected_components(
        range(73),
        find_similar_pairs(
            [reference_signatures(t, SpotSignatureConfig()) for t in texts], 0.7
        ),
    )
    clusters_df = match_fingerprints(
        with_conflicting_columns(make_documents(spark, texts), "key", "node"), 0.7
    )
    assert collect_by_key(clusters_df, "doc_id", "class_id") == dict(
        enumerate(expected)
    )
    assert 8 < len(set(expected)) < 60
    assert match_fingerprints(make_documents(spark, [])).collect() == []
