"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from brokerbook.llm import linking, queries
from brokerbook.llm.components import connected_components
from brokerbook.llm.near_dedup import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from brokerbook.llm.rare_prefixes import refine_groups_by_prefix
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.scratch import materialize
from tests.llm.brute_force import (
    build_shingles,
    find_similar_pairs,
    label_connected_components,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    open_corpus_database,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_equals_sql, to_multiset, collect_by_key


def make_numbered_words(count):
    return " ".join(f"w{n}" for n in range(count))


def test_connected_components_on_long_chain_and_hub(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 199)),
        (199, 100),
        (200, 200),
    ]
    components = connected_components(
        create_literal_df(spark, edges, "one long, other long"), materialize
    )
    assert collect_by_key(components, "node", "component") == dict.fromkeys(
        chain, 0
    ) | dict.fromkeys(range(100, 200), 100)


@pytest.mark.parametrize("block_members", [512, 12])
def test_large_groups_near_threshold_match_brute_force(spark, block_members):
    rng = random.Random(block_members)
    texts = [prose(n, 150) for n in range(3)]
    while len(texts) < 250:
        words = rng.choice(texts[: rng.choice([3, len(texts)])]).split()
        for position in rng.sample(range(150), rng.randint(0, 6)):
            words[position] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    ids = rng.sample(range(-500, 500), 250)
    expected = label_connected_components(
        ids, find_similar_pairs([build_shingles(text, 5) for text in texts], 0.8)
    )
    groups = find_near_duplicate_groups(
        make_documents(spark, zip(ids, texts)), MinHash(block_members=block_members)
    )
    assert collect_by_key(groups, "doc_id", "component_id") == dict(zip(ids, expected))
    assert 20 < len(set(expected)) < 200


def make_templated_page(page_id, num_unique_words):
    return f"{make_numbered_words(104)} " + " ".join(
        f"p{page_id}x{n}" for n in range(num_unique_words)
    )


@pytest.mark.parametrize("own_words", [21, 90])
def test_comparison_cost_is_linear_for_templated_pages_with_duplicate_clusters(
    spark, monkeypatch, own_words
):
    original_compare_tiles = linking._compare_tiles
    row_counts_by_payload_type = {"binary": 0, "array<bigint>": 0}

    def compare_tiles_spy(tiles, payloads, *args):
        row_counts_by_payload_type[dict(payloads.dtypes)["payload"]] += tiles.count()
        return original_compare_tiles(tiles, payloads, *args)

    monkeypatch.setattr(linking, "_compare_tiles", compare_tiles_spy)
    # Three clusters of 300 near-duplicates, then 1,500 pages that share only the template (Jaccard 0.70 or 0.36).
    texts = [
        (
            f"{make_templated_page(n % 3, own_words)} copy{n}"
            if n < 900
            else make_templated_page(n, own_words)
        )
        for n in range(2_400)
    ]
    minhash = MinHash(block_members=32)
    groups = find_near_duplicate_groups(make_documents(spark, texts), minhash)
    assert collect_by_key(groups, "doc_id", "component_id") == {
        n: n % 3 if n < 900 else n for n in range(2_400)
    }
    assert row_counts_by_payload_type["array<bigint>"] <= 3 * len(
        texts
    ) and row_counts_by_payload_type["binary"] <= 2 * minhash.bands * len(texts)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_prefix_filtering_keeps_similar_pairs_in_same_group(spark, threshold):
    rng, group_size = random.Random(3), 6
    sets = [
        frozenset(rng.sample(range(12), rng.randint(1, 12)))
        for _ in range(400 * group_size)
    ]
    rows = [
        (node // group_size, node, sorted(values)) for node, values in enumerate(sets)
    ]
    df = materialize(
        create_literal_df(spark, rows, "group long, node long, payload array<long>")
    )
    refined = refine_groups_by_prefix(
        df.drop("payload"), df.drop("group"), Fraction(str(threshold)), materialize
    )
    groups = collect_by_key(refined, "node", "group")
    offsets = range(0, len(sets), group_size)
    pairs = [
        (offset + a, offset + b)
        for offset in offsets
        for a, b in find_similar_pairs(sets[offset : offset + group_size], threshold)
    ]
    assert len(pairs) > 100 and all(
        groups[first] == groups[second] for first, second in pairs
    )
    assert len(groups) < len(sets) and all(
        node // group_size == group // group_size for node, group in groups.items()
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    expected_by_row = {
        (1, None): (0, 1),
        (2, ""): (0, 2),
        (3, " \n"): (0, 3),
        (4, "Two words"): (1, 4),
        (5, "two\tWORDS "): (1, 4),
        (None, "two words"): (1, 4),
        (6, "É"): (1, 6),
        (7, "é"): (1, 7),
        (8, make_numbered_words(14)): (10, 8),
        (9, make_numbered_words(12)): (8, 8),
        (10, make_numbered_words(10)): (6, 10),
        (9, "another text under a used id"): (2, 9),
        (11, long_text): (119_996, 11),
        (12, f"{long_text} end"): (119_997, 11),
    }
    documents = with_conflicting_columns(
        make_documents(spark, [*expected_by_row, *expected_by_row]),
        "node",
        "text_key",
        "kept",
        "leads",
    )
    actual = to_multiset(
        find_near_duplicate_groups(documents),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == {
        (doc_id, n_shingles, component_id, doc_id == component_id): 2
        for (doc_id, _), (n_shingles, component_id) in expected_by_row.items()
    }

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_multiset(deduplicated, "doc_id", "text") == {
        row: 1
        for row, (_, component_id) in expected_by_row.items()
        if row[0] == component_id
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    groups = queries.near_duplicates(spark, corpus_dir)
    assert_equals_sql(
        groups, open_corpus_database(corpus_dir), queries.get_sql("near_duplicates")
    )
