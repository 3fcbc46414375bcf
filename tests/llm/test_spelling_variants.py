"""Signature-based grouping finds exactly the same variants as brute force. All words and misspellings are synthetic."""

import random
from itertools import permutations
from unittest.mock import patch

import pytest

from brokerbook.llm import queries, spelling_variants
from brokerbook.llm.spelling_variants import (
    PartEnum,
    count_words,
    group_variants,
    extract_words,
)
from brokerbook.sources.literals import create_literal_df
from tests.llm.brute_force import group_spelling_variants
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    open_corpus_database,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_equals_sql, to_multiset, collect_by_key

RESULT_COLUMNS = ("form", "root", "n", "n_near", "form_n")


def make_word_counts(spark, counts):
    return create_literal_df(spark, counts, "word string, n long")


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(3, crowded_above=2), PartEnum(7, crowded_above=20)],
    ids=str,
)
def test_groups_match_brute_force_for_each_scheme(spark, scheme):
    rng = random.Random(scheme.parts)
    words = ("".join(rng.choices("abé😀￿", k=rng.randint(0, 7))) for _ in range(3_000))
    counts = {word: 2 ** rng.randint(0, 6) for word in words}
    grouped_df = group_variants(make_word_counts(spark, counts.items()), scheme=scheme)
    assert collect_by_key(
        grouped_df, "word", *RESULT_COLUMNS
    ) == group_spelling_variants(counts)


def test_multisets_within_distance_two_share_a_signature_and_distant_ones_do_not(spark):
    close = ["anagrammed", "demmargana", "anagrimmed", "nagrammed", "anagrammeds"]
    distant = ["vocabulist"]
    entries = to_multiset(
        PartEnum().signatures(
            make_word_counts(spark, [(word, 1) for word in close + distant])
        ),
        "word",
        "signature",
    )
    query_signatures = {signature for word, signature in entries if word == close[0]}
    assert {
        word for word, signature in entries if signature in query_signatures
    } == set(close)


def test_skewed_anagram_bucket_is_split_before_join_without_losing_pairs(spark):
    counts = {"prefix" + "".join(suffix): 1 for suffix in permutations("abcdef")} | {
        "prefixabcde": 9,
        "prefixabcdee": 3,
    }
    bucket_sizes = []
    original_join = spelling_variants._verified

    def spy_join(entries_df):
        bucket_sizes.extend(to_multiset(entries_df, "signature").values())
        return original_join(entries_df)

    with patch.object(spelling_variants, "_verified", spy_join):
        grouped_df = group_variants(
            make_word_counts(spark, counts.items()), scheme=PartEnum(crowded_above=8)
        )
    assert max(bucket_sizes) <= 8
    assert collect_by_key(
        grouped_df, "word", *RESULT_COLUMNS
    ) == group_spelling_variants(counts)


def test_ties_break_alphabetically_and_roots_resolve_transitively(spark):
    counts = {
        "colour": 3,
        "color": 6,
        "coloury": 6,
        "colors": 12,
        "colons": 23,
        "other": 99,
    }
    assert collect_by_key(
        group_variants(make_word_counts(spark, counts.items())), "word", "form", "root"
    ) == {
        "colour": ("color", "colors"),
        "color": ("colors", "colors"),
        **{word: (None, word) for word in ("coloury", "colors", "colons", "other")},
    }


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "y" * 70_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        *[
            (
                None,
                f"ÉCLAIR Éclair,éclair4éclair tiny {long_word} {long_word}z {long_word}",
            )
        ]
        * 3,
    ]
    documents_df = with_conflicting_columns(make_documents(spark, rows), "word", "n")
    assert collect_by_key(
        group_variants(count_words(extract_words(documents_df))),
        "word",
        *RESULT_COLUMNS,
    ) == {
        "Éclair": (None, "Éclair", 6, 1, None),
        "éclair": (None, "éclair", 6, 1, None),
        long_word: (None, long_word, 7, 1, None),
        f"{long_word}z": (long_word, long_word, 3, 1, 7),
    }
    assert (
        group_variants(count_words(extract_words(documents_df.limit(0)))).collect()
        == []
    )


def test_sums_duplicate_words_and_drops_invalid_rows(spark):
    words_df = make_word_counts(
        spark, [("ab", 1), ("ab", 1), ("a", 1), (None, 5), ("b", None), ("abc", 0)]
    )
    grouped_df = group_variants(with_conflicting_columns(words_df, "form", "signature"))
    assert collect_by_key(
        grouped_df, "word", *RESULT_COLUMNS
    ) == group_spelling_variants({"ab": 2, "a": 1})


def test_query_matches_reference_sql(spark, corpus_dir):
    grouped_df = queries.spelling_variants(spark, corpus_dir)
    assert_equals_sql(
        grouped_df,
        open_corpus_database(corpus_dir),
        queries.get_sql("spelling_variants"),
    )


def test_word_tables_are_not_broadcast(spark, exchanges):
    counts = {"colour": 3, "color": 6, "colors": 12, "other": 99}
    assert collect_by_key(
        group_variants(make_word_counts(spark, counts.items())), "word", *RESULT_COLUMNS
    ) == group_spelling_variants(counts)
    assert exchanges("BroadcastExchange") == []
