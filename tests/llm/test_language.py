"""Tests for hyperdimensional text profiles and language identification."""

import re
from collections import Counter

import numpy as np
import pytest

from brokerbook.llm import queries
from brokerbook.llm.documents import read_table
from brokerbook.llm.language import VectorSpace, fit_prototypes, identify_language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key

TRAINING_ROWS = [
    (1, "the weather was fine and the children were playing in the garden", "en"),
    (2, "das Wetter war schön und die Kinder spielten im Garten", "de"),
    (3, "погода была хорошая и дети играли в саду", "ru"),
    (4, "天気が良くて子供たちは庭で遊んでいました", "ja"),
    (5, "12345", "digits"),
    (6, None, "nothing"),
    (7, "unlabelled text", None),
]


def plain_profile(text):
    space = VectorSpace(256, width=1)
    normalized = re.sub(r"\W+", " ", f" {text.lower()} ")
    letter_vectors = {
        letter: np.unpackbits(space._letter_bits(np.array([ord(letter)]))) * -2.0 + 1
        for letter in normalized
    }
    return sum(
        round(2 * count**0.5)
        * np.roll(letter_vectors[a], 16)
        * np.roll(letter_vectors[b], 8)
        * letter_vectors[c]
        for (a, b, c), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )


def test_profile_is_sum_of_bound_and_rotated_letter_vectors():
    texts = ["Ab, ab; abc!", "é"]
    assert np.array_equal(
        VectorSpace(256).bundle(texts, np.arange(2), 2), list(map(plain_profile, texts))
    )


def test_predictions_match_nearest_reference_prototype(spark):
    training_rows = [
        *TRAINING_ROWS[:4],
        (8, "children play", "en"),
        (9, TRAINING_ROWS[1][1], "de-twin"),
    ]
    prototypes = {
        lang: sum(
            plain_profile(text) for _, text, label in training_rows if label == lang
        )
        for _, _, lang in training_rows
    }

    def find_nearest_prototype(text):
        profile = plain_profile(text)
        cosines = {
            lang: profile @ vector / np.sqrt((profile @ profile) * (vector @ vector))
            for lang, vector in prototypes.items()
        }
        return max(sorted(cosines), key=cosines.get), pytest.approx(
            max(0, *cosines.values())
        )

    words = " ".join(text for _, text, _ in TRAINING_ROWS[:4]).split()
    texts = {" ".join(words[start : start + 3]) for start in range(len(words))}
    predictions = identify_language(
        make_documents(spark, texts),
        fit_prototypes(make_documents(spark, training_rows), VectorSpace(256)),
    )
    assert collect_by_key(predictions, "text", "lang_pred", "score") == {
        text: find_nearest_prototype(text) for text in texts
    }


def test_handles_multiple_scripts_and_texts_without_letters(spark):
    prototypes = fit_prototypes(
        with_conflicting_columns(make_documents(spark, TRAINING_ROWS), "vector", "pos")
    )
    assert prototypes.languages == ("de", "en", "ja", "ru")
    expected = {
        "THE CHILDREN": "en",
        "die Kinder": "de",
        "Дети в саду": "ru",
        "子供たちは": "ja",
    }
    expected |= dict.fromkeys([None, "", " 12 ?! 😀", "\u0301"], "und")
    assert (
        collect_by_key(
            identify_language(make_documents(spark, expected), prototypes),
            "text",
            "lang_pred",
        )
        == expected
    )

    edge_case_df = identify_language(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_TEXTS * 2), "score", "vector"
        ),
        prototypes,
    )
    results = to_multiset(edge_case_df, "text", "lang_pred", "score")
    assert set(results.values()) == {2} and all(
        0 <= score <= 1 for *_, score in results
    )
    assert_passed_through(edge_case_df, "vector")


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    tied_df = make_documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert to_multiset(
        identify_language(tied_df, fit_prototypes(tied_df)), "lang_pred"
    ) == {("aa",): 2}
    empty_prototypes = fit_prototypes(tied_df.limit(0))
    assert to_multiset(
        identify_language(tied_df, empty_prototypes), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert identify_language(tied_df.limit(0), empty_prototypes).collect() == []
    with pytest.raises(Exception, match="max_languages"):
        fit_prototypes(tied_df, max_languages=1)


def test_held_out_accuracy(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    match_counts = to_multiset(
        predictions.where("held_out").selectExpr("lang = lang_pred")
    )
    assert match_counts[(True,)] >= 0.98 * match_counts.total() > 250
