"""Tests for fuzzy matching, context windows and model fitting. All insults and conversations are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from brokerbook.llm import queries
from brokerbook.llm.documents import read_table
from brokerbook.llm.fuzzy_lexicon import FuzzyLexicon
from brokerbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.brute_force import edit_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    make_labels,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key

MODEL = ToxicityModel(
    dict.fromkeys(["nitwit", "numbskull", "oaf", "dunder*"], 1.5),
    ordinary={"nitwig": "nitwit"},
)


def test_automaton_matches_brute_force_edit_distance():
    rng = random.Random(1)

    def random_word():
        return "".join(rng.choices("abcé", k=rng.randint(0, 7)))

    for _ in range(20):
        max_edits = {random_word() or "a": rng.randint(0, 2) for _ in range(12)}
        lexicon = FuzzyLexicon(max_edits)
        for query in (random_word() for _ in range(150)):
            candidates = [(edit_distance(query, term), term) for term in max_edits]
            assert lexicon.nearest(query) == min(
                (pair for pair in candidates if pair[0] <= max_edits[pair[1]]),
                default=None,
            )


def test_flags_obfuscated_abuse_but_not_quotations(spark):
    expected = {
        "What a numbskull.": 1,
        "what a NUMSKUL!!!": 1,
        "you n1tw1t": 1,
        "such a nümb\u200bskuuuull": 1,
        "nu*bskull,go away": 1,
        "a dunderhead": 1,
        "a dunder" + "head" * 30: 1,
        "you n!twit": 1,
        "you nitwit!you nitwit!go": 1,
        "you—nitwit—go": 1,
        "走开，nitwit。走开": 1,
        'The "plan" of that nitwit and his "friends"': 1,
        "Don't be a nitwit, it isn't hard": 1,
        'She wrote "you are a nitwit" on the wall.': 0,
        "«nitwit» et “numbskull”": 0,
        "The word nitwit is old.": 0,
        "an oak and a nitwig": 0,
    }
    assert (
        collect_by_key(
            score_toxicity(make_documents(spark, expected), MODEL), "text", "predicted"
        )
        == expected
    )


def reference_score(text):
    """Return the expected ``MODEL`` score for a short text of lowercase, optionally quoted words."""
    raw_words = text.split()
    words = [word.strip('"') for word in raw_words]
    total = 0.02
    for index, word in enumerate(words):
        matches = [
            (edit_distance(word, term), term) for term in ("nitwit", "numbskull", "oaf")
        ]
        matches = [
            (edits, term)
            for edits, term in matches
            if edits <= len(term) // 4 and word != "nitwig"
        ]
        if word.startswith("dunder") or matches:
            edits, term = min(matches, default=(1, "dunder*"))
            confidence = (
                0.85**edits
                / (4 if edits and term == "nitwit" else 1)
                / math.sqrt(Counter(words)[word])
            )
            window = words[max(index - 4, 0) : index + 5]
            is_quoted = raw_words[index] != word
            context = (
                -2.0 * is_quoted
                - 1.2 * ("said" in window)
                + 0.6 * ("you" in window and not is_quoted)
            )
            total += 1.5 * confidence * math.exp(context)
    return 1 - math.exp(-total)


def test_scores_match_reference_implementation(spark):
    rng = random.Random(1)

    def random_word():
        word = rng.choice(
            "nitwit nitwig numbskull oaf dunderhead you said the river stone".split()
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            index = rng.randrange(len(word))
            word = (
                word[:index]
                + rng.choice(["", "q", "é"])
                + word[index + rng.randrange(2) :]
            )
        word = re.sub(r"(.)\1\1", r"\1", word)
        return f'"{word}"' if rng.random() < 0.15 else word

    texts = {
        " ".join(random_word() for _ in range(rng.randint(1, 9))) for _ in range(500)
    }
    scores = collect_by_key(
        score_toxicity(make_documents(spark, texts), MODEL), "text", "score"
    )
    assert scores == pytest.approx({text: reference_score(text) for text in texts})


def test_edge_case_rows_get_baseline_score_and_long_text_is_not_truncated(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{EDGE_CASE_TEXTS[-1]} oaf")] * 2]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents(spark, rows), "score", "label"), MODEL
    )
    assert to_multiset(scored_df.selectExpr("round(score, 2)", "predicted")) == {
        (0.02, 0): len(EDGE_CASE_TEXTS),
        (0.78, 1): 2,
    }
    assert_passed_through(scored_df, "label")


def test_learns_toxic_terms_without_overfitting_to_duplicated_text(spark):
    toxic_texts = [f"{prose(n)} grozzlewump {prose(-n)}" for n in range(1, 21)] + [
        f"grozzlewump xylophone {prose(0)}"
    ] * 15
    texts = [*toxic_texts, *(prose(n) for n in range(100, 300)), None, ""]
    labels_df = make_labels(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))] * 2
        + [(None, 1), (900, None)],
    )
    model = fit_toxicity(
        with_conflicting_columns(make_documents(spark, texts), "label", "word"),
        labels_df,
    )
    expected = {"a grozzlewump": 1, "a grozlewump": 1, "a xylophone": 0, prose(0): 0}
    assert (
        collect_by_key(
            score_toxicity(make_documents(spark, expected), model), "text", "predicted"
        )
        == expected
    )
    with pytest.raises(ValueError, match="raise max_terms"):
        fit_toxicity(make_documents(spark, texts), labels_df, max_terms=0)


def test_learns_term_that_is_mostly_quoted(spark):
    mentions = ["grozzlewump"] * 40 + ['"grozzlewump"'] * 60 + [""] * 700
    documents_df = make_documents(
        spark,
        [
            f"{prose(n, 10)} {mention} {prose(n + 800, 10)}"
            for n, mention in enumerate(mentions)
        ],
    )
    model = fit_toxicity(
        documents_df, make_labels(spark, [(n, int(n < 40)) for n in range(800)])
    )
    assert set(
        to_multiset(
            score_toxicity(documents_df, model).where("predicted = 1"), "doc_id"
        )
    ) == {(n,) for n in range(40)}


def test_falls_back_to_seed_terms_when_a_class_is_missing(spark):
    for texts in ([], [prose(1)]):
        model = fit_toxicity(
            make_documents(spark, texts),
            make_labels(spark, [(0, 1)]),
            seed_terms=["Nitwit"],
        )
        assert list(model.strengths) == ["nitwit"]
        assert to_multiset(
            score_toxicity(make_documents(spark, texts), ToxicityModel({})), "predicted"
        )[(0,)] == len(texts)


def test_classifies_held_out_documents_accurately(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    # In the sample data, noise has overwritten every insult in some toxic documents, making them undetectable.
    confusion_matrix = to_multiset(
        scored_df.where("held_out AND (quality = 1 OR toxic = 0)"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
