"""Document quality filtering based on line classification.

A linear-chain conditional random field (CRF) models a document as the sequence of its lines that contain a word.
Viterbi decoding labels each line as content or boilerplate, taking neighbouring lines into account. The fraction of
characters in content lines then determines whether the document is kept. Evaluation is one pass with no shuffle.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, size

from brokerbook.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    owners,
    to_list_array,
    totals,
)
from brokerbook.llm.batches import apply_arrow_udf, expand_struct
from brokerbook.llm.learning import (
    get_consistent_labels,
    sample_labels,
    fit_map_weights,
)
from brokerbook.llm.measures import Counts, compute_line_counts, style, text_counts
from brokerbook.llm.words import Words, hash_spans
from brokerbook.operators.keyed import first_per_key

# Line feature weights before training. Positive values favour the content label.
PRIOR_WEIGHTS = {
    "bias": 1.0,
    "length": 3.0,
    "short": -1.0,
    "first": 0.0,
    "last": 0.0,
    "common_words": 4.0,
    "stops": 0.0,
    "commas": 0.0,
    "exclamations": -5.0,
    "symbols": -10.0,
    "other_marks": -4.0,
    "capitals": -5.0,
    "digits": -5.0,
    "word_length": -2.0,
    "repeat_words": -3.0,
    "dup_lines": -4.0,
}
PRIOR_TRANSITIONS = ((0.5, -0.5), (-0.5, 0.5))
PRIOR_STD = 2.0

# Training labels a short line as boilerplate if it occurs at least SHARED_MIN_COUNT times in the sample.
SHORT_LINE_WORDS = 15
SHARED_MIN_COUNT = 3

EVALUATION_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"""


class LineModel(NamedTuple):
    """CRF parameters: feature weights for the content label and a transition matrix (0 = boilerplate, 1 = content)."""

    features: np.ndarray
    transitions: np.ndarray


DEFAULT_LINE_MODEL = LineModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array(PRIOR_TRANSITIONS)
)


def evaluate_documents(
    documents: DataFrame,
    model: LineModel = DEFAULT_LINE_MODEL,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Evaluate the quality of ``text`` and add the columns in ``EVALUATION_SCHEMA``.

    ``base_failed`` flags documents with too few words or too many words in repeated trigrams. A document is
    ``kept`` if it passes those checks and at least ``min_content_share`` of its word characters are in content
    lines. ``content_lines`` has one flag per line; lines without words are never content, and ties resolve to
    content.

    Null or blank texts have zero counts and are not kept. Long texts are never truncated, and each result depends
    only on the row's text, so duplicate rows get identical results.
    """

    def evaluate_batch(texts: pa.Array) -> list:
        words = Words(texts)
        line_counts = compute_line_counts(words)
        doc_counts = text_counts(words, line_counts)
        features, doc_offsets = _extract_line_features(words, line_counts)
        is_content = line_counts["lines"].copy()
        is_content[line_counts["lines"]] = viterbi(
            (features * model.features).sum(axis=1), doc_offsets, model.transitions
        )
        content_share = totals(
            line_counts["word_chars"] * is_content, words.lines.bounds
        ) / np.maximum(doc_counts["word_chars"], 1)
        base_failed = (doc_counts["words"] < min_words) | (
            100 * doc_counts["repeat_words"] > max_repeat_percent * doc_counts["words"]
        )
        base_metrics = [
            doc_counts[name]
            for name in ("words", "word_chars", "symbols", "dup_lines", "repeat_words")
        ]
        return [
            *base_metrics,
            base_failed,
            ~base_failed & (content_share >= min_content_share),
            content_share,
            to_list_array(is_content, words.lines.bounds),
        ]

    return expand_struct(
        documents, apply_arrow_udf(evaluate_batch, EVALUATION_SCHEMA, "text")
    )


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 2_000,
    max_lines: int = 100,
) -> LineModel:
    """Train the CRF from document-level labels: ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    All lines of bad documents are labelled boilerplate, as are short lines that recur in the sample; the rest are
    labelled content. Training samples up to ``max_documents`` documents, then drops those with more than
    ``max_lines`` lines. Returns the untrained model if there are no usable labels.
    """

    def featurize_batch(texts: pa.Array) -> list:
        words = Words(texts)
        line_counts = compute_line_counts(words)
        features, doc_offsets = _extract_line_features(words, line_counts)
        hashes = hash_spans(words.raw, words.lines.starts, words.lines.ends)[
            line_counts["lines"]
        ]
        return [
            to_list_array(features.ravel(), doc_offsets * len(PRIOR_WEIGHTS)),
            to_list_array(hashes.view(np.int64), doc_offsets),
        ]

    sampled_labels_df = sample_labels(
        documents, get_consistent_labels(labels, "quality"), max_documents
    )
    sampled_docs_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features_df = expand_struct(
        sampled_docs_df,
        apply_arrow_udf(
            featurize_batch, "features array<double>, hashes array<long>", "text"
        ),
    )
    train_df = features_df.where(size("hashes") <= max_lines)
    table = (
        first_per_key(train_df, ["doc_id"], ["hashes"], ["label", "features", "hashes"])
        .toArrow()
        .sort_by("doc_id")
    )

    hashes, doc_offsets = from_list_array(table["hashes"].combine_chunks())
    features = from_list_array(table["features"].combine_chunks())[0].reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    _, inverse, occurrences = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = (occurrences[inverse] >= SHARED_MIN_COUNT) & (
        features[:, list(PRIOR_WEIGHTS).index("short")] > 0
    )
    return fit_crf(
        features,
        doc_offsets,
        (table["label"].to_numpy()[owners(doc_offsets)] == 1) & ~is_shared,
    )


def fit_crf(
    features: np.ndarray, doc_offsets: np.ndarray, is_content: np.ndarray
) -> LineModel:
    """Maximise the regularised conditional likelihood of the line labels. ``doc_offsets`` delimits the documents."""
    labels = is_content.astype(int)
    position = np.arange(len(labels)) - doc_offsets[owners(doc_offsets)]
    non_first = np.flatnonzero(position > 0)
    lines_by_step = [
        np.flatnonzero(position == step)
        for step in range(1, position.max(initial=0) + 1)
    ]
    observed_transitions = np.bincount(
        2 * labels[non_first - 1] + labels[non_first], minlength=4
    )

    def negative_log_likelihood(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ weights[:-4]
        transitions = weights[-4:].reshape(2, 2)
        emissions = np.column_stack([np.zeros(len(scores)), scores])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for lines in lines_by_step:
            forward[lines] += np.logaddexp.reduce(
                forward[lines - 1, :, None] + transitions, axis=1
            )
        for lines in reversed(lines_by_step):
            backward[lines - 1] = np.logaddexp.reduce(
                transitions + (emissions[lines] + backward[lines])[:, None], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        content_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        suffix_scores = (
            emissions[non_first] + backward[non_first] - log_z[non_first, None]
        )
        expected_transitions = np.exp(
            forward[non_first - 1, :, None] + transitions + suffix_scores[:, None]
        ).sum(axis=0)
        loss = (
            log_z[position == 0].sum()
            - scores @ labels
            - weights[-4:] @ observed_transitions
        )
        return loss, np.concatenate(
            [
                (content_probs - labels) @ features,
                expected_transitions.ravel() - observed_transitions,
            ]
        )

    fitted_weights = fit_map_weights(
        negative_log_likelihood,
        np.concatenate(
            [DEFAULT_LINE_MODEL.features, DEFAULT_LINE_MODEL.transitions.ravel()]
        ),
        PRIOR_STD,
    )
    return LineModel(fitted_weights[:-4], fitted_weights[-4:].reshape(2, 2))


def viterbi(
    scores: np.ndarray, doc_offsets: np.ndarray, transitions: np.ndarray
) -> list[bool]:
    """Decode the most likely label sequence of each document, given each line's emission score for content."""
    (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
        transitions.tolist()
    )
    # With two labels, only the margin of the best path ending in content over the best in boilerplate is needed.
    margins = scores.tolist()
    is_content = [False] * len(scores)
    for start, end in pairwise(doc_offsets.tolist()):
        for line in range(start + 1, end):
            prev_margin = margins[line - 1]
            margins[line] += max(to_content, prev_margin + stay_content) - max(
                stay_boilerplate, prev_margin + to_boilerplate
            )
        threshold = 0.0
        for line in reversed(range(start, end)):
            is_content[line] = margins[line] >= threshold
            threshold = (
                to_content - stay_content
                if is_content[line]
                else stay_boilerplate - to_boilerplate
            )
    return is_content


def _extract_line_features(
    words: Words, line_counts: Counts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix for lines that contain a word, and each document's offset into it."""
    counts = {
        name: values[line_counts["lines"]] for name, values in line_counts.items()
    }
    doc_offsets = sizes_to_offsets(line_counts["lines"])[words.lines.bounds]
    line_indices = np.arange(doc_offsets[-1])
    doc_indices = owners(doc_offsets)
    features = style(counts) | {
        "bias": np.ones(len(line_indices)),
        "length": np.minimum(np.log1p(counts["words"]) / np.log(50), 1),
        "short": counts["words"] <= SHORT_LINE_WORDS,
        "first": line_indices == doc_offsets[doc_indices],
        "last": line_indices == doc_offsets[doc_indices + 1] - 1,
    }
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS]), doc_offsets
