"""Semi-supervised document quality classification by co-training.

Two logistic classifiers use different feature views. The text view uses word and writing-style features. The page
view uses only crawl metadata: source, language, size, line layout and compression ratio. Both start from the same
small labelled set. In each round, each classifier scores all unlabelled documents and its most confident predictions
become pseudo-labels for the other. A holdout set is then used to calibrate both views and fit their blend weights.

Training reads the texts once and works on materialized features. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from brokerbook.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    mix64,
    owners,
    sorted_distinct,
    to_list_array,
)
from brokerbook.llm.batches import apply_arrow_udf, expand_struct
from brokerbook.llm.learning import (
    get_consistent_labels,
    sample_labels,
    log_loss,
    fit_map_weights,
    sigmoid,
)
from brokerbook.llm.measures import compute_line_counts, style, text_counts
from brokerbook.llm.words import Words
from brokerbook.operators.keyed import first_per_key
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import Materializer, work_area

VIEWS = ("text", "page")
# Each view has sparse features (`*_marks`), hashed into NUM_HASHED_FEATURES buckets, and a fixed number of
# dense features (`*_measures`), scaled to roughly [0, 1].
FEATURE_TYPES = {
    "text_marks": "short",
    "text_measures": "float",
    "page_marks": "short",
    "page_measures": "float",
}
FEATURE_HASH_BITS = 12
NUM_HASHED_FEATURES = 1 << FEATURE_HASH_BITS
HASHED_PRIOR_STD = 2.0
DENSE_PRIOR_STD = 10.0
# Every fourth labelled document is held out for calibration.
CALIBRATION_STEP = 4

_COMPRESSION_CODEC = "zstd"


class FeatureView:
    """The features of one view, as input to a linear classifier with one weight per hashed or dense feature."""

    def __init__(self, hashed_features: pa.Array, dense_features: pa.Array):
        values, offsets = from_list_array(hashed_features)
        self._marks = values.astype(np.intp)
        self._document = owners(offsets)
        self._scale = 1 / np.sqrt(np.maximum(np.diff(offsets), 1))
        self._measures = (
            from_list_array(dense_features)[0]
            .reshape(len(dense_features), -1)
            .astype(float)
        )

    @classmethod
    def of(cls, table: pa.Table, name: str) -> FeatureView:
        """Build the named view from a feature table."""
        return cls(
            table[f"{name}_marks"].combine_chunks(),
            table[f"{name}_measures"].combine_chunks(),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each document's log-odds of being high quality."""
        hashed_sums = np.bincount(
            self._document, weights[self._marks], len(self._scale)
        )
        return hashed_sums * self._scale + (
            self._measures * weights[NUM_HASHED_FEATURES:]
        ).sum(axis=1)

    def fit(self, labels: np.ndarray) -> np.ndarray:
        """Fit a logistic regression to the labels and return its MAP weights."""

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            value, margin_grads = log_loss(self.margins(weights), labels)
            hashed_grads = np.bincount(
                self._marks,
                (margin_grads * self._scale)[self._document],
                NUM_HASHED_FEATURES,
            )
            return value, np.concatenate([hashed_grads, margin_grads @ self._measures])

        prior_std = np.repeat(
            [HASHED_PRIOR_STD, DENSE_PRIOR_STD],
            [NUM_HASHED_FEATURES, self._measures.shape[1]],
        )
        return fit_map_weights(loss, np.zeros(len(prior_std)), prior_std)


@dataclass(frozen=True)
class QualityModel:
    """Per-view ``weights`` and ``calibration`` (intercept, slope), and ``blend`` weights (intercept, text, page).

    ``taught`` is the number of pseudo-labels that each view received.
    """

    weights: dict[str, np.ndarray]
    calibration: dict[str, np.ndarray]
    blend: np.ndarray
    taught: dict[str, int]


def score_quality(
    documents: DataFrame, model: QualityModel | None, min_score: float = 0.5
) -> DataFrame:
    """Add ``text_score``, ``page_score`` and the blended ``score``, all in [0, 1], and ``kept`` (``score >= min_score``).

    Uses the full ``text``, plus ``source`` and ``lang``, where null is its own category. Duplicate rows get identical
    results. Null or blank text scores 0. If ``model`` is None, all other texts score 1.
    """

    def score(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> list:
        features = pa.table(
            _extract_features(texts, sources, languages), names=list(FEATURE_TYPES)
        )
        has_words = pc.list_value_length(features["text_marks"]).to_numpy() > 0
        if model is None:
            scores = [has_words.astype(float)] * 3
        else:
            margins = [
                FeatureView.of(features, view).margins(model.weights[view])
                for view in VIEWS
            ]
            calibrated = [
                _apply_affine([margin], model.calibration[view])
                for view, margin in zip(VIEWS, margins)
            ]
            scores = [
                sigmoid(margin) * has_words
                for margin in (*calibrated, _apply_affine(calibrated, model.blend))
            ]
        return [*scores, scores[-1] >= min_score]

    schema_ddl = "text_score double, page_score double, score double, kept boolean"
    return expand_struct(
        documents, apply_arrow_udf(score, schema_ddl, *_input_columns())
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 4_000,
    rounds: int = 3,
    per_round: int = 200,
    min_confidence: float = 0.9,
) -> QualityModel | None:
    """Co-train a model from ``labels`` (``doc_id`` and a 0/1 ``quality``). Return None unless both classes occur.

    Training starts from a sample of at most ``max_labelled`` labelled documents; all others form the unlabelled pool.
    In each of the ``rounds``, each view pseudo-labels up to ``per_round`` distinct texts with a confidence of at least
    ``min_confidence``, in the class ratio of the sample. Ties are broken by a hash of the text.
    """
    schema_ddl = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in FEATURE_TYPES.items()
    )
    input_df = documents.select("doc_id", "text", "source", "lang")
    with work_area(documents.sparkSession) as materialize:
        featurized_df = expand_struct(
            input_df, apply_arrow_udf(_extract_features, schema_ddl, *_input_columns())
        )
        features_df = materialize(
            featurized_df.select(
                "doc_id", xxhash64("text").alias("text_key"), *FEATURE_TYPES
            )
        )
        sample_df = broadcast(
            materialize(
                sample_labels(
                    features_df, get_consistent_labels(labels, "quality"), max_labelled
                )
            )
        )
        labelled = _collect_examples(
            features_df.join(sample_df, "doc_id"), "doc_id"
        ).drop_columns("doc_id")
        positive_rate = pc.mean(labelled["label"]).as_py()
        if positive_rate in (None, 0, 1):
            return None
        quotas = {
            1: math.ceil(per_round * positive_rate),
            0: math.ceil(per_round * (1 - positive_rate)),
        }
        labelled = labelled.sort_by("label")
        is_holdout = np.arange(len(labelled)) % CALIBRATION_STEP == CALIBRATION_STEP - 1
        examples = dict.fromkeys(VIEWS, labelled.filter(~is_holdout))
        weights, unlabelled_df = _fit_views(examples), features_df.join(
            sample_df, "doc_id", "left_anti"
        )
        for _ in range(rounds):
            pseudo_labels_df = broadcast(
                _select_pseudo_labels(
                    unlabelled_df, weights, quotas, min_confidence, materialize
                )
            )
            pseudo_labelled = _collect_examples(
                unlabelled_df.join(pseudo_labels_df, "text_key"), "student", "text_key"
            )
            for view in VIEWS:
                new_examples = pseudo_labelled.filter(
                    pc.field("student") == view
                ).select(labelled.column_names)
                examples[view] = pa.concat_tables(
                    [examples[view], new_examples], promote_options="permissive"
                )
            weights, unlabelled_df = _fit_views(examples), unlabelled_df.join(
                pseudo_labels_df, "text_key", "left_anti"
            )
    pseudo_label_counts = {
        view: len(examples[view]) - int((~is_holdout).sum()) for view in VIEWS
    }
    return _calibrate_model(
        weights,
        labelled.filter(is_holdout) if is_holdout.any() else labelled,
        pseudo_label_counts,
    )


def _input_columns() -> list[Column]:
    return [
        col("text"),
        xxhash64(lit("source"), "source"),
        xxhash64(lit("lang"), "lang"),
    ]


def _extract_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array
) -> list[pa.Array]:
    words = Words(texts)
    line_counts = compute_line_counts(words)
    counts = text_counts(words, line_counts)

    doc_bucket_keys = sorted_distinct(
        words.owners << FEATURE_HASH_BITS
        | (words.hashes >> 64 - FEATURE_HASH_BITS).view(np.int64)
    )
    doc_offsets = np.searchsorted(
        doc_bucket_keys, np.arange(len(texts) + 1) << FEATURE_HASH_BITS
    )
    hashed_text_features = to_list_array(
        (doc_bucket_keys % NUM_HASHED_FEATURES).astype(np.int16), doc_offsets
    )

    sizes = np.diff(words.offsets)
    compress = partial(pa.Codec(_COMPRESSION_CODEC, 1).compress, asbytes=True)
    compressed_sizes = np.array(
        [
            len(compress(words.raw[start : start + size]))
            for start, size in zip(words.offsets, sizes)
        ]
    )
    max_line_length = np.maximum.reduceat(
        np.diff(words.lines.offsets), words.lines.bounds[:-1]
    )
    layout_features = [
        np.log(sizes) / 12,
        np.log1p(counts["lines"]) / 6,
        max_line_length / sizes,
        np.minimum(sizes / np.maximum(counts["words"], 1) / 15, 1),
        np.minimum(compressed_sizes / sizes, 1),
    ]
    # Bin each dense feature so that the page view can learn non-monotonic effects, where both extremes are bad.
    bins = [
        (1000 * index + 20 * feature).astype(np.int64)
        for index, feature in enumerate(layout_features)
    ]
    categorical_features = np.column_stack(
        [sources.to_numpy(), languages.to_numpy(), *bins]
    ).view(np.uint64)
    hashed_page_features = (
        mix64(categorical_features + GOLDEN_GAMMA) >> 64 - FEATURE_HASH_BITS
    ).astype(np.int16)
    return [
        hashed_text_features,
        _measures(style(counts).values()),
        _matrix_to_list_array(hashed_page_features),
        _measures(layout_features),
    ]


def _measures(columns) -> pa.Array:
    return _matrix_to_list_array(
        np.insert(np.column_stack(list(columns)), 0, 1, axis=1).astype(np.float32)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _collect_examples(df: DataFrame, *keys: str) -> pa.Table:
    """Collect one labelled row per key to the driver, sorted by key. The number of keys must be bounded."""
    table = first_per_key(
        df, keys, list(FEATURE_TYPES), ["label", *FEATURE_TYPES]
    ).toArrow()
    return table.sort_by([(key, "ascending") for key in keys])


def _fit_views(examples: dict[str, pa.Table]) -> dict[str, np.ndarray]:
    return {
        view: FeatureView.of(table, view).fit(table["label"].to_numpy())
        for view, table in examples.items()
    }


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    weights: dict[str, np.ndarray],
    quotas: dict[int, int],
    min_confidence: float,
    materialize: Materializer,
) -> DataFrame:
    """Return each view's most confident predictions as ``text_key``, ``label`` and ``student`` (the other view)."""

    def compute_margins(*columns: pa.Array) -> list:
        features = pa.table(list(columns), names=list(FEATURE_TYPES))
        return [FeatureView.of(features, view).margins(weights[view]) for view in VIEWS]

    scored_df = expand_struct(
        unlabelled_df,
        apply_arrow_udf(compute_margins, "text double, page double", *FEATURE_TYPES),
    )
    margins_df = materialize(
        scored_df.groupBy("text_key").agg(*(F.min(view).alias(view) for view in VIEWS))
    )
    pseudo_label_dfs = []
    for teacher, student in (VIEWS, VIEWS[::-1]):
        for label, quota in quotas.items():
            label_log_odds = col(teacher) if label else -col(teacher)
            confident_df = margins_df.where(
                label_log_odds >= math.log(min_confidence / (1 - min_confidence))
            )
            top_k_df = confident_df.orderBy(label_log_odds.desc(), "text_key").limit(
                quota
            )
            pseudo_label_dfs.append(
                top_k_df.select(
                    "text_key", lit(student).alias("student"), lit(label).alias("label")
                )
            )
    return materialize(union_by_name(pseudo_label_dfs))


def _calibrate_model(
    weights: dict[str, np.ndarray],
    holdout: pa.Table,
    pseudo_label_counts: dict[str, int],
) -> QualityModel:
    labels = holdout["label"].to_numpy()
    margins = {
        view: FeatureView.of(holdout, view).margins(weights[view]) for view in VIEWS
    }
    calibration = {
        view: _fit_platt_scaling([margins[view]], labels, [0, 1], 1.0) for view in VIEWS
    }
    calibrated = [_apply_affine([margins[view]], calibration[view]) for view in VIEWS]
    return QualityModel(
        weights,
        calibration,
        _fit_platt_scaling(calibrated, labels, [0, 1, 0.25], 0.5),
        pseudo_label_counts,
    )


def _apply_affine(margins: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return weights[0] + sum(
        weight * margin for weight, margin in zip(weights[1:], margins)
    )


def _fit_platt_scaling(
    margins: list[np.ndarray],
    labels: np.ndarray,
    prior_mean: list[float],
    prior_std: float,
) -> np.ndarray:
    """Fit Platt scaling, a logistic regression on the margins."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, margin_grads = log_loss(_apply_affine(margins, weights), labels)
        return value, np.array(
            [margin_grads.sum(), *(margin_grads @ margin for margin in margins)]
        )

    return fit_map_weights(loss, np.array(prior_mean, float), prior_std)
