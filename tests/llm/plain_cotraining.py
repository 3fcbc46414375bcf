"""Single-process reference implementation of co-training, with dense matrices, Newton's method and full sorts."""

import math

import numpy as np

from brokerbook.llm.cotraining import (
    HASHED_PRIOR_STD,
    NUM_HASHED_FEATURES,
    DENSE_PRIOR_STD,
)


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def fit_logistic_regression(inputs, labels, prior_mean, prior_std):
    """Return the MAP weights, solved in dual form as the prior mean plus a weighted sum of the scaled examples."""
    scaled_inputs = inputs * np.square(prior_std)
    dual_coefs = np.zeros(len(labels))
    for _ in range(200):
        probs = sigmoid(inputs @ (prior_mean + dual_coefs @ scaled_inputs))
        jacobian = np.eye(len(labels)) + (probs * (1 - probs))[:, None] * (
            inputs @ scaled_inputs.T
        )
        dual_coefs -= 0.25 * np.linalg.solve(jacobian, dual_coefs + probs - labels)
    return prior_mean + dual_coefs @ scaled_inputs


def build_dense_features(features, view):
    hashed = [
        np.bincount(row[f"{view}_marks"], minlength=NUM_HASHED_FEATURES)
        / len(row[f"{view}_marks"]) ** 0.5
        for row in features
    ]
    return np.hstack([hashed, [row[f"{view}_measures"] for row in features]])


def compute_view_margins(inputs, examples):
    prior_std = np.where(
        np.arange(inputs.shape[1]) < NUM_HASHED_FEATURES,
        HASHED_PRIOR_STD,
        DENSE_PRIOR_STD,
    )
    return inputs @ fit_logistic_regression(
        inputs[list(examples)], np.array(list(examples.values())), 0, prior_std
    )


def calibrate_margins(margins, examples, prior_mean, prior_std):
    inputs = np.column_stack([np.ones(len(margins[0])), *margins])
    return inputs @ fit_logistic_regression(
        inputs[list(examples)],
        np.array(list(examples.values())),
        np.array(prior_mean),
        prior_std,
    )


def compute_cotraining_scores(features, labels, rounds, per_round, min_confidence):
    """Return the text, page and combined scores of each feature row. ``labels`` maps labelled row indices to 0 or 1."""
    views = [
        build_dense_features(features, "text"),
        build_dense_features(features, "page"),
    ]
    holdout = {i: labels[i] for i in sorted(labels, key=lambda i: (labels[i], i))[3::4]}
    train_sets = [
        {i: label for i, label in labels.items() if i not in holdout} for _ in views
    ]
    unlabelled, positive_rate = set(range(len(features))) - labels.keys(), np.mean(
        list(labels.values())
    )
    for _ in range(rounds):
        view_margins = [compute_view_margins(*pair) for pair in zip(views, train_sets)]
        for margins, other_train_set in zip(view_margins, reversed(train_sets)):
            for label, class_margins, class_prior in (
                (1, margins, positive_rate),
                (0, -margins, 1 - positive_rate),
            ):
                candidates = [
                    i for i in unlabelled if sigmoid(class_margins[i]) >= min_confidence
                ]
                candidates.sort(
                    key=lambda i: (-class_margins[i], features[i]["text_key"])
                )
                other_train_set |= dict.fromkeys(
                    candidates[: math.ceil(per_round * class_prior)], label
                )
        unlabelled -= train_sets[0].keys() | train_sets[1].keys()
    calibrated = [
        calibrate_margins([compute_view_margins(*pair)], holdout, [0, 1], 1.0)
        for pair in zip(views, train_sets)
    ]
    return sigmoid(
        np.column_stack(
            [*calibrated, calibrate_margins(calibrated, holdout, [0, 1, 0.25], 0.5)]
        )
    )
