"""Estimating how likely an issued receipt is to be cancelled, and its commission taken back."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    exp,
    explode,
    lit,
    struct,
    when,
)

from brokerbook.codes import ISSUE_CANCELLED, ISSUED
from brokerbook.functions.logic import sum_or_zero
from brokerbook.operators.keyed import lookup
from brokerbook.operators.receipts.events import EVENT_RULES, matches_type_and_status
from brokerbook.operators.receipts.state import RECEIPT_KEY
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.scratch import materialize

FEATURE_COLUMNS = ("payment_form", "split_flag", "receipt_type")
DEFAULT_RISK = 0.5

# Just enough to keep the weight of a category finite when all its receipts ended alike.
REGULARISATION = 1e-4


def issued_receipts(history: DataFrame, train_before: date) -> DataFrame:
    """One row per issued receipt: the features of its first issue, ``is_training`` and ``cancelled``."""
    issues = EVENT_RULES[ISSUED]
    cancellations = EVENT_RULES[ISSUE_CANCELLED]
    first_issue = F.min(
        when(
            matches_type_and_status(*issues),
            struct("movement_date", "row_id", *FEATURE_COLUMNS),
        )
    )
    receipts = (
        history.where(matches_type_and_status(*issues, *cancellations))
        .groupBy(*RECEIPT_KEY)
        .agg(
            first_issue.alias("issue"),
            bool_or(matches_type_and_status(*cancellations)).alias("cancelled"),
        )
    )
    is_training = (col("issue.movement_date") < train_before).alias("is_training")
    features = [f"issue.{name}" for name in FEATURE_COLUMNS]
    return receipts.where("issue IS NOT NULL").select(
        *RECEIPT_KEY, *features, is_training, "cancelled"
    )


def score_receipts(receipts: DataFrame) -> DataFrame:
    """Add ``risk`` from a logistic regression on the training receipts.

    The features are categories, so the receipts are first counted per combination. The model is then fitted
    to, and applied to, those few weighted rows, and the optimiser never passes over the receipts.
    """
    receipts = materialize(receipts)
    tokens = array(*(concat_ws("=", lit(name), name) for name in FEATURE_COLUMNS))
    cells = materialize(
        receipts.groupBy(*FEATURE_COLUMNS, "is_training", "cancelled")
        .count()
        .withColumn("tokens", tokens)
    )
    training = cells.where("is_training").withColumn(
        "label", col("cancelled").cast("double")
    )
    if training.isEmpty():
        return receipts.withColumn("risk", lit(DEFAULT_RISK))

    encoder = CountVectorizer(inputCol="tokens", outputCol="features").fit(training)
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, family="binomial"
    )
    model = regression.fit(encoder.transform(training))

    # The weights are applied by a join. The model itself holds the session, which tasks cannot be sent once a
    # job has observed metrics in it.
    weights = zip(encoder.vocabulary, model.coefficients.toArray().tolist())
    present = cells.select(
        *FEATURE_COLUMNS, explode("tokens").alias("token")
    ).distinct()
    weighted = lookup(
        present,
        create_literal_df(cells.sparkSession, weights, "token string, weight double"),
        ["token"],
    )
    risks = weighted.groupBy(*FEATURE_COLUMNS).agg(
        (1 / (1 + exp(-sum_or_zero("weight") - model.intercept))).alias("risk")
    )
    return lookup(receipts, risks, FEATURE_COLUMNS, match_nulls=True)
