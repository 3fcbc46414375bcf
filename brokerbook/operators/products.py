"""Resolve a policy's product from its modality, country and policy number."""

from __future__ import annotations

import logging

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    nvl2,
    rlike,
    sort_array,
    struct,
    when,
)

from brokerbook.codes import CREDIT, DOMESTIC_UNITS, SPAIN
from brokerbook.functions.logic import ColumnOrName, any_of, to_column
from brokerbook.functions.text import empty_to_null
from brokerbook.operators.classifiers import lookup_classifier, get_active_classifiers
from brokerbook.operators.keyed import lookup

log = logging.getLogger(__name__)

DEFAULT_UNIT = DOMESTIC_UNITS[SPAIN]
EMPTY_SUBMODALITY_VALUES = ("", "0")

PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "business_line",
    "business_unit",
    "issue_rate",
    "renewal_rate",
)


def add_product_columns(
    df: DataFrame,
    classifiers: DataFrame,
    *,
    modality: ColumnOrName,
    policy: ColumnOrName,
    country: ColumnOrName,
    submodality: ColumnOrName | None = None,
) -> DataFrame:
    """Add :data:`PRODUCT_COLUMNS`; all are null for a row without a modality.

    The country determines the business unit. Among that unit's products for the modality and sub-modality,
    select the first whose policy pattern matches or is null. If there is none, fall back to a credit product
    with the modality as its id and name. Default rates apply only to products that have no commission plan.
    """
    modality = empty_to_null(modality)
    submodality = to_column(submodality) if submodality is not None else lit("")
    country_key = {"code": to_column(country).cast("string")}
    df = lookup_classifier(
        df,
        classifiers,
        "COUNTRY",
        country_key,
        _unit="business_unit",
        _country="classifier_id",
    )
    business_unit = when(
        modality.isNotNull(), nvl2("_country", "_unit", lit(DEFAULT_UNIT))
    )

    join_key = {
        "modality": modality,
        "business_unit": business_unit,
        "submodality": when(~submodality.isin(*EMPTY_SUBMODALITY_VALUES), submodality),
    }
    df = lookup(df, _candidates(classifiers), join_key, match_nulls=True)

    patterns = _get_valid_patterns(classifiers)

    def matches_policy(candidate):
        policy_regex = candidate["policy_regex"]
        return policy_regex.isNull() | any_of(
            (policy_regex == pattern) & rlike(policy, lit(pattern))
            for pattern in patterns
        )

    df = df.withColumn("_product", get(F.filter("_candidates", matches_policy), 0))
    uses_default_rates = ~col("_product.has_plan")
    product_columns = {
        "product_id": nvl2("_product", "_product.code", modality),
        "product_name": nvl2("_product", "_product.label", modality),
        "business_line": nvl2(
            "_product", "_product.business_line", when(modality.isNotNull(), CREDIT)
        ),
        "business_unit": business_unit,
        "issue_rate": when(uses_default_rates, col("_product.issue_rate")),
        "renewal_rate": when(uses_default_rates, col("_product.renewal_rate")),
    }
    return df.withColumns(product_columns).drop(
        "_unit", "_country", "_candidates", "_product"
    )


def _candidates(classifiers: DataFrame) -> DataFrame:
    """Collect the active products per modality, business unit and sub-modality into a small array sorted by id."""
    product = struct(
        "classifier_id",
        "policy_regex",
        "code",
        "label",
        "business_line",
        "has_plan",
        "issue_rate",
        "renewal_rate",
    )
    return (
        get_active_classifiers(classifiers, "PRODUCT")
        .where("modality IS NOT NULL AND business_unit IS NOT NULL")
        .groupBy("modality", "business_unit", "submodality")
        .agg(sort_array(collect_list(product)).alias("_candidates"))
    )


def _get_valid_patterns(classifiers: DataFrame) -> list[str]:
    """Return the distinct policy patterns of active products that compile as Java regular expressions.

    As literals they are compiled once per task instead of once per row. Invalid patterns are skipped
    because they would make ``rlike`` fail the job.
    """
    java_pattern_class = getattr(
        classifiers.sparkSession._jvm, "java.util.regex.Pattern"
    )
    pattern_rows = (
        get_active_classifiers(classifiers, "PRODUCT")
        .select("policy_regex")
        .dropna()
        .collect()
    )
    valid_patterns = []
    for (pattern,) in sorted(set(pattern_rows)):
        try:
            java_pattern_class.compile(pattern)
        except IllegalArgumentException:
            log.warning(
                "product pattern %r is not a regular expression and matches no policy",
                pattern,
            )
        else:
            valid_patterns.append(pattern)
    return valid_patterns
