"""Row-level access control: which brokers, and therefore which rows, a user may see."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from brokerbook.operators.brokers import with_broker_by_name
from brokerbook.operators.keyed import lookup

# Both the head office department and the role of its unrestricted users. Other departments are territories.
CENTRAL = "central"

# Restricted roles: limited to the user's territory, the Spanish territories, or the brokers the user manages.
TERRITORY = "territory"
SPAIN_ONLY = "spain"
MANAGER = "manager"
ROLES = (CENTRAL, TERRITORY, SPAIN_ONLY, MANAGER)

SPANISH_TERRITORIES = (
    "DT CENTRO",
    "DT NORTE",
    "DT SUR",
    "DT CATALUÑA-BALEARES",
    "DT LEVANTE",
    "DT NOROESTE",
)

SCOPE_COLUMNS = ("user_role", "territory", "manager")


@dataclass(frozen=True)
class User:
    """A search user with a department, a role and, for managers, a name."""

    department: str
    role: str
    name: str | None = None

    def __post_init__(self):
        if self.role not in ROLES:
            raise ValueError(f"unknown role {self.role!r}; choose from {ROLES}")
        if self.role == MANAGER and self.name is None:
            raise ValueError("a manager needs a name")

    def sees(self) -> Column:
        """Return a predicate on ``territory`` and ``manager`` that is true for brokers visible to the user."""
        territory = col("territory")
        if self.department != CENTRAL:
            is_visible = territory == self.department
        elif self.role == SPAIN_ONLY:
            is_visible = territory.isin(*SPANISH_TERRITORIES)
        else:
            is_visible = territory.isNotNull()
        if self.role == MANAGER:
            is_visible &= upper("manager") == upper(lit(self.name))
        return is_visible


def with_visible_totals(
    portfolio: DataFrame, brokers: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the row count, policy count and total premium of the portfolio visible to each user.

    ``users`` has ``user_role``, ``territory`` and upper-case ``manager``; the last two are null where they do
    not apply to the role. A row belongs to at most four access scopes, so totals are aggregated per scope,
    which avoids joining users to individual rows.
    """
    rows = with_broker_by_name(
        portfolio, brokers, "territory", upper("manager").alias("manager")
    )
    policies = (
        rows.where("territory IS NOT NULL")
        .groupBy("territory", "manager", "policy_no")
        .agg(count("*").alias("row_count"), F.sum("premium").alias("premium"))
    )

    def build_scope(role: str, *key_cols: str) -> Column:
        fields = [
            (col(name) if name in key_cols else lit(None).cast("string")).alias(name)
            for name in SCOPE_COLUMNS[1:]
        ]
        return struct(lit(role).alias("user_role"), *fields)

    scopes = array(
        build_scope(CENTRAL),
        when(User(CENTRAL, SPAIN_ONLY).sees(), build_scope(SPAIN_ONLY)),
        build_scope(TERRITORY, "territory"),
        when(isnotnull("manager"), build_scope(MANAGER, "territory", "manager")),
    )
    totals = (
        policies.select(
            inline(array_compact(scopes)), "policy_no", "row_count", "premium"
        )
        .groupBy(*SCOPE_COLUMNS)
        .agg(
            F.sum("row_count").alias("visible_rows"),
            count_distinct("policy_no").alias("policy_count"),
            F.sum("premium").cast("decimal(28,3)").alias("premium_total"),
        )
    )
    return lookup(users, totals, SCOPE_COLUMNS, match_nulls=True).fillna(
        0, ["visible_rows", "policy_count", "premium_total"]
    )
