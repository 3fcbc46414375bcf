"""Stage instalments of subsidies, loans, garnishments and other items agreed with brokers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sign,
    trunc,
    when,
)

from brokerbook.codes import PENDING
from brokerbook.functions.casts import format_year_month
from brokerbook.functions.logic import decode, is_true
from brokerbook.operators.keyed import flag_matching
from brokerbook.operators.pairing import pair_rows
from brokerbook.sources.schemas import names

# Statuses: approved for payment, and staged for settlement.
PAYABLE = "PTE_PAGO"
STAGED = "PTE_LIQ"

# Instalment kinds that need special handling.
SUBSIDY = "SUBVENCION"
LOAN = "PRESTAMO"
GARNISHMENT = "EMBARGO"

# Event type mappings: subsidies by pay type, loans by the sign of the amount, and all others by kind.
SUBSIDY_EVENTS = {"fijo": "SUBF", "minimo_garantizado": "SUBC"}
LOAN_EVENTS = {1: "PRESP", -1: "PRESC"}
OTHER_EVENTS = {
    GARNISHMENT: "EMB",
    "GASTO_DE_AGENCIA": "GA",
    "MEDIOS_VINCULADOS_A_MEDIADORES": "MED",
    "GESTION_DE_BENEFICIOS_SOCIALES": "BS",
}

# A transaction supersedes any earlier one with the same key.
LINE_KEY = ("order_id", "line_no", "subline")

INSTALMENT_COLUMNS = names("""
    concept_code kind pay_type position_name business_unit status amount planned_date actual_date description
""")
# Columns that the register adds to a staged instalment: the batch, the run date and its transaction id in that batch.
STAGING_COLUMN_TYPES = {
    "staged_in": "string",
    "staged_on": "date",
    "stage_id": "bigint",
}

INSTALMENT_SUBLINE = "0"
INSTALMENT_CURRENCY = "EUR"


def is_eligible() -> Column:
    """Return whether an instalment is eligible for staging. Loans and garnishments need no approval."""
    status = col("status")
    return is_true(
        (status == PAYABLE)
        | ((status == PENDING) & col("kind").isin(LOAN, GARNISHMENT))
    )


def is_due(run_date: date) -> Column:
    """Return whether an instalment is eligible and due by ``run_date``. Deductions are due on their planned date."""
    kind = col("kind")
    is_deduction = (kind == GARNISHMENT) | ((kind == LOAN) & (col("amount") < 0))
    due_date = when(is_deduction, col("planned_date")).otherwise(col("actual_date"))
    return is_eligible() & is_true(due_date <= run_date)


def build_instalment_transactions(
    instalments: DataFrame, run_date: date, *extra_cols: str
) -> DataFrame:
    """Build one transaction per due instalment, keeping ``extra_cols``. ``txn_amount`` is zero as there is no premium."""
    event_type_by_kind = {
        SUBSIDY: decode("pay_type", SUBSIDY_EVENTS),
        LOAN: decode(sign("amount"), LOAN_EVENTS),
    }
    return instalments.where(is_due(run_date)).select(
        col("concept_code").alias("order_id"),
        format_year_month("planned_date").cast("int").alias("line_no"),
        lit(INSTALMENT_SUBLINE).alias("subline"),
        decode("kind", event_type_by_kind | OTHER_EVENTS).alias("event_type"),
        lit(0).cast("decimal(15,2)").alias("txn_amount"),
        col("amount").alias("instalment_amount"),
        lit(INSTALMENT_CURRENCY).alias("currency"),
        coalesce("actual_date", lit(run_date)).alias("compensation_date"),
        "position_name",
        "business_unit",
        *extra_cols,
    )


def with_null_staging_columns(instalments: DataFrame) -> DataFrame:
    """Select the instalment columns and add a typed null for each column in ``STAGING_COLUMN_TYPES``."""
    return instalments.select(
        *INSTALMENT_COLUMNS,
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in STAGING_COLUMN_TYPES.items()
        ),
    )


def pair_with_register(instalments: DataFrame, register: DataFrame) -> DataFrame:
    """Match each instalment (``new``) to its register row (``old``) and add a ``redated`` flag.

    Instalments have no primary key, and several may share a concept and a date. Each is therefore matched to at most
    one row, trying in order: an exact match, a match on everything but status, the same concept, kind and sign on the
    same day, and finally in the same month. On ties, rows at risk of being staged twice are matched first. A staged
    instalment whose date has changed and that is still eligible is redated: it must be restaged to replace its
    transaction.
    """
    day = coalesce("planned_date", "actual_date")
    derived_cols = [
        sign("amount").alias("sign"),
        day.alias("day"),
        trunc(day, "month").alias("month"),
    ]
    old = register.select(isnull("staged_in").alias("harmless"), "*", *derived_cols)
    new = with_null_staging_columns(instalments).select(
        (~is_eligible()).alias("harmless"), "*", *derived_cols
    )
    non_status_cols = [name for name in INSTALMENT_COLUMNS if name != "status"]
    loose_key = ("concept_code", "kind", "sign")
    pairs = pair_rows(
        old,
        new,
        [*INSTALMENT_COLUMNS, "staged_in"],
        INSTALMENT_COLUMNS,
        non_status_cols,
        [*loose_key, "day"],
        [*loose_key, "month"],
    )
    return pairs.withColumn(
        "redated",
        is_true(expr("old.day != new.day AND NOT old.harmless AND NOT new.harmless")),
    )


def carry_over_staging_columns(pairs: DataFrame) -> DataFrame:
    """Return the new instalments with the staging columns of their matched register rows, or nulls if redated."""
    staging_cols = (
        when(~col("redated"), col(f"old.{name}")).alias(name)
        for name in STAGING_COLUMN_TYPES
    )
    return with_staged_status(
        pairs.where("new IS NOT NULL").select(
            *(f"new.{name}" for name in INSTALMENT_COLUMNS), *staging_cols
        )
    )


def stage_due_instalments(
    instalments: DataFrame, run_date: date, batch: str
) -> DataFrame:
    """Set the staging columns of due instalments, leaving their status unchanged.

    The generated ids are nondeterministic, so the caller must materialize the result.
    """
    staging_values = zip(
        STAGING_COLUMN_TYPES, (lit(batch), lit(run_date), monotonically_increasing_id())
    )
    return instalments.withColumns(
        {
            name: when(is_due(run_date), value).otherwise(col(name))
            for name, value in staging_values
        }
    )


def with_staged_status(instalments: DataFrame) -> DataFrame:
    """Set the status to ``STAGED`` where ``staged_in`` is set and the instalment is still payable or pending."""
    is_staged = isnotnull("staged_in") & col("status").isin(PAYABLE, PENDING)
    return instalments.withColumn(
        "status", when(is_staged, STAGED).otherwise(col("status"))
    )


def flag_superseded_transactions(txns: DataFrame, restaged: DataFrame) -> DataFrame:
    """Return the pending transactions, with ``removed`` true for those superseded by a restaged instalment."""
    pending_txns = txns.where(col("stage_status") == PENDING)
    return flag_matching(pending_txns, restaged, LINE_KEY, "removed")
