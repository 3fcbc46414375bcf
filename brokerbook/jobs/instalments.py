"""Stage instalments that are due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brokerbook.jobs.outbox import PURGED_TRANSACTIONS, get_open_transactions
from brokerbook.jobs.stage import TXN_KEY, StagingTables, next_batch_name
from brokerbook.operators import instalments
from brokerbook.operators.keyed import semi_join, without
from brokerbook.operators.rows import union_by_name
from brokerbook.operators.transactions import STAGE_KEY, explode_assignments
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Transaction, Warehouse

# All instalments in the latest run's input, each with its status and the metadata of the run that staged it.
INSTALMENTS = Table("instalments")
# Staged instalments that are no longer in the input. Retained so they are not staged again if they reappear.
REMOVED_INSTALMENTS = Table("departed_instalments")
UNSENT_TRANSACTIONS = Table("unsent_transactions")
UNSENT_ASSIGNMENTS = Table("unsent_assignments")
SUPERSEDED = Table("superseded_instalment_transactions")
STAGE = StagingTables("instalment", ("stage_id",), TXN_KEY, ("position_name",))


def stage_instalments(warehouse: Warehouse, inputs: Tables, run_day: date) -> str:
    """Stage each due instalment once, replacing any earlier unsent version. Return the batch name."""
    with warehouse.transaction() as txn:
        batch = next_batch_name(txn, STAGE.transactions, "INSTALMENTS", run_day)
        register_df = materialize(
            instalments.stage_due_instalments(
                _get_current_instalments(txn, inputs), run_day, batch
            )
        )
        txn.overwrite(INSTALMENTS, instalments.with_staged_status(register_df))
        due_df = instalments.build_instalment_transactions(
            register_df, run_day, "stage_id"
        ).withColumn("batch", lit(batch))
        txn.append(STAGE.transactions, due_df.drop(*STAGE.assignment_columns), [batch])
        txn.append(STAGE.assignments, STAGE.assignments_in(due_df), [batch])
        purge_superseded_transactions(txn, inputs, due_df)
    return batch


def build_status_report(snapshot: Snapshot) -> DataFrame:
    """Return each instalment with the event type, compensation date and amount of its staged transaction, if any."""
    register_df = snapshot.read(INSTALMENTS)
    transactions_df = snapshot.read(STAGE.transactions)
    value_exprs = (
        "event_type",
        "compensation_date",
        "instalment_amount AS staged_amount",
    )
    staged_df = transactions_df.selectExpr(
        "batch AS staged_in", "stage_id", *value_exprs
    )
    enriched_df = register_df.where("staged_in IS NOT NULL").join(
        staged_df, ["staged_in", "stage_id"], "left"
    )
    return union_by_name([register_df.where("staged_in IS NULL"), enriched_df])


def purge_superseded_transactions(
    txn: Transaction, inputs: Tables, due_df: DataFrame
) -> None:
    """Record unsent transactions superseded by ``due_df`` as purged, and overwrite the unsent tables with the rest."""
    unsent_df = materialize(
        instalments.flag_superseded_transactions(
            get_open_transactions(txn, inputs), due_df
        )
    )
    remaining_df = unsent_df.where("NOT removed").drop("removed")
    txn.append(PURGED_TRANSACTIONS, unsent_df.where("removed").drop("removed"))
    txn.overwrite(UNSENT_TRANSACTIONS, remaining_df.drop("assignments"))
    txn.overwrite(UNSENT_ASSIGNMENTS, explode_assignments(remaining_df, *STAGE_KEY))


def _get_current_instalments(txn: Transaction, inputs: Tables) -> DataFrame:
    """Return the input instalments with the staging state from earlier runs, even if the input does not reflect it."""
    if not txn.has(INSTALMENTS):
        return instalments.with_null_staging_columns(inputs.instalments)
    register_df = union_by_name(
        map(txn.read, filter(txn.has, (INSTALMENTS, REMOVED_INSTALMENTS)))
    )
    paired_df = instalments.pair_with_register(inputs.instalments, register_df)
    removed_df = paired_df.where("new IS NULL AND old.staged_in IS NOT NULL").select(
        "old.*"
    )
    txn.overwrite(REMOVED_INSTALMENTS, removed_df.select(*register_df.columns))
    _archive_superseded(
        txn,
        paired_df.where("redated").selectExpr("old.staged_in AS batch", "old.stage_id"),
    )
    return instalments.carry_over_staging_columns(paired_df)


def _archive_superseded(txn: Transaction, superseded_keys_df: DataFrame) -> None:
    """Move the matching transactions and their assignments from their staging batches to ``SUPERSEDED``."""
    if batches := [
        row.batch for row in superseded_keys_df.select("batch").distinct().collect()
    ]:
        txn.append(
            SUPERSEDED,
            semi_join(STAGE.read(txn), superseded_keys_df, superseded_keys_df.columns),
        )
        for table in (STAGE.transactions, STAGE.assignments):
            txn.replace(
                table,
                without(
                    txn.read(table, batches),
                    superseded_keys_df,
                    superseded_keys_df.columns,
                ),
                batches,
            )
