"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs import (
    bulk_policies,
    corrections,
    instalments,
    intake,
    invoicing,
    landing,
    ledger,
    month_end,
    outbox,
    policyholders,
    portfolio,
    receipt_transactions,
    receipts,
    replays,
    returns,
    service_commissions,
    settlement_views,
    upkeep,
    vendors,
)
from brokerbook.plans.catalog import discover_queries
from brokerbook.session import build_session
from brokerbook.sources.delimited import Dialect
from brokerbook.sources.inbox import Inbox
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Warehouse
from brokerbook.streaming import feeds, inbound


def run_query(inputs: Tables, query: str) -> DataFrame:
    """Run a named query over the input tables."""
    return discover_queries()[query](inputs.spark, inputs.folder)


def list_queries() -> list[str]:
    """List the named queries with their descriptions."""
    return [
        f"{name}: {inspect.getdoc(query)}"
        for name, query in sorted(discover_queries().items())
    ]


def run_stream(
    warehouse: Warehouse,
    inputs: Tables,
    stream: str,
    inbox: str,
    interval: str | None = None,
    files_per_commit: int | None = None,
) -> None:
    """Stream deliveries from an inbox directory into a feed's tables."""
    options = {"interval": interval, "files_per_commit": files_per_commit}
    feeds.start_stream(
        feeds.STREAMS[stream], warehouse, inputs, inbox, **options
    ).awaitTermination()


def watch_inbox(
    warehouse: Warehouse,
    inputs: Tables,
    inbox: str,
    encoding: str = "UTF-8",
    pattern: str = "*",
    delimiter: str = ";",
    quote: str | None = None,
    interval: str | None = None,
    files_per_commit: int | None = None,
) -> None:
    """Load text files for all feeds as they arrive in an inbox directory."""
    source = Inbox(warehouse.spark, inbox, encoding, pattern)
    dialect = Dialect(delimiter, quote)
    options = {"interval": interval, "files_per_commit": files_per_commit}
    inbound.watch_inbox(
        warehouse, inputs, source, dialect, **options
    ).awaitTermination()


def reconcile_close(warehouse: Warehouse, inputs: Tables) -> DataFrame:
    """Reconcile each credit against the month-end commission return, ledger and invoices."""
    return month_end.reconcile_credits(warehouse.snapshot(), inputs)


def show_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a warehouse table."""
    tables = warehouse.snapshot().tables()
    if table_name not in tables:
        raise LookupError(
            f"no stored table is named {table_name!r}; choose from {sorted(tables)}"
        )
    return warehouse.read(tables[table_name])


def list_outputs(warehouse: Warehouse) -> list[str]:
    """List the output directories of the current commission returns and ledger exports."""
    snapshot = warehouse.snapshot()
    return [
        *snapshot.outputs(returns.RETURN_FILES).values(),
        *snapshot.outputs(ledger.LEDGER_FILES).values(),
    ]


def list_unused(warehouse: Warehouse) -> list[str]:
    """List unreferenced directories left by superseded or aborted writes."""
    return warehouse.unused_folders()


COMMANDS: dict[str, Callable] = {
    "land": landing.land_files,
    "land-delimited": landing.land_delimited,
    "watch": watch_inbox,
    "take-in": intake.take_in_files,
    "load-all": intake.load_all_files,
    "load-receipts": receipts.load_receipt_files,
    "load-policies": portfolio.load_policy_files,
    "load-services": service_commissions.load_service_files,
    "load-holders": policyholders.load_policyholder_files,
    "land-bulk": bulk_policies.land_bulk_files,
    "load-bulk": bulk_policies.load_bulk_files,
    "stream": run_stream,
    "stage-receipts": receipt_transactions.stage_transactions,
    "publish-receipts": receipt_transactions.load_and_publish,
    "correct-receipts": receipt_transactions.correct_receipt_files,
    "audit-brokers": portfolio.audit_brokers,
    "audit-cover": portfolio.audit_cover,
    "portfolio-changes": portfolio.compare_with_backup,
    "replay": replays.book_replays,
    "stage-instalments": instalments.stage_instalments,
    "book-corrections": corrections.book_requests,
    "publish": outbox.publish_outbox,
    "settle": service_commissions.rebuild_settlements,
    "settlements": settlement_views.query_settlements,
    "write-return": returns.write_returns,
    "export-ledger": ledger.post_and_export,
    "invoice": invoicing.run_invoicing,
    "invoice-lines": invoicing.write_invoice_lines,
    "close": month_end.close_periods,
    "reconcile-close": reconcile_close,
    "sync-vendors": vendors.sync_vendor_queue,
    "drain-vendors": vendors.drain_vendor_queue,
    "back-up": upkeep.back_up,
    "archive-log": upkeep.archive_log,
    "query": run_query,
    "queries": list_queries,
    "show": show_table,
    "outputs": list_outputs,
    "unused": list_unused,
}

# argparse settings for each job parameter. Parameters not listed here keep their defaults.
OPTIONS = {
    "warehouse": {"help": "folder of the stored tables"},
    "inbox": {"help": "folder that files are delivered to"},
    "encoding": {"help": "character set of the delivered files"},
    "pattern": {"help": "only files whose names fit this glob"},
    "schema": {
        "help": "the fields of a record, such as 'policy_no string, premium decimal(15,2)'"
    },
    "delimiter": {"default": ";"},
    "quote": {
        "help": "the character that encloses a field with a delimiter in it; default: none"
    },
    "lines_keep_ids": {
        "action": "store_true",
        "help": "a line has the same id in every delivery of its file",
    },
    "grants": {"help": "Parquet table of reader and position_name"},
    "reader": {},
    "statement": {},
    "file_name": {"help": "only this file"},
    "files_per_commit": {
        "type": int,
        "help": "commit after this many files of a feed; default: all at once",
    },
    "run_day": {
        "type": date.fromisoformat,
        "default": date.today(),
        "required": False,
        "help": "default: today",
    },
    "period": {"help": "only this period, as yyyyMM"},
    "run_no": {"type": int, "help": "only this calculation run"},
    "update_orders": {
        "action": "store_true",
        "help": "also restage the paid orders as settled",
    },
    "table_name": {},
    "retention": {"type": upkeep.Retention.parse, "help": "such as '3 months'"},
    "days": {"type": int},
    "query": {"choices": discover_queries(), "metavar": "NAME"},
    "stream": {"choices": feeds.STREAMS},
    "interval": {"help": "keep watching at this interval, such as '5 minutes'"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "brokerbook", description="Broker commission bookkeeping on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            if parameter.name in OPTIONS:
                required = parameter.default is parameter.empty
                base_kwargs = (
                    {"required": True} if required else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **base_kwargs | OPTIONS[parameter.name],
                )
        if "inputs" in signature.parameters:
            subparser.add_argument(
                "--tables", required=True, help="folder of the input tables"
            )
        if {"inputs", "warehouse"} <= signature.parameters.keys():
            subparser.add_argument(
                "--landed",
                action="store_true",
                help="take the three feeds from the landed files",
            )
            for option in sorted({"delimiter", "quote"} - signature.parameters.keys()):
                subparser.add_argument(f"--{option}", **OPTIONS[option])
        if signature.return_annotation == DataFrame.__name__:
            subparser.add_argument(
                "--output",
                help="write the rows to this new Parquet folder instead of showing some",
            )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command and print or write its result."""
    job, params = COMMANDS[args.command], dict(vars(args))
    if "warehouse" in params:
        params["warehouse"] = Warehouse(spark, args.warehouse)
    if "tables" in params:
        params["inputs"] = Tables(spark, args.tables)
    if params.get("landed"):
        dialect = Dialect(args.delimiter, args.quote)
        params["inputs"] = landing.with_landed_feeds(
            params["warehouse"].snapshot(), params["inputs"], dialect
        )

    result = job(
        **{
            name: params[name]
            for name in inspect.signature(job).parameters
            if name in params
        }
    )
    if params.get("output"):
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result:
        print(*(result if isinstance(result, list) else [result]), sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a Spark session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run_command(build_session(), args)
