"""Ingest text files into landing tables, as raw lines for the three feed loaders or parsed with a given schema."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, current_user, expr, lit

from brokerbook.jobs.loader import DELIVERY_SCHEMA, Delivery
from brokerbook.operators.deliveries import (
    DELIVERY_KEY,
    SOURCE_TABLES,
    get_source_table,
)
from brokerbook.operators.keyed import lookup
from brokerbook.operators.numbering import number_presorted_rows
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.delimited import Dialect
from brokerbook.sources.inbox import Inbox, InboxFile
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.schemas import FEED_FIELDS, build_string_ddl
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Transaction, Warehouse

LANDED_FILES = Table("landed_files")
LANDED_LINES = Table("landed_lines", slice_by="batch", folder_per_slice=True)
LAST_LINE_ID = Table("last_landed_line")

FILE_KEY = ("source_table", *DELIVERY_KEY)


@dataclass(frozen=True)
class LandingTables:
    """The landing and quarantine tables for delimited files that share a schema."""

    name: str

    @property
    def rows(self) -> Table:
        """The table of parsed, well-formed records."""
        return Table(f"{self.name}_landing", slice_by="batch")

    @property
    def corrupt(self) -> Table:
        """The quarantine table with the raw text of corrupt records."""
        return Table(f"{self.name}_corrupt_records", slice_by="batch")


def land_delimited(
    warehouse: Warehouse,
    inbox: str,
    table_name: str,
    schema: str,
    delimiter: str = ";",
    quote: str | None = None,
    encoding: str = "UTF-8",
) -> list[str]:
    """Ingest a delimited file, or a directory of them, with the given schema and return the file names.

    Values are type-checked but not trimmed or otherwise validated, and corrupt records are quarantined as raw text.
    Each row gets audit columns for the file name (``batch``), user and load time. Re-ingesting a file overwrites only
    that file's rows in both tables. If a file name has several deliveries, the latest is used.
    """
    spark = warehouse.spark
    landing_tables = LandingTables(table_name)
    source = Inbox(warehouse.spark, inbox, encoding)
    all_files = source.files()
    latest_by_batch = {file.batch: file.loaded_at for file in all_files}
    files = [
        file for file in all_files if file.loaded_at == latest_by_batch[file.batch]
    ]
    file_names_df = create_literal_df(
        spark, [(file.uri, file.batch) for file in files], "uri string, batch string"
    )
    lines_df = lookup(source.lines(files), file_names_df, ["uri"]).select(
        "batch", "raw_line"
    )

    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    audit_cols = {
        "loaded_by": current_user(),
        "loaded_at": lit(now).cast("timestamp_ntz"),
    }
    parsed_df = Dialect(delimiter, quote).parse(lines_df, schema)
    records_df = materialize(
        parsed_df.withColumns(
            audit_cols | {"raw_line": expr("if(well_formed, NULL, raw_line)")}
        )
    )
    with warehouse.transaction() as tx:
        tx.replace(
            landing_tables.rows,
            records_df.where("well_formed").drop("raw_line", "well_formed"),
            latest_by_batch,
        )
        tx.replace(
            landing_tables.corrupt,
            records_df.where("NOT well_formed").select(
                "batch", "raw_line", *audit_cols
            ),
            latest_by_batch,
        )
    return sorted(latest_by_batch)


def land_files(
    warehouse: Warehouse, inbox: str, encoding: str = "UTF-8", pattern: str = "*"
) -> list[Delivery]:
    """Ingest the raw lines of every new or modified inbox file and return the deliveries."""
    source = Inbox(warehouse.spark, inbox, encoding, pattern)
    with warehouse.transaction() as tx:
        new_files = find_unlanded_files(tx, source.files())
        return land_lines(tx, new_files, source.lines(new_files))


def find_unlanded_files(snapshot: Snapshot, files: list[InboxFile]) -> list[InboxFile]:
    """Return the files whose delivery has not been landed yet."""
    landed_keys = (
        set(map(tuple, snapshot.read(LANDED_FILES).collect()))
        if snapshot.has(LANDED_FILES)
        else set()
    )
    return [file for file in files if delivery_key(file) not in landed_keys]


def land_lines(
    tx: Transaction, files: list[InboxFile], lines_df: DataFrame
) -> list[Delivery]:
    """Append the lines of ``files`` to the landing table, ignoring other files' lines, and return the deliveries.

    Row IDs are unique across the warehouse and increase within a delivery, even when it is read in multiple splits.
    """
    if not files and tx.has(LANDED_LINES):
        return []
    spark = tx.spark
    schema = f"source_table string, {DELIVERY_SCHEMA}"
    deliveries = list(dict.fromkeys(map(delivery_key, files)))
    file_parts = [
        (*delivery_key(file), file.uri, part) for part, file in enumerate(files)
    ]
    # Broadcast to preserve line order until IDs are assigned. The table has at most one row per inbox file.
    files_df = broadcast(
        create_literal_df(spark, file_parts, f"{schema}, uri string, part int")
    )
    lines_df = lookup(lines_df, files_df, ["uri"], "inner")

    # Write one null placeholder line for an empty delivery so that it still supersedes the previous delivery.
    non_empty_keys = {delivery_key(file) for file in files if file.size}
    placeholders = {
        row[:3]: (*row[:3], row[-1])
        for row in file_parts
        if row[:3] not in non_empty_keys
    }
    lines_df = union_by_name(
        [
            lines_df.drop("uri"),
            create_literal_df(spark, placeholders.values(), f"{schema}, part int"),
        ]
    )

    last_id = tx.read(LAST_LINE_ID).first()[0] if tx.has(LAST_LINE_ID) else 0
    numbered_df = number_presorted_rows(lines_df, [], ["part", "split"], "row_id")
    landed_df = numbered_df.select(
        (col("row_id") + last_id).alias("row_id"), *FILE_KEY, "raw_line"
    )
    tx.append(LANDED_LINES, landed_df, {file.batch for file in files})
    tx.append(LANDED_FILES, create_literal_df(spark, deliveries, schema))
    tx.overwrite(LAST_LINE_ID, landed_df.agg((count("*") + last_id).alias("row_id")))
    return [Delivery(*delivery[1:]) for delivery in deliveries]


def delivery_key(file: InboxFile) -> tuple[str, str, datetime]:
    """Return the file's ``FILE_KEY``. The source table is its folder if that names one, else inferred from its name."""
    return (
        file.folder if file.folder in SOURCE_TABLES else get_source_table(file.batch),
        file.batch,
        file.loaded_at,
    )


def with_landed_feeds(
    snapshot: Snapshot,
    inputs: Tables,
    dialect: Dialect = Dialect(),
    *,
    numbered: bool = False,
    batches: Collection[str] | None = None,
) -> Tables:
    """Return ``inputs`` with the three feed tables read from the landed files, optionally limited to ``batches``.

    Receipt and policy files are parsed into their declared fields; other files are kept as raw lines. If ``numbered``
    is set, each record in every feed starts with the sender's line ID, followed by its fields or raw line.
    """
    lines_df = snapshot.read(LANDED_LINES, batches)

    def read_feed(source_table: str) -> DataFrame:
        feed_df = lines_df.where(col("source_table") == source_table).drop(
            "source_table"
        )
        fields = FEED_FIELDS[source_table]
        return (
            feed_df
            if fields == ("raw_line",) and not numbered
            else _split_into_fields(feed_df, fields, dialect, numbered)
        )

    return inputs.replacing(
        **{source_table: read_feed(source_table) for source_table in SOURCE_TABLES}
    )


def _split_into_fields(
    lines_df: DataFrame, fields: tuple[str, ...], dialect: Dialect, numbered: bool
) -> DataFrame:
    """Parse lines into fields, keeping a corrupt line's raw text in the first field so it is rejected downstream.

    In numbered files, a line without a line ID gets a negative one.
    """
    schema = "line_id bigint, " * numbered + build_string_ddl(
        ["first_field", *fields[1:]]
    )
    row_id_expr = "coalesce(line_id, -row_id) AS row_id" if numbered else "row_id"
    first_field_expr = f"if(well_formed, first_field, raw_line) AS {fields[0]}"
    return dialect.parse(lines_df, schema).selectExpr(
        row_id_expr, *DELIVERY_KEY, first_field_expr, *fields[1:]
    )
