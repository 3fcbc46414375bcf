"""Expose settlements as two named reporting views, row-filtered to the positions granted to the current reader.

The reader is a session variable that defaults to the session user. The views only filter what reports see; they
are not a substitute for permissions on the warehouse files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs.service_commissions import DETAILS, HEADERS
from brokerbook.sources.warehouse import Warehouse

HEADER_VIEW = "my_settlements"
DETAIL_VIEW = "my_settlement_lines"
READER_VARIABLE = "settlement_reader"

_GRANT_FILTER = f"position_name IN (SELECT position_name FROM _settlement_grants WHERE reader = session.{READER_VARIABLE})"

# A header aggregates lines from several invoices, so its invoice number is null. A line's branch is its country.
_VIEW_QUERIES = {
    HEADER_VIEW: f"""
        SELECT position_name, broker_name, header_id, entity, country, concept, settlement_date,
               CAST(NULL AS string) AS invoice_no, invoice_date, closing_month, currency, collected_premium,
               collected_commission, period_code, position_id
        FROM _settlement_headers
        WHERE {_GRANT_FILTER}
    """,
    DETAIL_VIEW: f"""
        SELECT h.position_name, broker_name, header_id, country_code, country, company_code, country AS branch, concept,
               product_description, modality, policy_no, holder_name, d.invoice_no, policy_year_date, collection_date,
               h.closing_month, currency, commission_type, commission_label, movement_type, movement_label,
               d.collected_premium, d.collected_commission, period_code, position_id
        FROM _settlement_details d JOIN {HEADER_VIEW} h USING (header_id)
    """,
}


def create_settlement_views(warehouse: Warehouse, grants: DataFrame) -> None:
    """Create the two read-only temporary views over the current snapshot of the settlements.

    ``grants`` has ``reader`` and ``position_name`` columns; duplicate grants have no effect. Call again to pick up
    later loads.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    for name, df in (
        ("grants", grants),
        ("headers", snapshot.read(HEADERS)),
        ("details", snapshot.read(DETAILS)),
    ):
        df.createOrReplaceTempView(f"_settlement_{name}")
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {READER_VARIABLE} string DEFAULT current_user()"
    )
    for name, query in _VIEW_QUERIES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def set_current_reader(spark: SparkSession, reader: str | None) -> None:
    """Set the reader that the views filter on in subsequent queries. If None, the views return no rows."""
    spark.sql(f"SET VARIABLE {READER_VARIABLE} = :reader", args={"reader": reader})


def query_settlements(
    warehouse: Warehouse, grants: str, reader: str, statement: str
) -> DataFrame:
    """Run a SQL statement against the ``my_settlements`` and ``my_settlement_lines`` views as ``reader``."""
    create_settlement_views(warehouse, warehouse.spark.read.parquet(grants))
    set_current_reader(warehouse.spark, reader)
    return warehouse.spark.sql(statement)
