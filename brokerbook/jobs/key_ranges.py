"""Per-file min/max key statistics that let later loads skip most files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, inline, size, sort_array

from brokerbook.jobs.buckets import stored_rows, upsert_rows
from brokerbook.operators.keyed import lookup
from brokerbook.sources.warehouse import Snapshot, Table, Transaction, bucketed


@dataclass(frozen=True)
class KeyRangeIndex:
    """Data-skipping index of the min and max ``position`` per key ``group`` and file. Both are SQL expressions.

    Each group is one row of a bucketed table. The ``recent`` newest files have their own entries and older files are
    merged into one file name range, so the index does not grow with the number of files. Ranges are never removed:
    after a reload, lookups may return false positives but never false negatives.
    """

    name: str
    group: str
    position: str
    recent: int = 12

    @property
    def table(self) -> Table:
        """The bucketed table that stores the index."""
        return bucketed(self.name, ("key_group",), rows_per_bucket=250_000)

    def record(self, tx: Transaction, df: DataFrame) -> None:
        """Add the key ranges of ``df`` to the index, using the ``batch`` column as the file name."""
        keys_df = self._keys(df, "batch")
        span_expr = "struct(batch AS last_file, batch AS first_file, min(position) AS low, max(position) AS high) AS span"
        spans_df = (
            keys_df.groupBy("key_group", "batch").agg(expr(span_expr)).drop("batch")
        )
        if (existing_df := stored_rows(tx, self.table, keys_df)) is not None:
            spans_df = spans_df.union(existing_df.select("key_group", explode("spans")))
        # A group has about one span per file, so map-side partial aggregation would not reduce the shuffle size.
        grouped = spans_df.repartition("key_group").groupBy("key_group")
        sorted_df = grouped.agg(
            sort_array(collect_set("span"), asc=False).alias("spans")
        )
        split_df = sorted_df.withColumn(
            "older", F.slice("spans", self.recent + 1, size("spans"))
        )
        compact_expr = f"""
            if(size(older) = 0, spans, array_append(slice(spans, 1, {self.recent}), struct(
                array_max(older.last_file) AS last_file, array_min(older.first_file) AS first_file,
                array_min(older.low) AS low, array_max(older.high) AS high
            ))) AS spans
        """
        upsert_rows(
            tx, self.table, split_df.selectExpr("key_group", compact_expr), keys_df
        )

    def files_holding(
        self, snapshot: Snapshot, df: DataFrame, among: Collection[str]
    ) -> list[str]:
        """Return the indexed files in ``among`` that may contain a key from ``df``. Null positions never match."""
        if not among:
            return []
        keys_df = self._keys(df)
        spans_df = stored_rows(snapshot, self.table, keys_df).select(
            "key_group", inline("spans")
        )
        joined_df = lookup(
            keys_df.distinct(), spans_df, ["key_group"], "inner", match_nulls=True
        )
        file_ranges = (
            joined_df.where("position BETWEEN low AND high")
            .groupBy("last_file")
            .agg(F.min("first_file"))
            .collect()
        )
        return sorted(
            batch
            for batch in among
            if any(first <= batch <= last for last, first in file_ranges)
        )

    def _keys(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(
            f"{self.group} AS key_group", f"{self.position} AS position", *columns
        )
