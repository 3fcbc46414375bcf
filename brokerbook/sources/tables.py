"""The input tables: one Parquet file or folder per table, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerbook.session import apply_defaults
from brokerbook.sources.schemas import SCHEMAS


class Tables:
    """Expose the tables under ``folder`` as attributes, e.g. ``Tables(spark, folder).brokers``.

    Tables are loaded lazily, so a job needs only the tables that it reads. DataFrames passed as
    keyword arguments override the stored table of the same name.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = apply_defaults(spark)
        self.folder = folder
        self._given = overrides
        self._opened = dict(overrides)

    def location(self, name: str) -> str | None:
        """Return the table's path, or None if the table is overridden or no folder is set."""
        return (
            None
            if name in self._given or self.folder is None
            else f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        """Return the named table, loading it on first access."""
        if name not in SCHEMAS:
            raise ValueError(f"unknown table {name!r}; choose from {sorted(SCHEMAS)}")
        if name not in self._opened:
            if self.folder is None:
                raise ValueError(
                    f"table {name!r} was not given and there is no folder to read it from"
                )
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.location(name)
            )
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **(self._given | overrides))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.read(name)
