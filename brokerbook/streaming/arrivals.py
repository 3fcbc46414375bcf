"""File-based streaming source for feed deliveries."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brokerbook.sources.filesystem import FileSystem
from brokerbook.sources.schemas import SCHEMAS
from brokerbook.sources.scratch import SPLITTABLE_PARQUET_OPTIONS


@dataclass(frozen=True)
class FeedStreamSource:
    """A folder of Parquet files with the schema of one feed table. Deliveries must arrive complete and in order."""

    spark: SparkSession
    folder: str
    source_table: str

    def deliver(self, lines_df: DataFrame) -> None:
        """Write complete deliveries to a hidden staging folder in parallel, then publish them with a single rename."""
        folder_name = uuid.uuid4().hex
        lines_df.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(
            f"{self.folder}/_{folder_name}"
        )
        FileSystem(self.spark, self.folder).publish(
            f"{self.folder}/_{folder_name}", f"{self.folder}/{folder_name}"
        )

    def stream(self) -> DataFrame:
        """Read the folder as a stream. Each micro-batch takes all new files, as a file limit would split deliveries."""
        FileSystem(self.spark, self.folder).make_folder(self.folder)
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder)
