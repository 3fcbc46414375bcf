"""The landing folder for delivered text files.

A delivery is a file named after its batch. A large delivery may instead be a ``batch=<name>`` folder of part files,
ordered by name. The arrival time is the last modification time, unless the delivery is inside a ``loaded_at=<time>``
folder, which lets a file be redelivered without overwriting the earlier copy. Spark's partitioned text writer produces
this layout. Deliveries must be moved in atomically; names starting with a dot or an underscore are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, decode
from pyspark.sql.streaming import DataStreamReader

from brokerbook.sources.filesystem import FileSystem, parse_partition_value


class InboxFile(NamedTuple):
    """A delivered file or part file. ``folder`` is the name of the folder it was delivered to."""

    loaded_at: datetime
    batch: str
    folder: str
    uri: str
    size: int


@dataclass(frozen=True)
class Inbox:
    """A recursively scanned folder of deliveries, or a single file. Only names matching glob ``pattern`` are read."""

    spark: SparkSession
    path: str
    encoding: str = "UTF-8"
    pattern: str = "*"

    def files(self) -> list[InboxFile]:
        """List all files, sorted by arrival time and then by name."""
        parts_by_delivery = {}
        for file in FileSystem(self.spark, self.path).files_under(
            self.path, self.pattern
        ):
            *folders, name = map(unquote, file.uri.split("/"))
            batch = parse_partition_value("batch", folders[-1])
            parts_by_delivery.setdefault(
                (*folders, name) if batch is None else (*folders[:-1], batch), []
            ).append(file)
        files = []
        for (*folders, batch), parts in parts_by_delivery.items():
            if partition_time := parse_partition_value("loaded_at", folders[-1]):
                folders.pop()
            loaded_at = (
                datetime.fromisoformat(partition_time)
                if partition_time
                else max(part.changed_at for part in parts)
            )
            files += [
                InboxFile(loaded_at, batch, folders[-1], part.uri, part.size)
                for part in parts
            ]
        return sorted(files)

    def lines(self, files: list[InboxFile]) -> DataFrame:
        """Read the given files as one row per ``raw_line``, with its file ``uri`` and input ``split`` offset."""
        return self._text(self.spark.read).where(
            col("uri").isin([file.uri for file in files])
        )

    def stream(self) -> DataFrame:
        """Stream the inbox's lines. Each micro-batch reads all new files, since a limit could split a delivery."""
        FileSystem(self.spark, self.path).make_folder(self.path)
        # Moved files keep their modification time, so the default maxFileAge could skip them as too old.
        return self._text(self.spark.readStream.option("maxFileAge", "36500d"))

    def _text(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(
            self.path, pathGlobFilter=self.pattern, recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split"),
            decode(col("value").cast("binary"), self.encoding).alias("raw_line"),
        )
