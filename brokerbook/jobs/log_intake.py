"""Read the job log incrementally by tracking a row offset for each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from brokerbook.operators.keyed import lookup
from brokerbook.sources.filesystem import FileInfo, FileSystem
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Table, Transaction

# Checkpoint per log file: modification time and size at the last read, number of rows consumed and their checksum.
LOG_OFFSETS = Table("job_log_offsets")
_OFFSET_SCHEMA = (
    "uri string, changed_at timestamp_ntz, size bigint, taken bigint, checksum bigint"
)


def read_new_log_rows(
    tx: Transaction, inputs: Tables, target_tables: list[Table]
) -> DataFrame:
    """Return the ``events`` rows that earlier runs have not written to ``target_tables``, preserving duplicates.

    Normally the log is append-only, so only new or modified files are read. If it has been compacted or edited
    since the last run, or is not file-based, fall back to a full comparison against the target tables.
    """
    target_tables = list(filter(tx.has, target_tables))
    path = inputs.location("events")
    saved_offsets = (
        {row.uri: row for row in tx.read(LOG_OFFSETS).collect()}
        if tx.has(LOG_OFFSETS)
        else {}
    )
    files = FileSystem(tx.spark, path).files_under(path) if path else []
    changed_files = [
        file for file in files if file != saved_offsets.get(file.uri, ())[:3]
    ]
    offsets = [saved_offsets[file.uri] for file in set(files).difference(changed_files)]

    log_df, new_rows_df = inputs.events, None
    if path:
        # Reopen the table to refresh Spark's file listing.
        log_df = Tables(tx.spark, inputs.folder).events
        new_rows_df, new_offsets = _read_from_offsets(
            log_df, changed_files, saved_offsets
        )
        offsets += new_offsets
    tx.overwrite(LOG_OFFSETS, create_literal_df(tx.spark, offsets, _OFFSET_SCHEMA))

    current_uris = {file.uri for file in files}
    compacted = (
        saved_offsets.keys() - current_uris and current_uris - saved_offsets.keys()
    )
    if (
        new_rows_df is not None
        and not compacted
        and (saved_offsets or not target_tables)
    ):
        return new_rows_df
    for table in target_tables:
        log_df = log_df.exceptAll(tx.read(table))
    return materialize(log_df) if target_tables else log_df


def _read_from_offsets(
    log_df: DataFrame, files: list[FileInfo], saved_offsets: dict
) -> tuple[DataFrame | None, list[tuple]]:
    """Return the rows past each file's saved offset (None if already consumed rows changed) and the new offsets."""
    checkpoints = {
        file.uri: (saved_offsets[file.uri].taken, saved_offsets[file.uri].checksum)
        for file in files
        if file.uri in saved_offsets
    }
    offsets_df = create_literal_df(
        log_df.sparkSession, [saved_offsets[uri] for uri in checkpoints], _OFFSET_SCHEMA
    ).select("uri", "taken")
    indexed_df = log_df.selectExpr(
        "struct(*) AS entry",
        "_metadata.file_path AS uri",
        "_metadata.row_index AS place",
    )
    joined_df = lookup(
        indexed_df.where(col("uri").isin([file.uri for file in files])),
        offsets_df,
        ["uri"],
    )
    is_new = col("place") >= zeroifnull("taken")

    def checksum_if(condition: Column) -> Column:
        return bit_xor(when(condition, xxhash64("place", "entry")))

    stats_df = joined_df.groupBy("uri").agg(
        count("*"), checksum_if(lit(True)), count_if(~is_new), checksum_if(~is_new)
    )
    stats_by_uri = {file.uri: (0, None) * 2 for file in files} | {
        row.uri: row[1:] for row in stats_df.collect()
    }
    is_append_only = all(
        stats_by_uri[uri][2:] == checkpoint for uri, checkpoint in checkpoints.items()
    )
    return joined_df.where(is_new).select("entry.*") if is_append_only else None, [
        (*file, *stats_by_uri[file.uri][:2]) for file in files
    ]
