"""Helpers for running NumPy code inside Spark tasks on size-bounded Arrow chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import brokerbook
from brokerbook.functions.logic import ColumnOrName
from brokerbook.llm.arrays import sizes_to_offsets, run_start_mask
from brokerbook.session import apply_defaults

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(brokerbook)

# A task's working memory is a small multiple of this size, or of its longest text.
CHUNK_BYTES = 1 << 19

TEXT_SPARK_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # With long texts, the default batch size of 4,096 rows takes hundreds of megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

Columns = Sequence[pa.Array]


def apply_text_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default Spark config for long texts without overriding values already set on the session."""
    for key, value in TEXT_SPARK_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_defaults(spark)


def iter_chunks(columns: Columns, limit: int = CHUNK_BYTES) -> Iterator[Columns]:
    """Split columns on row boundaries into chunks with about ``limit`` bytes or list elements in the first column."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    chunk_ids = (
        sizes_to_offsets(length_fn(columns[0]).fill_null(0).to_numpy() + 1)[:-1]
        // limit
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)), len(chunk_ids)]
    ):
        yield [column.slice(start, end - start) for column in columns]


def apply_arrow_udf(
    func: Callable[..., Sequence],
    schema_ddl: str,
    *input_cols: ColumnOrName,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column with schema ``schema_ddl``.

    ``func`` takes a chunk of each input column and returns one array per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(func(*chunk), arrow_schema).to_struct_array()
            for chunk in iter_chunks(columns, limit)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so that Spark does not inline it into downstream filters and evaluate it twice.
    return arrow_udf(compute_batch, schema).asNondeterministic()(*input_cols)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any existing column of the same name."""
    apply_text_defaults(df.sparkSession)
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Columns]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition and return a DataFrame with schema ``schema_ddl``.

    ``func`` takes the batches of one partition and yields output batches, each with one array per field.
    """
    apply_text_defaults(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch.columns for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(compute_partition, schema)


def iter_batch_chunks(
    batches: Iterable[Columns], limit: int = CHUNK_BYTES
) -> Iterator[Columns]:
    """Yield the chunks of each batch in order."""
    for batch in batches:
        yield from iter_chunks(batch, limit)


def rebatch_by_key(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Rebatch input sorted by its first column so that no key spans two batches. Group sizes must be bounded."""
    pending: Columns = []
    for batch in batches:
        columns = (
            [pa.concat_arrays(parts) for parts in zip(pending, batch)]
            if pending
            else batch
        )
        keys = columns[0].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield [column.slice(0, last_group_start) for column in columns]
        pending = [column.slice(last_group_start) for column in columns]
    if pending:
        yield pending


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
