"""Ordered, stateful folds over each key's rows, for rules where each step depends on the previous one."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

import brokerbook
from brokerbook.operators.keyed import semi_join
from brokerbook.sources.scratch import materialize

# Serialize the fold functions with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(brokerbook)

# A key with more rows than this is a hot key. Up to this size, scanning an array at every step is cheaper than Python.
HOT_KEY_THRESHOLD = 256
ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Fold:
    """Two implementations of the same fold. Both take a key's sorted rows and return rows with the ``result`` columns.

    ``of_array`` maps one array of structs to another inside the JVM, but takes quadratic time in the number of rows.
    ``of_stream`` is for hot keys. It consumes an iterator of named tuples and yields tuples, so it can index its state.
    """

    of_array: Callable[[Column], Column]
    of_stream: Callable[[Iterator[tuple]], Iterable[tuple]]
    result: tuple[str, ...]


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fold: Fold,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Fold each key's rows, sorted by ``order`` with nulls first, into a materialized DataFrame of keys and results.

    A hot key's rows are never all collected into one array. Python workers are started, and the input is scanned
    a second time, only if there is a hot key.
    """
    # Spark also applies this limit before the shuffle, so a hot key shuffles only enough rows to be detected.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    limited = df.withColumn("place", row_number).where(
        col("place") <= hot_key_threshold + 1
    )
    record = struct(
        *order, *(name for name in df.columns if name not in (*keys, *order))
    )
    grouped = limited.groupBy(*keys).agg(
        sort_array(collect_list(record)).alias("records")
    )

    is_hot_key = size("records") > hot_key_threshold
    observation = Observation()
    results = when(is_hot_key, F.slice("records", 1, 1)).otherwise(
        _build_fold_expression(fold, df.sparkSession)
    )
    folded = grouped.select(
        *keys, is_hot_key.alias("busy"), inline(results)
    ).selectExpr(*keys, *fold.result, "busy")
    materialized = materialize(
        folded.observe(observation, count_if("busy").alias("busy_keys"))
    )
    small_group_results = materialized.where("NOT busy").drop("busy")
    if not observation.get["busy_keys"]:
        return small_group_results
    hot_key_rows = semi_join(df, materialized.where("busy"), keys, match_nulls=True)
    return small_group_results.union(
        materialize(_fold_streaming(hot_key_rows, keys, order, fold))
    )


@lru_cache(maxsize=8)
def _build_fold_expression(fold: Fold, _session: SparkSession) -> Column:
    """Build the array fold expression. It is large and slow to build, so it is cached per session."""
    return fold.of_array(col("records"))


def _fold_streaming(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], fold: Fold
) -> DataFrame:
    """Sort the rows in Spark and stream them through the fold in Arrow batches, so only its state stays in memory."""
    columns = [*keys, *(name for name in df.columns if name not in keys)]
    fold_fn = fold.of_stream
    schema = df.selectExpr(*keys, *fold.result).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", columns)
        records = chain.from_iterable(
            map(record_type, *map(_to_list, batch.columns)) for batch in batches
        )
        groups = groupby(records, key=lambda row: row[: len(keys)])
        folded = (key + row for key, group in groups for row in fold_fn(group))
        for chunk in batched(folded, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sorted_df = (
        df.select(*columns).repartition(*keys).sortWithinPartitions(*keys, *order)
    )
    return sorted_df.mapInArrow(fold_partition, schema)


def _to_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list. Several times faster than ``to_pylist``, as the loop runs in C++."""
    return values.to_pandas(integer_object_nulls=True, date_as_object=True).tolist()
