"""Approximate hash counts for a whole table, stored in a fixed-size counter array that fits in every task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from brokerbook.llm.arrays import to_binary_array, to_numpy
from brokerbook.llm.batches import Columns, iter_batch_chunks, map_partitions

NUM_COUNTERS = 1 << 22
TASKS_PER_MERGE_GROUP = 1_000

_STRIPE_SIZE = 1 << 16
_STRIPE_SCHEMA = "stripe int, used binary, counts binary"


def counter_index(hashes: np.ndarray) -> np.ndarray:
    """Return the counter index of each hash. Collisions can cause overcounting, but never undercounting."""
    return (hashes % NUM_COUNTERS).astype(np.intp)


def count_hashes(
    df: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    tasks_per_group: int = TASKS_PER_MERGE_GROUP,
) -> np.ndarray:
    """Count the hashes that ``hash_fn`` produces from a DataFrame with a single string or binary column.

    Each task counts locally. Stripes of the counter array are then summed in parallel, so only the totals are
    collected. With more than ``tasks_per_group`` tasks, partial counts are first merged within groups of tasks.
    """

    def count_partition(batches: Iterator[Columns]) -> Iterator[list]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for (column,) in iter_batch_chunks(batches):
            np.add.at(counts, counter_index(hash_fn(column)), 1)
        return _encode_stripes(counts)

    def merge_stripes(batches: Iterator[Columns]) -> Iterator[list]:
        for stripe_id, sums in _sum_stripes(
            row for columns in batches for row in zip(*map(to_numpy, columns))
        ).items():
            yield from _encode_stripes(sums, stripe_id)

    partials_df = map_partitions(df, count_partition, _STRIPE_SCHEMA)
    if df.rdd.getNumPartitions() > tasks_per_group:
        grouped_df = partials_df.withColumn(
            "team", floor(spark_partition_id() / tasks_per_group)
        )
        partials_df = map_partitions(
            grouped_df.repartition("stripe", "team").drop("team"),
            merge_stripes,
            _STRIPE_SCHEMA,
        )
    sums = _sum_stripes(
        map_partitions(
            partials_df.repartition("stripe"), merge_stripes, _STRIPE_SCHEMA
        ).collect()
    )
    dtype = np.result_type(
        np.uint32, *(np.min_scalar_type(stripe.max()) for stripe in sums.values())
    )
    return np.concatenate(
        [sums[stripe_id] for stripe_id in range(NUM_COUNTERS // _STRIPE_SIZE)],
        dtype=dtype,
        casting="unsafe",
    )


def _encode_stripes(counts: np.ndarray, first_stripe_id: int = 0) -> Iterator[list]:
    indices = np.flatnonzero(counts != 0)
    offsets = np.searchsorted(indices, np.arange(0, len(counts) + 1, _STRIPE_SIZE))
    nonempty = np.flatnonzero(np.diff(offsets))
    yield [
        first_stripe_id + nonempty,
        *(
            to_binary_array(values, offsets).take(nonempty)
            for values in (indices.astype(np.uint16), counts[indices])
        ),
    ]


def _sum_stripes(stripes: Iterable[tuple]) -> dict[int, np.ndarray]:
    sums = defaultdict(lambda: np.zeros(_STRIPE_SIZE, np.int64))
    for stripe_id, indices, counts in stripes:
        sums[stripe_id][np.frombuffer(indices, np.uint16)] += np.frombuffer(
            counts, np.int64
        )
    return sums
