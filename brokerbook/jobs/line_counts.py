"""Collect per-delivery line count metrics while a load writes its output."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_position, col, expr, from_json, lit, struct

# Line outcomes: rejected, written, dropped as a duplicate within its file, or as a duplicate from an earlier file.
REJECTED = "rejected"
WRITTEN = "written"
DUPLICATE = "repeated"
ALREADY_SEEN = "already_seen"
OUTCOMES = (REJECTED, WRITTEN, DUPLICATE, ALREADY_SEEN)

# Observed metrics cannot be grouped, so each delivery needs a counter. Above this limit, a separate scan is cheaper.
MAX_OBSERVED_DELIVERIES = 128


class LineCounts:
    """Line counts by outcome for each delivery (file name and arrival time) in a load pass."""

    def __init__(self, deliveries: Sequence[tuple[str, datetime | None]] = ()):
        self._deliveries = deliveries
        self._measures: list[tuple[str, Callable[[], dict[int, int]]]] = []
        self._remainder = None

    def watch(self, df: DataFrame, **outcomes: str) -> DataFrame:
        """Return ``df`` instrumented to count the rows that match each outcome's SQL condition.

        The result must be written exactly once. Spark aggregates the metrics in the tasks of that write and does
        not double-count retried tasks.
        """
        if not self._deliveries:
            return df
        indexed_df = df.withColumn("_delivery", self._place())
        indices = range(1, len(self._deliveries) + 1)
        if len(indices) > MAX_OBSERVED_DELIVERIES:
            for name, condition in outcomes.items():
                counts_df = indexed_df.where(condition).groupBy("_delivery").count()
                self._measures.append(
                    (name, lambda counts_df=counts_df: dict(counts_df.collect()))
                )
            return df
        observation, metrics = Observation(), []
        for name, condition in outcomes.items():
            count_exprs = ", ".join(
                f"count_if(_delivery = {index} AND ({condition}))" for index in indices
            )
            metrics.append(expr(f"array({count_exprs}) AS {name}"))
            self._measures.append(
                (name, lambda name=name: dict(zip(indices, observation.get[name])))
            )
        return indexed_df.observe(observation, *metrics).drop("_delivery")

    def remaining_lines_are(self, outcome: str) -> None:
        """Set the default outcome for lines that are not counted under any other."""
        self._remainder = outcome

    def totals(self, line_counts: Sequence[int]) -> list[tuple[int, ...]]:
        """Return each delivery's outcome counts, given its total line count. Call only after all writes finish."""
        metrics = [(name, get_counts()) for name, get_counts in self._measures]
        totals = []
        for index, line_count in enumerate(line_counts, 1):
            counts = sum(
                (Counter({name: by_index.get(index, 0)}) for name, by_index in metrics),
                Counter(),
            )
            counts[self._remainder] += line_count - counts.total()
            totals.append(tuple(counts[name] for name in OUTCOMES))
        return totals

    def _place(self) -> Column:
        """Return the 1-based index of a row's delivery, matching on arrival time only if file names repeat."""
        batches = [batch for batch, _ in self._deliveries]
        if len(set(batches)) == len(batches):
            return array_position(
                from_json(lit(json.dumps(batches)), "array<string>"), col("batch")
            )
        deliveries_json = json.dumps(
            [
                {"batch": batch, "loaded_at": loaded_at.isoformat()}
                for batch, loaded_at in self._deliveries
            ]
        )
        deliveries_col = from_json(
            lit(deliveries_json),
            "array<struct<batch: string, loaded_at: timestamp_ntz>>",
        )
        return array_position(deliveries_col, struct("batch", "loaded_at"))
