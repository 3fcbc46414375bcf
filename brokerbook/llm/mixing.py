"""Mix sources to target weights by hash-threshold sampling, using only DataFrame operations.

A source with a target of 1.4 times its size contributes every document once, and once more if the document's hash
is below the source's threshold. To find the threshold, word counts are summed by source and hash bucket. The
cumulative sum identifies the bucket in which the target is reached, and only that bucket is subdivided, until it
holds one hash. Documents are never sorted, and the histograms are partially aggregated before the shuffle, so a
huge source causes no skew.

All budgets use the same hash, so their mixes are nested: a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from brokerbook.llm.batches import apply_text_defaults
from brokerbook.llm.documents import attach
from brokerbook.llm.words import WORD_PATTERN
from brokerbook.operators.keyed import lookup
from brokerbook.operators.numbering import number_rows
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import Materializer, materialize, work_area

HASH_BITS = 60
BUCKET_BITS = 12

# Takes one row per ``source`` with its ``source_size``, and adds a ``weight`` column.
WeightFn = Callable[[DataFrame], DataFrame]


def cycling_weights(weights: Sequence[float]) -> WeightFn:
    """Assign the weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [], [asc_nulls_last("source")], "rank")
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")

    return assign_weights


def named_weights(weights: dict[str | None, float]) -> WeightFn:
    """Assign weights by source name, defaulting to 0 for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def measure_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` (words) and ``draw`` (sampling hash), so texts are read only once."""
    apply_text_defaults(documents.sparkSession)
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    return materialize(
        documents.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )


def plan_mix(
    doc_stats: DataFrame,
    weight_fn: WeightFn,
    budgets: Sequence[float],
    max_repeats: int = 2,
) -> DataFrame:
    """Return ``source_size``, ``target``, full ``passes`` and ``threshold`` for each ``budget`` and ``source``.

    A budget is a multiple of the total word count, allocated to the sources by weight. A target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed. The null source is treated like any
    other; a source without words or weight has a target of 0. The sampled word count differs from the target by at
    most half the size of one document, or of one set of rows with identical id and text, which are sampled together.
    """
    with work_area(doc_stats.sparkSession) as materializer:
        sources = materializer(
            weight_fn(
                doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        targets = union_by_name(
            _compute_targets(sources, budget, max_repeats)
            for budget in sorted(set(budgets))
        )
        passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = targets.withColumn("passes", passes)
        remainder = (col("target") - col("passes") * col("source_size")).alias(
            "missing"
        )
        thresholds = _compute_thresholds(
            doc_stats, targets.select("budget", "source", remainder), materializer
        )
        plan = lookup(targets, thresholds, ["budget", "source"], match_nulls=True)
        return materialize(plan.fillna({"threshold": 0}))


def build_mix_report(doc_stats: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Report each document's ``copies`` and words ``taken``, with its source's ``source_size`` and ``target``."""
    with_plan = lookup(
        doc_stats, plan.where(col("budget") == budget), ["source"], match_nulls=True
    )
    copies = _num_copies(col("draw"), struct("passes", "threshold"))
    sampled_words = (copies * col("size")).alias("taken")
    return with_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def apply_mix(
    documents: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Repeat each row as many times as the plan specifies, keeping the input schema.

    A null or empty text has size 0 and is sampled like any other. ``seed`` must match :func:`measure_documents`.
    """
    with_plan, plan_col = attach(
        documents, plan.where(col("budget") == budget), {"source": col("source")}
    )
    repeats = array_repeat(
        lit(0), _num_copies(_sampling_hash(seed), col(plan_col)).cast("int")
    )
    return with_plan.withColumn(plan_col, explode(repeats)).drop(plan_col)


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def _num_copies(sample_hash: Column, source_plan: Column) -> Column:
    return source_plan["passes"] + (sample_hash < source_plan["threshold"]).cast("long")


def _compute_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until uncapped sources absorb the rest."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        sums = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        total_words, capped_words, uncapped_weight = (value or 0 for value in sums)
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(weight * level, cap).alias("target")
            return sources.select(
                lit(float(budget)).alias("budget"), "source", "source_size", target
            )
        level = next_level


def _compute_thresholds(
    doc_stats: DataFrame, remainders: DataFrame, materializer: Materializer
) -> DataFrame:
    """For each budget and source, find the hash threshold whose sampled word count is closest to ``missing``."""
    rows = doc_stats.where("size > 0").select("source", "size", "draw")
    pending = remainders.where("missing > 0").withColumn("bucket", lit(0).cast("long"))
    resolved = []
    bucket_window = Window.partitionBy("budget", "source").orderBy("bucket")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        parent_keys = {
            "source": "source",
            "bucket": shiftright("draw", shift + BUCKET_BITS),
        }
        histogram = (
            lookup(rows, pending, parent_keys, "inner", match_nulls=True)
            .groupBy(
                "budget", "source", "missing", shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        remaining = histogram.withColumn(
            "missing",
            col("missing") - (F.sum("size").over(bucket_window) - col("size")),
        )
        boundary = materializer(remaining.where("missing >= 0 AND missing < size"))
        threshold = col("lowest") + (2 * col("missing") >= col("size")).cast("long")
        resolved.append(
            boundary.where("lowest = highest").select(
                "budget", "source", threshold.alias("threshold")
            )
        )
        pending = boundary.where("lowest < highest").select(
            "budget", "source", "missing", "bucket"
        )
        if pending.isEmpty():
            break
    return union_by_name(resolved)
