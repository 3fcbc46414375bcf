"""Special commission rates, which a new portfolio row inherits from its broker's latest-expiring row."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    nvl2,
    struct,
    try_element_at,
    when,
)

from brokerbook.operators.keyed import last_per_key, lookup, semi_join
from brokerbook.operators.ordered_fold import HOT_KEY_THRESHOLD, Fold, fold_groups
from brokerbook.operators.portfolio.donors import RateSourceQueue
from brokerbook.operators.portfolio.rules import (
    RATE_COLUMNS,
    inherit_best_rates,
    replace_struct_fields,
)
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import materialize

RATE_SOURCE_KEY = ("policy_no", "product_id", "position_name")
RATE_SOURCE_ORDER = ("expiry_date", *RATE_COLUMNS)

# Movements are processed in blocks of at most this many consecutive row ids from one file.
BLOCK_SIZE = 65_536


def add_inherited_rates(movements: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Add ``has_donor`` and the rates that each movement would inherit from the stored portfolio."""
    rate_sources = last_per_key(
        portfolio,
        RATE_SOURCE_KEY,
        RATE_SOURCE_ORDER,
        [struct(*RATE_COLUMNS).alias("donor")],
    )
    rates = {name: nullifzero(f"donor.{name}") for name in RATE_COLUMNS}
    return (
        lookup(movements, rate_sources, RATE_SOURCE_KEY)
        .withColumns({"has_donor": isnotnull("donor")} | rates)
        .drop("donor")
    )


def compute_new_bond_rates(
    versions: DataFrame,
    stored_portfolio: DataFrame,
    block_size: int = BLOCK_SIZE,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute the rates that inserted rows inherit, by rate source key and insert position (``born``).

    A version is a row over the interval ``since`` to ``until`` in which its expiry date was unchanged. Both
    bounds and ``born`` are ``(batch, row_id)`` positions. A null ``since`` or ``born`` means already in
    ``stored_portfolio``; a null ``until`` means still current.

    A new row can be the rate source for the next one, so inheritance is sequential, and the data can be
    heavily skewed towards one policy. Three parallel steps shorten the sequence without changing the result:

    1. Skip brokers with no special rate stored on the policy, as there is nothing to inherit.
    2. Exclude as a rate source any version that expires before an earlier one that is never updated again.
    3. Group new rows into generations: all rows inserted between two expiry updates of candidate rate
       sources inherit the same rates.

    Only the generations and the updated candidates are then replayed in order.
    """
    with_special_rates = stored_portfolio.where(
        "special_issue_rate != 0 OR special_renewal_rate != 0"
    )
    intervals = versions.selectExpr(
        *RATE_SOURCE_KEY, *RATE_SOURCE_ORDER, "born", "since", "until"
    )
    versions = materialize(
        _flag_rate_source_candidates(
            semi_join(intervals, with_special_rates, RATE_SOURCE_KEY), block_size
        )
    )
    inserts = _assign_generation_numbers(versions, block_size)

    generation_key = [*RATE_SOURCE_KEY, "block", "generation"]
    max_stable_expiry = expr(
        "max(expiry_date) FILTER (WHERE can_donate AND since = born) AS expiry_date"
    )
    generations = inserts.groupBy(*generation_key).agg(
        F.min("born").alias("since"), max_stable_expiry
    )
    rate_sources = versions.where("can_donate").drop("can_donate")
    unchanged_sources = last_per_key(
        rate_sources.where("since IS NULL AND until IS NULL"),
        RATE_SOURCE_KEY,
        RATE_SOURCE_ORDER,
        RATE_SOURCE_ORDER,
    )
    updated_sources = rate_sources.where(
        "until IS NOT NULL OR since IS DISTINCT FROM born"
    )

    # At the same position, a generation's rates are resolved before its first row becomes a rate source.
    steps = union_by_name([generations, unchanged_sources, updated_sources]).withColumn(
        "is_offer", isnull("generation")
    )
    inheritance_fold = Fold(
        _inherit_rates,
        _inherit_rates_for_hot_key,
        ("block", "generation", *RATE_COLUMNS),
    )
    inherited_rates = fold_groups(
        steps,
        RATE_SOURCE_KEY,
        ["since", "is_offer"],
        inheritance_fold,
        hot_key_threshold,
    )
    return lookup(
        inserts.selectExpr(*generation_key, "born"), inherited_rates, generation_key
    ).drop("block", "generation")


def _get_block_id(position_col: str, block_size: int) -> Column:
    return expr(
        f"struct({position_col}.batch AS batch, {position_col}.row_id DIV {block_size} AS part)"
    )


def _flag_rate_source_candidates(versions: DataFrame, block_size: int) -> DataFrame:
    """Add ``can_donate``: whether a version expires no earlier than every still-current version in preceding blocks."""
    versions = versions.withColumn("block", _get_block_id("since", block_size))
    max_current_expiry = expr(
        "max(expiry_date) FILTER (WHERE until IS NULL) AS lasting"
    )
    preceding_blocks = (
        Window.partitionBy(*RATE_SOURCE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Stored rows form the first block and all exist before any movement, so that block uses its own maximum.
    lower_bound = nvl2(
        "block.batch", F.max("lasting").over(preceding_blocks), "lasting"
    )
    block_bounds = (
        versions.groupBy(*RATE_SOURCE_KEY, "block")
        .agg(max_current_expiry)
        .select(*RATE_SOURCE_KEY, "block", lower_bound.alias("floor"))
    )
    is_candidate = expr("floor IS NULL OR (expiry_date >= floor) IS TRUE")
    return (
        lookup(versions, block_bounds, [*RATE_SOURCE_KEY, "block"])
        .withColumn("can_donate", is_candidate)
        .drop("block", "floor")
    )


def _assign_generation_numbers(versions: DataFrame, block_size: int) -> DataFrame:
    """Return the inserted rows, each with its block and the count of earlier rate source expiry updates in that block."""
    inserts = versions.where("born IS NOT NULL AND until IS NULL").withColumn(
        "moment", col("born")
    )
    expiry_updates = versions.where("can_donate").selectExpr(
        *RATE_SOURCE_KEY,
        "explode(array_compact(array(nullif(since, born), until))) AS moment",
    )
    changes = union_by_name([inserts, expiry_updates]).withColumn(
        "block", _get_block_id("moment", block_size)
    )
    running_window = Window.partitionBy(*RATE_SOURCE_KEY, "block").orderBy("moment")
    return changes.withColumn(
        "generation", count_if(isnull("born")).over(running_window)
    ).where("born IS NOT NULL")


def _inherit_rates(steps: Column) -> Column:
    """Fold the rate sources and generations of one broker and policy, returning the generations with their rates."""

    def filter_generations(acc: Column) -> Column:
        return F.filter(acc, lambda step: ~step["is_offer"])

    def apply_step(acc: Column, step: Column) -> Column:
        def is_eligible_source(source: Column) -> Column:
            is_candidate = source["is_offer"] | source["expiry_date"].isNotNull()
            return is_candidate & (
                source["until"].isNull() | (source["until"] > step["since"])
            )

        own_generation = try_element_at(
            F.filter(
                filter_generations(acc),
                lambda generation: generation["since"] <= step["born"],
            ),
            lit(-1),
        )
        updated_source = replace_struct_fields(
            step, **{name: own_generation[name] for name in RATE_COLUMNS}
        )
        generation_case = when(
            ~step["is_offer"],
            inherit_best_rates(step, F.filter(acc, is_eligible_source)),
        )
        return array_append(
            acc,
            generation_case.when(step["born"].isNotNull(), updated_source).otherwise(
                step
            ),
        )

    return aggregate(steps, F.slice(steps, 1, 0), apply_step, filter_generations)


def _inherit_rates_for_hot_key(steps: Iterator[tuple]) -> Iterator[tuple]:
    """Apply the logic of :func:`_inherit_rates` to an iterator, for a key with a very large number of steps."""
    current_position, start_positions, rate_history = (), [], []
    rate_sources = RateSourceQueue(
        lambda until: until is None or until > current_position
    )

    def to_position(value: dict | None) -> tuple | None:
        return value and (value["batch"], value["row_id"])

    for step in steps:
        if not step.is_offer:
            current_position = to_position(step.since)
            rates = rate_sources.best()
            if rate_history[-1:] != [rates]:
                start_positions.append(current_position)
                rate_history.append(rates)
            if step.expiry_date:
                rate_sources.offer(step.expiry_date, rates, None)
            yield step.block, step.generation, *rates
        elif step.born:
            rates = rate_history[
                bisect_right(start_positions, to_position(step.born)) - 1
            ]
            rate_sources.offer(step.expiry_date, rates, to_position(step.until))
        else:
            rate_sources.offer(
                step.expiry_date,
                (step.special_issue_rate, step.special_renewal_rate),
                to_position(step.until),
            )
