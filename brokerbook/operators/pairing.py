"""Change data capture between two snapshots of a table that may have no stable primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from brokerbook.operators.numbering import may_have_hot_key, number_rows
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import materialize

SIDES = ("old", "new")


def pair_rows(
    old: DataFrame,
    new: DataFrame,
    *match_keys: Sequence[str],
    first_is_unique: bool = False,
) -> DataFrame:
    """Match two snapshots one-to-one, returning each row once in the struct ``old`` or ``new``.

    Rows are matched null-safely on the first of the ``match_keys``. The remaining rows are matched on the next,
    looser key, and so on; for a row that stays unmatched, the other struct is null. If a key has duplicates, each side
    is sorted by its columns and matched by position. No row is therefore matched twice, and the join of a hot key is
    still spread across many tasks.
    """
    matched_dfs = []
    for index, key in enumerate(match_keys):
        joined = materialize(
            _full_outer_join(old, new, key, ranked=index > 0 or not first_is_unique)
        )
        if index == len(match_keys) - 1 or not all(
            joined.agg(*(count_if(isnull(side)) for side in SIDES)).first()
        ):
            break
        matched_dfs.append(joined.where("old IS NOT NULL AND new IS NOT NULL"))
        old = joined.where("new IS NULL").select("old.*")
        new = joined.where("old IS NULL").select("new.*")
    return union_by_name([*matched_dfs, joined])


def _full_outer_join(
    old: DataFrame, new: DataFrame, key: Sequence[str], ranked: bool
) -> DataFrame:
    snapshots = zip(SIDES, (old, new))
    combined = union_by_name(
        df.select(struct(*key).alias("key"), struct("*").alias(side))
        for side, df in snapshots
    )
    # A leading numeric hash resolves nearly every sort comparison, which avoids comparing structs field by field.
    combined = combined.withColumn("digest", xxhash64("key"))
    if not ranked:
        numbered = combined.withColumn("copy", lit(1))
    elif may_have_hot_key(combined, ["digest"]):
        # Use the source partition id as a tiebreaker, so that even exact duplicates are spread across tasks.
        combined = combined.withColumns(
            {"is_new": isnull("old"), "origin": spark_partition_id()}
        )
        numbered = number_rows(
            materialize(combined),
            ["digest", "key", "is_new"],
            [*SIDES, "origin"],
            "copy",
        )
    else:
        sorted_arrays = (sort_array(collect_list(side)).alias(side) for side in SIDES)
        return (
            combined.groupBy("digest", "key")
            .agg(*sorted_arrays)
            .select(inline(arrays_zip(*SIDES)))
        )
    old, new = (
        numbered.where(isnotnull(side)).select("digest", "key", "copy", side)
        for side in SIDES
    )
    return old.join(new, ["digest", "key", "copy"], "full").select(*SIDES)
