"""Tests that event ordinals are the same whether or not a subline group is too large for a window function."""

from unittest.mock import patch

import pytest

from brokerbook.operators import numbering
from brokerbook.operators.receipts.attribution import assign_event_ordinals
from tests.support import collect_by_key


@pytest.mark.parametrize(("group_size", "in_ranges"), [(3, False), (100_001, True)])
def test_only_skewed_groups_use_range_based_numbering(spark, group_size, in_ranges):
    constant_exprs = (
        "int(NULL) AS line_no",
        "'1' AS risk_code",
        "15 AS movement_type",
        "'A' AS batch",
        "1 AS movement_no",
    )
    events_df = spark.range(group_size + 10).selectExpr(
        "id AS row_id", f"id div {group_size} AS order_id", *constant_exprs
    )
    with patch.object(
        numbering, "checkpoint", wraps=numbering.checkpoint
    ) as checkpoint_spy:
        ordinals = collect_by_key(assign_event_ordinals(events_df), "row_id", "ordinal")
    assert ordinals == {n: n % group_size + 1 for n in range(group_size + 10)}
    assert checkpoint_spy.called == in_ranges
