"""Test the retention policy for daily backups and log archiving."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from brokerbook.jobs.upkeep import Retention

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    ("retention", "run_day", "oldest"),
    [
        ("10 days", date(2024, 3, 5), date(2024, 2, 24)),
        ("3 months", date(2024, 5, 31), date(2024, 2, 29)),
        ("1 months", date(2024, 1, 15), date(2023, 12, 15)),
        ("1 years", date(2024, 2, 29), date(2023, 2, 28)),
    ],
)
def test_retention_cutoff_date(retention, run_day, oldest):
    assert Retention.parse(retention).oldest_kept(run_day) == oldest
