"""Queries on the tables maintained by streaming jobs after a feed table's files arrive in successive batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs import policyholders, portfolio, receipts, service_commissions
from brokerbook.jobs.loader import Loader
from brokerbook.operators.receipts.history import MOVEMENT_KEY
from brokerbook.operators.receipts.state import RECEIPT_KEY
from brokerbook.plans.common import run_job_to_snapshot
from brokerbook.plans.portfolio.queries import CREDIT_COLUMNS, SURETY_COLUMNS
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import new_scratch_path
from brokerbook.streaming import feeds
