"""Generate a deliberately corrupted copy of the sample tables. All injected values are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from brokerbook.sources.schemas import SCHEMAS

# The only columns that jobs may assume are non-null.
NON_NULL_COLUMNS = {
    "receipt_feed": {"row_id", "batch"},
    "policy_feed": {"row_id", "batch"},
    "inbound_lines": {"row_id", "batch", "loaded_at"},
    "portfolio": {"business_line"},
    "premium_txns": {"txn_id"},
    "commission_credits": {"credit_id", "period_code", "run_no"},
    "payment_trace": {"node_id", "kind", "period_code"},
    "brokers": {"position_id"},
    "reprocess_requests": {"request_id"},
    "instalments": {"concept_code"},
    "vendor_changes": {"case_id", "changed_at"},
    "classifiers": {"classifier_id", "category", "code", "is_last", "remove_date"},
    "events": {"event_id"},
}
TABLES_WITHOUT_UNIQUE_ID = {"portfolio", "instalments", "vendor_changes", "events"}

EDGE_CASE_NUMBERS = [
    "0",
    "-",
    "-1",
    "007",
    "1.5",
    "1,5",
    "1e3",
    "٣",
    "9" * 31,
    "20240230",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "ñ😀",
    "a;b",
    'q"r,s',
    "x\ny",
    "\r\n",
    "\t",
    "\\",
    *EDGE_CASE_NUMBERS,
]
EDGE_CASE_DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2024, 12, 1),
    date(2024, 12, 16),
    date(9999, 12, 31),
]


def write_corrupted_copy(source_dir, target_dir, seed=7, rate=0.03):
    """Copy the tables, adding duplicate rows and replacing some values with nulls, other rows' values or edge cases."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        original_rows = table.to_pylist()
        # Skip policy_regex: an invalid pattern would raise an error in the reference database, and is tested separately.
        fields = [
            field
            for field in table.schema
            if field.name not in {*NON_NULL_COLUMNS[name], "policy_regex"}
        ]
        rows = [
            _corrupt_row(row, fields, original_rows, rng, rate) for row in original_rows
        ]
        if name == "vendor_changes":
            rows = list({row["case_id"]: row for row in rows}.values())

        duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        if name not in TABLES_WITHOUT_UNIQUE_ID:
            id_col = table.schema.names[0]
            for new_id, row in enumerate(
                duplicates, max(row[id_col] for row in rows) + 1
            ):
                row[id_col] = new_id
        rows += duplicates
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_row(row, fields, all_rows, rng, rate):
    corrupted = dict(row)
    for field in fields:
        value = row[field.name]
        if rng.random() < rate:
            sampled_value = rng.choice(all_rows)[field.name]
            corrupted[field.name] = rng.choice(
                [None, sampled_value, _pick_edge_case_value(value, field.type, rng)]
            )
        elif pa.types.is_list(field.type) and value:
            entries = [
                _corrupt_row(entry, field.type.value_type, value, rng, rate)
                for entry in value
            ]
            corrupted[field.name] = [
                None if rng.random() < rate else entry for entry in entries
            ]
    return corrupted


def _pick_edge_case_value(value, data_type, rng):
    if pa.types.is_string(data_type):
        text = value or ""
        edge_case = rng.choice(EDGE_CASE_STRINGS)
        pos = rng.randrange(len(text) + 1)
        mistyped = text[:pos] + edge_case[:1] + text[pos + 1 :]
        return rng.choice(
            [edge_case, text + edge_case, text + "\n", text[:pos], mistyped]
        )
    if pa.types.is_decimal(data_type):
        max_value = Decimal(10**data_type.precision - 1).scaleb(-data_type.scale)
        return rng.choice(
            [Decimal(0), max_value, -max_value, Decimal(5).scaleb(-data_type.scale)]
        )
    if pa.types.is_date(data_type):
        return rng.choice(EDGE_CASE_DATES)
    if pa.types.is_integer(data_type):
        return rng.choice([0, -1, 2**31 - 1])
    if pa.types.is_list(data_type):
        return rng.choice([[], [None], (value or []) * 2])
    return value
