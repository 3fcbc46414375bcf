"""Tests that quoting preserves delimited field values and that corrupt records are flagged with all fields null."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, raise_error

from brokerbook.jobs.landing import land_delimited
from brokerbook.sources.delimited import Dialect
from brokerbook.sources.literals import create_literal_df
from tests.support import to_multiset

SCHEMA = "a string, b string, c string"
SPECIAL_FRAGMENTS = [*"\"';|,\\ \t\0#aé﻿ ", "%", "%0A", "\\N"]


def generate_edge_case_rows(fragments):
    rng = random.Random(1)

    def random_value():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 5)))
        )

    return [(random_value(), random_value(), random_value()) for _ in range(5_000)]


def parse_to_tuples(spark, dialect, lines, schema=SCHEMA):
    parsed_df = dialect.parse(
        create_literal_df(spark, [(line,) for line in lines], "raw_line string"), schema
    )
    return [tuple(row) for row in parsed_df.select(*"abc", "well_formed").collect()]


@pytest.mark.parametrize(
    ("delimiter", "quote"), [(";", '"'), ("|", "'"), ("\t", '"'), ("\\", '"')]
)
def test_parses_standard_csv_writer_output(spark, delimiter, quote):
    rows = generate_edge_case_rows(SPECIAL_FRAGMENTS)
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=delimiter, quotechar=quote, lineterminator="\n"
    ).writerows(rows)
    actual = parse_to_tuples(
        spark, Dialect(delimiter, quote), buffer.getvalue().split("\n")[:-1]
    )
    assert actual == [(*(value or None for value in row), True) for row in rows]


def test_lossless_record_is_single_line_and_distinguishes_null_from_empty_string(spark):
    rows = generate_edge_case_rows([*SPECIAL_FRAGMENTS, "\n", "\r"])
    dialect = Dialect(quote='"', lossless=True)
    records_df = create_literal_df(spark, rows, SCHEMA).select(
        dialect.record([col(name) for name in "abc"])
    )
    lines = [row[0] for row in records_df.collect()]
    assert not set("".join(lines)) & set("\r\n")
    assert parse_to_tuples(spark, dialect, lines) == [(*row, True) for row in rows]


@pytest.mark.parametrize("quote", [None, '"'])
def test_flags_lines_with_wrong_field_count_or_type_as_corrupt(spark, quote):
    # These lines are deliberately malformed.
    corrupt_lines = [None, "", " ", "1;b", "1;b;c;", "1;b;c;d", "x;b;c", ";" * 30_000]
    actual = parse_to_tuples(
        spark,
        Dialect(quote=quote),
        [*corrupt_lines, ";;", '1;"b;"', "1; b ;\\"],
        "a int, b string, c string",
    )
    expected_quoted = (None, None, None, False) if quote else (1, '"b', '"', True)
    expected_remaining = [
        (None, None, None, True),
        expected_quoted,
        (1, " b ", "\\", True),
    ]
    assert (
        actual == [(None, None, None, False)] * len(corrupt_lines) + expected_remaining
    )


@pytest.mark.parametrize(
    "options", [{"delimiter": ""}, {"quote": ";"}, {"quote": "''"}, {"lossless": True}]
)
def test_rejects_ambiguous_dialect(options):
    with pytest.raises(ValueError, match="dialect"):
        Dialect(**options)


def test_plain_record_skips_per_field_escaping(spark, monkeypatch):
    monkeypatch.setattr(
        Dialect, "_written", lambda dialect, text: raise_error(text).cast("string")
    )
    df = create_literal_df(spark, [("1,5", None, "é b")], SCHEMA)
    record = Dialect(quote='"', lossless=True).record(
        [col(name) for name in df.columns]
    )
    assert to_multiset(df.select(record)) == {("1,5;;é b",): 1}
