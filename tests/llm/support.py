"""Synthetic documents and helpers for the corpus tests."""

import random

import duckdb
from pyspark.sql.functions import lit

from brokerbook.llm.documents import SCHEMAS
from brokerbook.sources.literals import create_literal_df

SYLLABLES = "ba be di do fa gu ka le mi no pu ra si to vu ze".split()


def prose(seed, words=80, line_words=20):
    """Generate sentences of random pseudo-words interleaved with stop words."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "in", "was"])
        return "".join(rng.choices(SYLLABLES, k=3)) + ("." if position % 9 == 8 else "")

    tokens = [generate_word(position) for position in range(words)]
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, words, line_words)
    )


def junk(seed, words=80):
    """Generate low-quality text with one of three noise patterns, selected by the seed."""
    tokens = prose(seed, words).split()
    return ("!! ".join(tokens).upper(), " | ".join(tokens), "### ".join(tokens))[
        seed % 3
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "x",
    "a b c a b c a b c\na b c\n\na b c\r\na b c",
    "no\u00a0break\u2003space \x00 \x1c\x85 İstanbul ß 😀😀 日本語のテキスト",
    "#*$%&|<> 123",
    "y" * 70_000,
    prose("long", 120_000),
]


def make_documents(spark, rows):
    """Create a documents DataFrame from texts (with ids from 0) or ``(id, text[, lang[, source]])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        (*row, *(None, None, "en", "web")[len(row) :], len(row[1]) if row[1] else None)
        for row in tuples
    ]
    return create_literal_df(spark, records, SCHEMAS["documents"])


def make_labels(spark, labels):
    """Create a labels DataFrame from ``(id, value)`` pairs, using the value for both quality and toxicity."""
    return create_literal_df(
        spark, [(doc_id, value, value) for doc_id, value in labels], SCHEMAS["labels"]
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.name")))


def assert_passed_through(df, *names):
    assert {tuple(row) for row in df.select(*names, "`odd.name`").collect()} == {
        ("mine",) * (len(names) + 1)
    }


def open_corpus_database(folder):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    return conn
