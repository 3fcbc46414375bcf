"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables. All but the last
preserve their input columns, regardless of column names. Every stage handles texts of any length without
truncation, accepts null ids, sources and languages, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from brokerbook.llm import mixing
from brokerbook.llm.bpe import encode_and_decode
from brokerbook.llm.cotraining import fit_quality_model, score_quality
from brokerbook.llm.documents import read_table
from brokerbook.llm.line_dedup import remove_duplicate_lines
from brokerbook.llm.near_dedup import drop_near_duplicates
from brokerbook.llm.queries import (
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    load_production_vocabulary,
)
from brokerbook.llm.words import WORD_PATTERN
from brokerbook.session import build_session
from brokerbook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier. Duplicate rows are kept or dropped together.

    Texts with no words, including nulls, are always dropped. If there are no labels, nothing else is dropped.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _restore_columns(
        score_quality(
            _mask_passthrough_columns(docs, "text", "source", "lang"), model
        ).where("kept"),
        docs,
    )


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, update ``n_chars`` and drop documents that lose all their words.

    The first occurrence of a line, by document id, is kept. Null texts, empty texts and duplicate rows are preserved.
    """
    deduped_df = remove_duplicate_lines(
        _mask_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return _restore_columns(
        deduped_df.where(is_unchanged | col("text").rlike(WORD_PATTERN)).withColumn(
            "n_chars", n_chars
        ),
        docs,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and empty texts are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source approaches its target share of words.

    Null and empty texts count as zero words. Identical texts with different ids are sampled independently, while
    duplicate rows get the same outcome.
    """
    plan = mixing.plan_mix(
        mixing.measure_documents(docs),
        mixing.cycling_weights(SOURCE_WEIGHTS),
        [MIX_BUDGET],
    )
    return mixing.apply_mix(docs, plan, MIX_BUDGET)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into packed ``token_ids`` and flag whether they decode to its text.

    Null and empty texts produce no tokens.
    """
    decoded_df = encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), load_production_vocabulary()
    )
    round_trip = (col("decoded") == coalesce("text", lit(""))).alias("round_trip")
    return decoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the input and output folders given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a filtered, mixed table of token ids."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _mask_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Give all but the required columns positional names to avoid collisions with columns that an operator adds."""
    return docs.toDF(
        *(
            name if name in required_cols else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo :func:`_mask_passthrough_columns` and drop any columns added since."""
    return df.select(*df.columns[: len(docs.columns)]).toDF(*docs.columns)


if __name__ == "__main__":
    main()
