"""Queries that run each corpus operator with its production settings on the full tables in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size, when

from brokerbook.llm import mixing
from brokerbook.llm.bpe import encode_and_decode
from brokerbook.llm.bpe_vocabulary import Vocabulary
from brokerbook.llm.cotraining import fit_quality_model, score_quality
from brokerbook.llm.documents import read_table
from brokerbook.llm.language import fit_prototypes, identify_language
from brokerbook.llm.learning import in_fold
from brokerbook.llm.line_dedup import remove_duplicate_lines
from brokerbook.llm.line_quality import (
    DEFAULT_LINE_MODEL,
    fit_line_model,
    evaluate_documents,
)
from brokerbook.llm.main_text import extract_main_text
from brokerbook.llm.near_dedup import MinHash, find_near_duplicate_groups
from brokerbook.llm.sharding import ShardLayout, assign_slots
from brokerbook.llm.spelling_variants import count_words, group_variants, extract_words
from brokerbook.llm.spot_signatures import match_fingerprints
from brokerbook.llm.token_alignment import (
    Aligner,
    align_tokens,
    count_links,
    score_links,
)
from brokerbook.llm.tokenizing import ByteTokenizer, PieceTokenizer
from brokerbook.llm.toxicity import fit_toxicity, score_toxicity
from brokerbook.sources.filesystem import FileSystem
from brokerbook.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def load_production_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def load_production_aligner(folder: str | None = None) -> Aligner:
    """Load an aligner for the byte-level and SentencePiece tokenizers in ``folder``, linking tokens by end offset."""
    tokenizer_dir = Path(folder or os.environ["TOKENIZER_DIR"])
    return Aligner(
        ByteTokenizer(tokenizer_dir / TOKENIZER_FILE),
        PieceTokenizer(tokenizer_dir / PIECE_TOKENIZER_FILE),
    )


def get_sql(name: str) -> str:
    """Return the named DuckDB query, which reads from a ``documents`` view."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, content-line ratio and keep flag. The labels table is optional."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = DEFAULT_LINE_MODEL
    if FileSystem(spark, folder).exists(f"{folder}/labels.parquet"):
        model = fit_line_model(documents, read_table(spark, folder, "labels"))
    return evaluate_documents(documents, model).drop("text", "content_lines")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text of each page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    scored = score_toxicity(
        documents,
        fit_toxicity(documents, read_table(spark, folder, "labels").where(~held_out)),
    )
    n_matches = size("terms").cast("long").alias("n_matches")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        n_matches,
        "n_quoted",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = encode_and_decode(
        read_table(spark, folder, "documents"), load_production_vocabulary()
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    document_stats = mixing.measure_documents(read_table(spark, folder, "documents"))
    plan = mixing.plan_mix(
        document_stats, mixing.cycling_weights(SOURCE_WEIGHTS), [MIX_BUDGET]
    )
    return mixing.build_mix_report(document_stats, plan, MIX_BUDGET)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_language(
        documents, fit_prototypes(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a class of documents with matching spot signatures."""
    return match_fingerprints(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality per view and overall, holding out the labels of one of five folds from training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    scored = score_quality(
        documents,
        fit_quality_model(
            documents, read_table(spark, folder, "labels").where(~held_out)
        ),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "kept",
        "text_score",
        "page_score",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and return each document's text and number of removed lines."""
    deduplicated = remove_duplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, based on four-word shingles, and its keep flag."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(width=4)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its canonical spelling."""
    return group_variants(
        count_words(extract_words(read_table(spark, folder, "documents")))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot with eight shards, and its shard after adding a ninth."""
    layout = ShardLayout.even(SHARDS)
    text = coalesce("text", lit("")).cast("binary")
    stat_columns = [
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    ]
    sharded = assign_slots(
        materialize(
            read_table(spark, folder, "documents").select("doc_id", *stat_columns)
        ),
        layout,
    )
    grown_shard = layout.grown().shard_of("doc_id").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers and return each document's token, group and link counts, with link frequency statistics."""
    aligner = load_production_aligner()
    aligned = align_tokens(
        read_table(spark, folder, "documents").select("doc_id", "text"), aligner
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    materialized = materialize(
        aligned.withColumn("groups_sha256", digest).drop("text", "groups", "links")
    )
    scored = score_links(materialized, count_links(materialized, aligner), aligner)
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return scored.select("doc_id", *count_columns, "groups_sha256", "n_overlaps")
