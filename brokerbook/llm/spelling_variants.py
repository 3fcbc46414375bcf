"""Group spelling variants under their canonical form using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word's letter multiset is encoded as a binary vector with one dimension for "the k-th occurrence of letter c". An
insertion or deletion flips one bit and a substitution flips two, so words one edit apart are within Hamming distance
two. The dimensions are hashed into parts, and each choice of two parts to omit gives an exact signature of the rest.
Words one edit apart share at least one signature, so an equi-join on signatures finds every pair. Candidates are then
verified by edit distance.

Letter multisets cannot distinguish anagrams, whose number grows far faster than that of true variants. Each signature
therefore also hashes the letters before and after a segment of the word, once for each segment that could contain
the edit. The initial segments are the word's two halves. Segments of a hot signature are halved again, without any
loss of recall.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from brokerbook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    owners,
    run_start_mask,
    to_list_array,
    to_numpy,
)
from brokerbook.llm.batches import apply_arrow_udf, expand_struct
from brokerbook.operators.chains import resolve_chains
from brokerbook.operators.keyed import lookup
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import Materializer, materialize, work_area

# ASCII letters and the upper quarter of Latin-1.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

# Edit distance takes quadratic time, so longer segments that share a signature are split further before verification.
MAX_SEGMENT_LENGTH = 1_024

_ENTRY_COLUMNS = ("word", "n", "length", "shortened")


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme with ``parts`` parts. A signature shared by more than ``crowded_above`` words is split.

    Both settings affect only performance, never the result. Single-letter segments are not split, because the
    alphabet size bounds the number of words that share their signature.
    """

    parts: int = 4
    crowded_above: int = 256

    def __post_init__(self):
        if self.parts < 3 or self.crowded_above < 1:
            raise ValueError(
                "signatures need at least three parts, and room for one word"
            )

    def signatures(self, words: DataFrame) -> DataFrame:
        """Return one row per signature of each ``word``, with its count ``n``.

        Signatures include the ``length`` of a pair's shorter word, so each word is also emitted as ``shortened`` to
        join with words one letter shorter. It differs from those by one bit, so it needs only enough signatures to
        omit each part once.
        """
        signature_specs = [
            (omitted_parts, 0) for omitted_parts in combinations(range(self.parts), 2)
        ]
        pair_starts = {min(part, self.parts - 2) for part in range(0, self.parts, 2)}
        signature_specs += [((start, start + 1), 1) for start in sorted(pair_starts)]

        def build_entry(omitted_parts: tuple[int, int], shortened: int) -> Column:
            length = col("letters") - shortened
            included_parts = (
                col("parts")[part]
                for part in range(self.parts)
                if part not in omitted_parts
            )
            signature = xxhash64(*map(lit, omitted_parts), length, *included_parts)
            return struct(
                signature.alias("signature"),
                length.alias("length"),
                lit(shortened).alias("shortened"),
            )

        hashed = expand_struct(
            words,
            apply_arrow_udf(
                self._part_hashes, "parts array<long>, letters int", "word"
            ),
        )
        return hashed.select(
            "word",
            "n",
            inline(array(*(build_entry(*spec) for spec in signature_specs))),
        )

    def _part_hashes(self, column: pa.Array) -> list:
        """Return the hash of each part of each word's binary vector, and each word's length."""
        words = to_numpy(column)
        offsets = sizes_to_offsets([len(word) for word in words])
        word_idx = owners(offsets)
        letters = np.sort(
            word_idx << 21 | np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        )
        positions = np.arange(len(letters))
        occurrence_idx = positions - np.maximum.accumulate(
            positions * run_start_mask(letters)
        )
        dimensions = mix64(
            ((occurrence_idx + 1) << 21 | letters & 0x1FFFFF).view(np.uint64)
        )
        part_hashes = np.zeros(len(words) * self.parts, np.uint64)
        np.add.at(
            part_hashes,
            word_idx * self.parts + (dimensions >> 32).view(np.int64) % self.parts,
            dimensions,
        )
        return [
            to_list_array(
                part_hashes.view(np.int64), np.arange(len(words) + 1) * self.parts
            ),
            np.diff(offsets),
        ]


def extract_words(documents: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of letters in the full ``text``, with A-Z lowercased.

    Null or empty text produces no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select(
        "doc_id", explode(regexp_extract_all(lowercased, lit(pattern), 0)).alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences, and its count ``n``."""
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.where(col("n") >= min_count)


def group_variants(
    words: DataFrame, min_frequency_ratio: float = 2, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each input ``word`` with count ``n``.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point. A word's form is
    its most frequent neighbour, provided that it is at least ``min_frequency_ratio`` times as frequent. Ties are
    broken by code-point order. The root is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed, and null words and words without a positive count are dropped. Words are
    never truncated, empty input gives an empty result, and other columns are ignored.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or following forms would not end"
        )
    with work_area(words.sparkSession) as materializer:
        words = materializer(
            words.groupBy("word")
            .agg(F.sum("n").alias("n"))
            .where("word IS NOT NULL AND n > 0")
        )
        both_directions = array(
            *(struct(f"{src}.*", col(dst).alias("near")) for src, dst in ("ab", "ba"))
        )
        neighbours = find_near_pairs(words, scheme, materializer).select(
            inline(both_directions)
        )
        most_frequent = F.min(
            struct((-col("near.n")).alias("rank"), "near.word", "near.n")
        )
        summary = neighbours.groupBy("word", "n").agg(
            count("*").alias("n_near"), most_frequent.alias("best")
        )
        form = when(col("best.n") >= min_frequency_ratio * col("n"), col("best"))
        forms = materializer(
            summary.select(
                "word", "n_near", form["word"].alias("form"), form["n"].alias("form_n")
            )
        )

        roots = resolve_chains(
            forms.where("form IS NOT NULL").selectExpr("word AS node", "form AS target")
        )
        joined = lookup(
            lookup(words, forms.hint("merge"), ["word"]),
            roots.hint("merge"),
            {"node": "word"},
        )
        root = coalesce("chain_end", "word")
        n_near = zeroifnull("n_near")
        return materialize(
            joined.select(
                "word",
                "form",
                root.alias("root"),
                "n",
                n_near.alias("n_near"),
                "form_n",
            )
        )


def find_near_pairs(
    words: DataFrame, scheme: PartEnum, materializer: Materializer
) -> DataFrame:
    """Return each pair at edit distance 1 once, as structs ``a`` and ``b`` of ``word`` and ``n``. Words must be unique."""
    entries = _split_segments(
        scheme.signatures(words).withColumns({"start": lit(0), "end": col("length")})
    )
    max_group_size = when(expr("end - start") > MAX_SEGMENT_LENGTH, 1).otherwise(
        scheme.crowded_above
    )
    within_limit_dfs = []
    while True:
        group_sizes = (
            entries.where("end - start > 1")
            .groupBy("signature", max_group_size.alias("room"))
            .count()
        )
        hot_signatures = materializer(
            group_sizes.where("count > room").select("signature")
        )
        if not hot_signatures.count():
            return _verified(union_by_name([*within_limit_dfs, entries]))
        within_limit_dfs.append(
            lookup(entries, hot_signatures, ["signature"], "left_anti")
        )
        entries = materializer(
            _split_segments(lookup(entries, hot_signatures, ["signature"], "left_semi"))
        )


def _split_segments(entries: DataFrame) -> DataFrame:
    """Emit one entry per half of each segment, hashing the letters outside that half into the signature."""
    midpoint = "shiftright(start + end, 1)"
    halves = entries.selectExpr(
        "signature",
        *_ENTRY_COLUMNS,
        f"stack(2, start, {midpoint}, {midpoint}, end) AS (start, end)",
    )
    refined_signature = expr(
        "xxhash64(signature, start, end, left(word, start), right(word, length - end))"
    )
    return halves.withColumn("signature", refined_signature)


def _verified(entries: DataFrame) -> DataFrame:
    """Self-join on signature and return the pairs at edit distance 1. Both sides of the join reuse the same shuffle.

    The hint forces a sort-merge join. Spark estimates the size of the entries from the compressed source words, and
    would otherwise broadcast hundreds of times that amount.
    """
    segments = entries.selectExpr(
        "signature",
        "word",
        "n",
        "shortened",
        "start + 1 AS first",
        "end - start AS width",
    )
    a_span, b_span = (f"{side}.first, {side}.width + {side}.shortened" for side in "ab")
    join_condition = f"""
        a.signature = b.signature AND (a.shortened < b.shortened OR a.shortened + b.shortened = 0 AND a.word < b.word)
        AND levenshtein(substring(a.word, {a_span}), substring(b.word, {b_span}), 1) = 1
        AND overlay(a.word, '', {a_span}) = overlay(b.word, '', {b_span})
    """
    pairs = segments.alias("a").join(
        segments.hint("merge").alias("b"), expr(join_condition)
    )
    return pairs.selectExpr(
        "struct(a.word, a.n) AS a", "struct(b.word, b.n) AS b"
    ).distinct()
