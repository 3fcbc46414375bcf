"""Language identification using hyperdimensional computing.

Each letter maps to a pseudorandom vector of +1 and -1, derived from a hash of its code point. An n-gram is encoded
by binding its letters: each vector is rotated by its position and the results are multiplied. A text profile is
the bundle (sum) of its n-gram vectors, and a language prototype is the bundle of its text profiles. The predicted
language is the prototype with the highest cosine similarity.

Model size is fixed regardless of script. Training shuffles one vector per task and language; prediction needs
no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from brokerbook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    owners,
    run_start_mask,
    to_numpy,
)
from brokerbook.llm.batches import (
    Columns,
    iter_batch_chunks,
    apply_arrow_udf,
    map_partitions,
    expand_struct,
)

UNDETERMINED = "und"

_TEXT_BATCH_SIZE = 128
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class VectorSpace:
    """An n-gram encoder with vector size ``dimensions`` (a multiple of 64) and n-gram length ``width`` (1 to 3)."""

    dimensions: int = 2048
    width: int = 3

    def __post_init__(self):
        if self.dimensions <= 0 or self.dimensions % 64 or not 1 <= self.width <= 3:
            raise ValueError(
                "dimensions must be a multiple of 64, and width between 1 and 3"
            )

    def bundle(
        self, texts: Sequence[str], groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return the sum of the text profiles in each group.

        Each n-gram is weighted by the square root of its frequency in the text, so common n-grams do not dominate.
        Weights are rounded to integers, which makes the sums independent of the order of addition.
        """
        alphabet, text_ids, ngrams, counts = self._count_grams(texts)
        ngram_ids, unique_ngrams = pd.factorize(ngrams)
        weights = np.rint(2 * np.sqrt(counts))
        letter_bits = self._letter_bits(alphabet)
        vectors = np.zeros((n_groups, self.dimensions))
        group_ids = groups[text_ids]
        batch_ids = ngram_ids // _NGRAM_BATCH_SIZE
        for batch_id, start in enumerate(
            range(0, len(unique_ngrams), _NGRAM_BATCH_SIZE)
        ):
            ngram_vectors = self._bind(
                letter_bits, unique_ngrams[start : start + _NGRAM_BATCH_SIZE]
            )
            in_batch = np.flatnonzero(batch_ids == batch_id)
            flat_indices = (
                group_ids[in_batch] * len(ngram_vectors) + ngram_ids[in_batch] - start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[in_batch], n_groups * len(ngram_vectors)
            ).reshape(n_groups, -1)
            active_groups = np.flatnonzero(weight_matrix.any(axis=1))
            vectors[active_groups] += (
                weight_matrix[active_groups].astype(np.float32) @ ngram_vectors
            )
        return vectors

    def _count_grams(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the alphabet and parallel arrays of text index, n-gram and count, skipping texts with no letters.

        Each n-gram is encoded as an integer whose digits are alphabet indices. Index 0 represents a run of
        characters that are neither letters nor marks.
        """
        padded = [f" {unicodedata.normalize('NFC', text).lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in unique_code_points.tolist()
            ]
        )
        is_word_char = (categories == "L") | (categories == "M")
        alphabet = np.append(ord(" "), unique_code_points[is_word_char])
        is_letter = np.append(False, categories[is_word_char] == "L")
        alphabet_index = np.zeros(unique_code_points[-1] + 1, np.int64)
        alphabet_index[alphabet] = np.arange(len(alphabet))
        char_ids = alphabet_index[code_points]
        offsets = sizes_to_offsets([len(text) for text in padded])

        keep_mask = (char_ids != 0) | run_start_mask(char_ids)
        keep_mask[offsets[:-1]] = True
        keep_mask &= np.repeat(
            np.logical_or.reduceat(is_letter[char_ids], offsets[:-1]), np.diff(offsets)
        )
        char_ids = char_ids[keep_mask]
        text_ids = owners(offsets)[keep_mask]
        n_windows = max(len(char_ids) - self.width + 1, 0)
        keys = text_ids[:n_windows]
        for position in range(self.width):
            keys = keys * len(alphabet) + char_ids[position : position + n_windows]
        keys, counts = np.unique(
            keys[text_ids[:n_windows] == text_ids[self.width - 1 :]], return_counts=True
        )
        return alphabet, *np.divmod(keys, len(alphabet) ** self.width), counts

    def _letter_bits(self, alphabet: np.ndarray) -> np.ndarray:
        """Return each letter's bit-packed vector, with eight dimensions per byte and a set bit representing -1."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        return (
            mix64(mix64(alphabet.astype(np.uint64))[:, None] + lanes * GOLDEN_GAMMA)
            .astype("<u8")
            .view(np.uint8)
        )

    def _bind(self, letter_bits: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the vector of each n-gram. Multiplication is XOR in the bit-packed representation."""
        bits = 0
        for position in range(self.width):
            ngrams, char_ids = np.divmod(ngrams, len(letter_bits))
            bits = bits ^ np.roll(letter_bits[char_ids], position, axis=1)
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes, with one row of ``vectors`` for each of the sorted ``languages``."""

    space: VectorSpace
    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(
    documents: DataFrame, space: VectorSpace = VectorSpace(), max_languages: int = 2_000
) -> Prototypes:
    """Fit one prototype per language from rows with a non-null ``lang`` and at least one letter in ``text``.

    Raises ``ValueError`` if ``lang`` has more than ``max_languages`` distinct values, since the column is then
    unlikely to contain language labels.
    """

    def bundle_partition(batches: Iterator[Columns]) -> Iterator[list]:
        sums = defaultdict(int)
        for texts, languages in iter_batch_chunks(batches):
            for start in range(0, len(texts), _TEXT_BATCH_SIZE):
                groups, batch_langs = pd.factorize(
                    to_numpy(languages.slice(start, _TEXT_BATCH_SIZE))
                )
                vectors = space.bundle(
                    to_numpy(texts.slice(start, _TEXT_BATCH_SIZE)),
                    groups,
                    len(batch_langs),
                )
                for lang, vector in zip(batch_langs, vectors.astype(np.int64)):
                    sums[lang] += vector
            _validate_language_count(sums, max_languages)
        yield from ([[lang], [vector]] for lang, vector in sums.items() if vector.any())

    partials_df = map_partitions(
        documents.select("text", "lang").dropna(),
        bundle_partition,
        "lang string, vector array<long>",
    )
    sums_df = (
        partials_df.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("col"))
    )
    prototypes_df = sums_df.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "col")))["col"]
    )
    rows = sorted(prototypes_df.limit(max_languages + 1).collect())
    _validate_language_count(rows, max_languages)
    vectors = np.array([vector for _, vector in rows], float).reshape(
        -1, space.dimensions
    )
    return Prototypes(space, tuple(lang for lang, _ in rows), vectors)


def identify_language(documents: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to the nearest prototype clipped to [0, 1].

    Predictions depend only on the full ``text``, so duplicate rows get identical results. Texts that are null or
    have no letters get ``und`` with score 0, as do all texts if there are no prototypes. Ties are broken
    alphabetically by language.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    prototype_norms = np.linalg.norm(prototypes.vectors, axis=1)

    def predict_batch(column: pa.Array) -> list:
        texts = to_numpy(column.fill_null(""))
        nearest = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for start in range(
            0, len(texts) if prototypes.languages else 0, _TEXT_BATCH_SIZE
        ):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            profiles = prototypes.space.bundle(batch, np.arange(len(batch)), len(batch))
            nonempty = np.flatnonzero(profiles.any(axis=1))
            profiles = profiles[nonempty]
            similarities = (
                profiles
                @ prototypes.vectors.T
                / np.outer(np.linalg.norm(profiles, axis=1), prototype_norms)
            )
            nearest[start + nonempty], scores[start + nonempty] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1)
        return [labels[nearest], np.clip(scores, 0, 1)]

    return expand_struct(
        documents,
        apply_arrow_udf(predict_batch, "lang_pred string, score double", "text"),
    )


def _validate_language_count(languages, limit: int) -> None:
    if len(languages) > limit:
        raise ValueError(
            f"lang has more than {limit} different values; raise max_languages if that is right"
        )
