"""Vectorized word and line splitting and hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from brokerbook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    owners,
    to_numpy,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Stopwords: the most common articles, prepositions, conjunctions and auxiliaries in English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an and are as at be by for from has have in is it not of on or that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du elle en est et il la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: str = "") -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


class Words:
    """The words in a column of texts, stored as spans of a single buffer. Null texts are treated as empty.

    ``raw`` holds the UTF-8 texts, each followed by a line feed and passed through ``translation``, a byte table
    or a length-preserving function. Text ``i`` starts at byte ``offsets[i]``, and its words span
    ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        translation: bytes | Callable[[bytes], bytes] | None = None,
    ):
        encoded = to_numpy(texts.cast(pa.large_binary()).fill_null(b""))
        self.original = b"\n".join([*encoded, b""])
        self.raw = (
            translation(self.original)
            if callable(translation)
            else self.original.translate(translation)
        )
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = sizes_to_offsets([len(text) + 1 for text in encoded])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.raw, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.bounds)

    @cached_property
    def lines(self) -> Lines:
        """The texts split at line feeds."""
        return Lines(self)


class Lines:
    """The lines in a batch of texts. Every text has at least one line, which may be empty.

    Line ``i`` starts at byte ``offsets[i]`` and word ``word_bounds[i]``; text ``j`` starts at line ``bounds[j]``.
    """

    def __init__(self, words: Words):
        self.ends = np.flatnonzero(words.data == 0x0A)
        self.offsets = np.concatenate(([0], self.ends + 1))
        self.starts = self.offsets[:-1]
        self.word_bounds = np.searchsorted(words.starts, self.offsets)
        self.bounds = np.searchsorted(self.starts, words.offsets)
        self.owners = owners(self.bounds)


def hash_spans(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash buffer spans to 64 bits, vectorized in 8-byte steps. Spans over 32 bytes are hashed individually."""
    sizes = ends - starts
    uint64_view = np.ndarray(len(buffer) + 1, "<u8", buffer + bytes(8), strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    pending_idx = np.flatnonzero(sizes > 8)
    for offset in (8, 16, 24):
        remaining = sizes[pending_idx] - offset
        hashes[pending_idx] = mix64(
            hashes[pending_idx]
            ^ (
                uint64_view[starts[pending_idx] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending_idx = pending_idx[remaining > 8]
    spans = zip(starts[pending_idx].tolist(), ends[pending_idx].tolist())
    hashes[pending_idx] = np.fromiter(
        (xxh3_64_intdigest(buffer[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash the given words the same way as :class:`Words`."""
    return Words(pa.array([" ".join(words)])).hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows]
    for offset in range(1, width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
        )
    return mix64(window_hashes)
