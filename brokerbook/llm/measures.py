"""Count and ratio features that describe the writing style of a line or a text."""

from __future__ import annotations

import string

import numpy as np

from brokerbook.llm.arrays import GOLDEN_GAMMA, is_in, run_start_mask, totals
from brokerbook.llm.words import (
    COMMON_WORDS,
    Words,
    hash_spans,
    hash_windows,
    hash_words,
)

CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
    "other_marks": b"+/=@[\\]^_`{}~",
    # UTF-8 continuation bytes.
    "continuations": bytes(range(0x80, 0xC0)),
}
REPEAT_WINDOW = 3

_BYTE_TO_KIND = bytes(
    next(
        (
            kind
            for kind, kind_bytes in enumerate(CHARACTER_KINDS.values(), 1)
            if byte in kind_bytes
        ),
        0,
    )
    for byte in range(256)
)
_COMMON_HASHES = hash_words(COMMON_WORDS)

Counts = dict[str, np.ndarray]


def compute_line_counts(words: Words) -> Counts:
    """Compute per-line counts that can be summed into per-text counts.

    ``repeat_words`` counts the words covered by a trigram that occurs more than once in the text. ``dup_lines`` is 1
    for a line that has at least one word and duplicates an earlier line of the same text.
    """
    lines = words.lines
    counts = _count_character_kinds(words)
    n_words = np.diff(lines.word_bounds)
    _, first_seen = np.unique(
        _salt_hashes_by_text(
            lines.owners, hash_spans(words.raw, lines.starts, lines.ends)
        ),
        return_index=True,
    )
    is_duplicate = n_words > 0
    is_duplicate[first_seen] = False
    return counts | {
        "words": n_words,
        "lines": n_words > 0,
        "dup_lines": is_duplicate,
        "word_chars": totals(words.ends - words.starts, lines.word_bounds)
        - counts["continuations"],
        "common_words": totals(is_in(words.hashes, _COMMON_HASHES), lines.word_bounds),
        "repeat_words": totals(_repeated_window_mask(words), lines.word_bounds),
    }


def text_counts(words: Words, line_counts: Counts) -> Counts:
    """Sum the line counts for each text."""
    return {
        name: totals(values, words.lines.bounds) for name, values in line_counts.items()
    }


def style(counts: Counts) -> dict[str, np.ndarray]:
    """Compute length-normalized ratios between 0 and 1 from either line or text counts."""
    n_words = np.maximum(counts["words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    per_word_features = (
        "symbols",
        "stops",
        "commas",
        "exclamations",
        "other_marks",
        "common_words",
        "repeat_words",
    )
    ratios = {name: counts[name] / n_words for name in per_word_features} | {
        "capitals": counts["capitals"] / n_chars,
        "digits": counts["digits"] / n_chars,
        "word_length": n_chars / n_words / 15,
        "dup_lines": counts["dup_lines"] / np.maximum(counts["lines"], 1),
    }
    return {name: np.minimum(values, 1) for name, values in ratios.items()}


def _count_character_kinds(words: Words) -> Counts:
    kinds = np.frombuffer(words.raw.translate(_BYTE_TO_KIND), np.uint8)
    positions = np.flatnonzero(kinds != 0)
    kinds, bounds = kinds[positions], np.searchsorted(positions, words.lines.offsets)
    return {
        name: totals(kinds == kind, bounds)
        for kind, name in enumerate(CHARACTER_KINDS, 1)
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    # A window that spans two texts is salted with both text indices, so it never matches another window.
    window_hashes = hash_windows(
        _salt_hashes_by_text(words.owners, words.hashes), REPEAT_WINDOW
    )
    sorted_hashes = np.sort(window_hashes)
    repeat_starts = np.flatnonzero(
        is_in(window_hashes, sorted_hashes[~run_start_mask(sorted_hashes)])
    )
    mask = np.zeros(len(words.hashes), bool)
    mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _salt_hashes_by_text(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index, so that they match only within the same text."""
    return hashes ^ (text_indices.view(np.uint64) * GOLDEN_GAMMA)
