"""Speculative byte-level BPE that produces the same token ids as the ``tokenizers`` library.

Texts are pre-tokenized into words. For each word missing from the task's cache, greedy longest match proposes
tokens. All adjacent token pairs are then verified in one vectorized step, and only words with an incompatible pair
fall back to exact merging. Encoding and decoding each take a single pass with no shuffle.

Token ids use the training shard format: one binary value per text, packed as little-endian uint32.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from brokerbook.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    owners,
    sorted_distinct,
    to_binary_array,
    to_list_array,
    to_numpy,
)
from brokerbook.llm.batches import apply_arrow_udf, expand_struct
from brokerbook.llm.bpe_vocabulary import Vocabulary, WordEncoder

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 1 << 24

# Contraction suffixes, which are split off as separate words together with their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHUNK_BYTES = 1 << 20
_ENCODED_SCHEMA = "token_ids binary, n_tokens long"


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding the packed ``token_ids`` and the token count ``n_tokens``.

    No tokens are inserted, and there is no truncation or padding. Special tokens in the text map to their own ids.
    Null or empty text yields no tokens, words of any length are encoded exactly, and duplicate rows get identical
    results.
    """
    encode = partial(_encode, TextEncoder(vocabulary))
    return expand_struct(
        documents, apply_arrow_udf(encode, _ENCODED_SCHEMA, "text", limit=_CHUNK_BYTES)
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed ``token_ids``, including special tokens, into a ``decoded`` column.

    Null or empty input decodes to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return expand_struct(
        encoded_df,
        apply_arrow_udf(
            partial(_decode, _spellings(vocabulary)), "decoded string", "token_ids"
        ),
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode_texts` and :func:`decode_tokens` as one UDF, so each task needs only one Python worker."""
    encoder = TextEncoder(vocabulary)
    spellings = _spellings(vocabulary)

    def round_trip(texts: pa.Array) -> list:
        packed, token_counts = _encode(encoder, texts)
        return [packed, token_counts, *_decode(spellings, packed)]

    return expand_struct(
        documents,
        apply_arrow_udf(
            round_trip, f"{_ENCODED_SCHEMA}, decoded string", "text", limit=_CHUNK_BYTES
        ),
    )


class TextEncoder:
    """Encodes arrays of texts. Each task has its own instance, with a size-bounded word cache.

    With ``special_tokens=False``, special token strings are encoded as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, *, special_tokens: bool = True):
        self._vocabulary = vocabulary
        self._specials = vocabulary.special_ids if special_tokens else {}
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._known.nbytes + self._packed.nbytes > MAX_CACHE_BYTES:
            self._forget()
        words, offsets = self._splitter.split(to_numpy(texts.fill_null("")))
        # Cached words keep their dictionary indices, and new words are appended after them.
        dict_array = pa.concat_arrays([self._known, words]).dictionary_encode()
        num_cached = len(self._known)
        new_token_ids = self.encode_words(to_numpy(dict_array.dictionary[num_cached:]))
        self._known, self._packed = dict_array.dictionary, pa.concat_arrays(
            [self._packed, _pack_token_ids(new_token_ids)]
        )
        return pc.binary_join(
            to_list_array(self._packed.take(dict_array.indices[num_cached:]), offsets),
            b"",
        )

    def encode_words(self, words: Sequence[bytes]) -> list[list[int]]:
        """Propose tokens for each word, verify all pairs at once, and fall back to exact BPE for words that fail."""
        proposals = [self._words.propose(word) for word in words]
        ids = np.fromiter(chain.from_iterable(proposals), np.int64)
        word_indices = owners(
            sizes_to_offsets([len(proposal) for proposal in proposals])
        )
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        incompatible_starts = pair_starts[
            ~self._words.compatible(ids[pair_starts], ids[pair_starts + 1])
        ]
        for word_idx in sorted_distinct(word_indices[incompatible_starts]).tolist():
            proposals[word_idx] = self._words.merge(words[word_idx])
        return proposals

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(self._vocabulary)

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer([token.decode() for token in self._specials])

    def _forget(self) -> None:
        self._known = pa.array(list(self._specials), pa.large_binary())
        self._packed = _pack_token_ids([[id_] for id_ in self._specials.values()])


class PreTokenizer:
    """Splits texts into words. BPE merges never cross a word boundary.

    A word is a special token, a contraction, a run of whitespace, or a run of letters, of digits or of other
    characters with an optional leading space.
    """

    def __init__(self, special_tokens: Collection[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words as UTF-8 bytes, and the offsets that delimit each text's words."""
        joined = "".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        special_spans = [match.span() for match in self._special.finditer(joined)]
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[[*text_offsets, *chain.from_iterable(special_spans)]] = True

        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_word_start[last_whitespace] = True
        is_word_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_word_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_word_start[start + 1 : end], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        word_starts = np.flatnonzero(is_word_start)
        utf8_bytes = joined.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[word_starts]),
            pa.py_buffer(utf8_bytes),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
        return words, np.searchsorted(word_starts, text_offsets)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes depend on the Unicode version, so ``tokenizers`` is probed once per character and the result cached.
        """
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in sorted_distinct(code_points[classes == _UNKNOWN]).tolist():
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
            matches = (
                char_class
                for probe, char_class in probes
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes.take(code_points)


def _encode(encoder: TextEncoder, texts: pa.Array) -> list:
    packed = encoder.encode(texts)
    return [packed, pc.binary_length(packed).to_numpy() // TOKEN_ID_DTYPE.itemsize]


def _decode(spellings: pa.Array, packed: pa.Array) -> list:
    ids, offsets = from_binary_array(packed.fill_null(b""), TOKEN_ID_DTYPE)
    texts = pc.binary_join(
        to_list_array(spellings.take(np.minimum(ids, len(spellings) - 1)), offsets), b""
    )
    return [[text.decode(errors="replace") for text in to_numpy(texts)]]


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """Return the token bytes indexed by id, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.spellings(), b""])


def _pack_token_ids(ids_per_word: list[list[int]]) -> pa.Array:
    return to_binary_array(
        np.fromiter(chain.from_iterable(ids_per_word), TOKEN_ID_DTYPE),
        sizes_to_offsets([len(ids) for ids in ids_per_word]),
    )
