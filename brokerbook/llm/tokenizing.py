"""A common interface for different tokenizer families that exposes the byte span of each token."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from sentencepiece import SentencePieceProcessor

from brokerbook.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    owners,
    to_list_array,
    to_numpy,
)
from brokerbook.llm.bpe import TOKEN_ID_DTYPE, TextEncoder
from brokerbook.llm.bpe_vocabulary import Vocabulary, bytes_to_vocab_entry

# The character that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, with their ``sizes`` in bytes. The tokens of text ``i`` start at ``bounds[i]``.

    ``faithful`` flags the non-empty texts that round-trip: their tokens decode to the text with a leading space.
    """

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    faithful: np.ndarray

    @cached_property
    def edges(self) -> np.ndarray:
        """The start byte offset of each token in the concatenated texts, followed by the end offset of the last."""
        return sizes_to_offsets(self.sizes)

    def only(self, text_mask: np.ndarray) -> Tokens:
        """Return a copy in which the texts excluded by ``text_mask`` have no tokens."""
        token_mask = text_mask[owners(self.bounds)]
        return Tokens(
            self.ids[token_mask],
            self.sizes[token_mask],
            sizes_to_offsets(np.diff(self.bounds) * text_mask),
            self.faithful,
        )


class Tokenizer(ABC):
    """Base tokenizer. Encodes each text with a leading space and treats special token strings as plain text."""

    def __init__(self, token_bytes: list[bytes]):
        self.size = len(token_bytes)
        self._spellings = pa.array(token_bytes, pa.binary())

    def tokenize(self, texts: pa.Array) -> Tokens:
        """Tokenize a column of texts, treating nulls as empty strings."""
        texts = texts.fill_null("").cast(pa.string())
        prefixed_texts = pc.binary_join_element_wise("", texts, " ")
        ids, bounds = self._encode(texts, prefixed_texts)
        token_bytes = self._spellings.take(ids)
        round_trips = pc.equal(
            pc.binary_join(to_list_array(token_bytes, bounds), b""),
            prefixed_texts.cast(pa.binary()),
        )
        is_valid = to_numpy(pc.and_(round_trips, pc.not_equal(texts, "")))
        return Tokens(ids, pc.binary_length(token_bytes).to_numpy(), bounds, is_valid)

    @abstractmethod
    def _encode(
        self, texts: pa.Array, prefixed_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``prefixed_texts`` is ``texts`` with a leading space."""


class ByteTokenizer(Tokenizer):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path):
        vocabulary = Vocabulary(path)
        super().__init__(vocabulary.spellings())
        self._encoder = _NativeBpeEncoder(
            vocabulary, tokenizers.Tokenizer.from_file(str(path)).model
        )

    def _encode(
        self, texts: pa.Array, prefixed_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        return from_binary_array(self._encoder.encode(prefixed_texts), TOKEN_ID_DTYPE)


class _NativeBpeEncoder(TextEncoder):
    """Inherits pre-tokenization and word caching, but delegates cache misses to the faster ``tokenizers`` model."""

    def __init__(self, vocabulary: Vocabulary, model: tokenizers.models.BPE):
        super().__init__(vocabulary, special_tokens=False)
        self._model = model

    def encode_words(self, words: Sequence[bytes]) -> list[list[int]]:
        return [
            [token.id for token in self._model.tokenize(bytes_to_vocab_entry(word))]
            for word in words
        ]


class PieceTokenizer(Tokenizer):
    """A SentencePiece tokenizer whose model adds the leading space itself. The model is serialized with the task."""

    def __init__(self, path: str | Path):
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        super().__init__(
            [
                self._spelling(token_id)
                for token_id in range(self._model.get_piece_size())
            ]
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self._model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    def _encode(
        self, texts: pa.Array, prefixed_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._model.encode(to_numpy(texts).tolist(), num_threads=1)
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), sizes_to_offsets([len(ids) for ids in encoded])
