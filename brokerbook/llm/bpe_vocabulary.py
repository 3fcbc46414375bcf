"""Byte-level BPE vocabulary and word encoding: greedy matching, pair verification and exact merging."""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

# In a vocabulary file, these bytes map to themselves and all others map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 256)
)
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
} | dict(zip(_PRINTABLE, _PRINTABLE))


def bytes_to_vocab_entry(token_bytes: bytes) -> str:
    """Convert token bytes to their string representation in a vocabulary file."""
    return token_bytes.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file.

    Files with settings that would change the output, such as a normaliser, are rejected.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_settings(config)
        token_to_id = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.ids = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): id_
            for token, id_ in token_to_id.items()
        }
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.size = 1 + max([*self.ids.values(), *self.special_ids.values()])
        # One row per merge, in rank order: (left id, right id, merged id).
        self.merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merges
            ]
        ).reshape(-1, 3)
        # Rank of the merge that produces each token; -1 for single-byte tokens.
        self.made_at = np.full(self.size, -1)
        self.made_at[self.merges[:, 2]] = ranks = np.arange(len(merges))
        in_order = (self.made_at[self.merges[:, :2]].max(axis=1) < ranks) & (
            self.made_at[self.merges[:, 2]] == ranks
        )
        if (
            not in_order.all()
            or not WordEncoder(self)
            .compatible(*self.merges[:, :2].T, before=ranks)
            .all()
        ):
            raise ValueError(
                "every token must be made by one merge, the one that BPE itself would end with"
            )

    def spellings(self) -> list[bytes]:
        """Return the token bytes indexed by id. Unused ids map to empty bytes."""
        id_to_token = {
            id_: token for token, id_ in (self.ids | self.special_ids).items()
        }
        return [id_to_token.get(id_, b"") for id_ in range(self.size)]


class WordEncoder:
    """Encodes words using lookup tables built once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._size = vocabulary.size
        self._byte_ids = [vocabulary.ids[bytes([byte])] for byte in range(256)]
        self._pairs = pd.Index(
            vocabulary.merges[:, 0] * self._size + vocabulary.merges[:, 1]
        )
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._products = vocabulary.merges[:, 2].tolist()
        reachable_ids = {*self._products, *self._byte_ids}
        tokens = {
            token: id_ for token, id_ in vocabulary.ids.items() if id_ in reachable_ids
        }
        self._prefixes = {
            token[:end]: -1 for token in tokens for end in range(2, len(token))
        } | tokens

    def propose(self, word: bytes) -> list[int]:
        """Tokenize by greedy longest match, a fast heuristic that agrees with BPE on most natural-language words."""
        ids, start, lookup = [], 0, self._prefixes.get
        while start < len(word):
            match_id = self._byte_ids[word[start]]
            match_end = start + 1
            for end in range(start + 2, len(word) + 1):
                candidate_id = lookup(word[start:end])
                if candidate_id is None:
                    break
                if candidate_id >= 0:
                    match_id, match_end = candidate_id, end
            ids.append(match_id)
            start = match_end
        return ids

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Check, for each token pair, whether BPE encodes its concatenated bytes as exactly those two tokens.

        A token sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible.
        The merges of both tokens are undone, latest first. A pair is incompatible if, at any step, the subtokens
        at the boundary have a merge that would have taken priority. Merges of rank ``before`` or later are ignored.
        """
        merges = self._vocabulary.merges
        token_ranks = self._vocabulary.made_at
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), len(merges)) if before is None else before
        while len(pair_indices):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_compatible[pair_indices[has_conflict]] = False
            is_active = ~has_conflict & (
                np.maximum(token_ranks[left], token_ranks[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = token_ranks[left] > token_ranks[right]
            # Rank ties go to the leftmost merge, hence the + 1.
            rank_limit = np.where(
                left_is_later, token_ranks[left], token_ranks[right] + 1
            )
            left = np.where(left_is_later, merges[token_ranks[left], 1], left)
            right = np.where(left_is_later, right, merges[token_ranks[right], 0])
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE in O(n log n): apply the lowest-ranked merge, leftmost first, until none remain."""
        ids = [self._byte_ids[byte] for byte in word]
        vocab_size = self._size
        get_rank = self._ranks.get
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        ranks = (get_rank(left * vocab_size + right) for left, right in pairwise(ids))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        # The sentinel id matches no merge. It marks both ends of the word and the positions vacated by merges.
        sentinel = -vocab_size * vocab_size
        ids.append(sentinel)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(ids[pos] * vocab_size + ids[right_pos]) != rank:
                continue
            ids[pos], ids[right_pos] = self._products[rank], sentinel
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            if (
                rank := get_rank(ids[prev_pos[pos]] * vocab_size + ids[pos])
            ) is not None:
                heappush(heap, (rank, prev_pos[pos]))
            if (rank := get_rank(ids[pos] * vocab_size + ids[successor])) is not None:
                heappush(heap, (rank, pos))
        return [id_ for id_ in ids if id_ != sentinel]


def _validate_settings(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
