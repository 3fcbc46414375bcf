"""Check sparse products against dense ones, and alignments against a reference built on the upstream tokenizers."""

import os
import re
from collections import Counter
from dataclasses import replace
from functools import cache
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brokerbook.llm import queries, sparse
from brokerbook.llm.arrays import sizes_to_offsets
from brokerbook.llm.documents import read_table
from brokerbook.llm.sparse import CsrMatrix
from brokerbook.llm.token_alignment import (
    LINK_DTYPE,
    LinkRule,
    align_tokens,
    count_links,
    score_links,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key

FRAGMENTS = [
    *" \n\t\x00▁'.1aé日😀",
    "  ",
    "'ll",
    "the",
    "ization",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]
SUMMARY_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256))


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    bpe_tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_TOKENIZER_FILE)
    )


def plain_tokens(text):
    """Return the ``(id, start byte, end byte)`` of each token, for both tokenizers."""
    bpe_tokenizer, sp_tokenizer = libraries()

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    a = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    b = sp_tokenizer.encode(text or "")
    tokenizations = [
        (
            a.ids,
            [
                token.translate(CODEPOINT_TO_BYTE).encode("latin-1")
                for token in a.tokens
            ],
        ),
        (b, [piece_to_bytes(sp_tokenizer.id_to_piece(id_)) for id_ in b]),
    ]
    if not text or any(
        b"".join(token_bytes) != f" {text}".encode() for _, token_bytes in tokenizations
    ):
        return [], []
    return [
        list(
            zip(
                ids,
                accumulate(map(len, token_bytes), initial=0),
                accumulate(map(len, token_bytes)),
            )
        )
        for ids, token_bytes in tokenizations
    ]


def reference_groups(a, b):
    """Return each alignment group's token indices in both tokenizations."""
    boundaries = sorted({end for _, _, end in a} & {end for _, _, end in b})
    groups = [([], []) for _ in boundaries]
    for side, tokens in enumerate((a, b)):
        for token_index, group_index in enumerate(
            np.searchsorted(boundaries, [end for _, _, end in tokens])
        ):
            groups[group_index][side].append(token_index)
    return groups


def reference_links(a, b, rule):
    if rule is LinkRule.GROUP:
        return [
            (*pair, 1) for group in reference_groups(a, b) for pair in product(*group)
        ]
    pairs = list(product(range(len(a)), range(len(b))))
    if rule is LinkRule.END:
        return [(i, j, 1) for i, j in pairs if a[i][2] == b[j][2]]
    overlaps = [(i, j, min(a[i][2], b[j][2]) - max(a[i][1], b[j][1])) for i, j in pairs]
    return [link for link in overlaps if link[2] > 0]


def reference_summaries(texts):
    """Yield the ``SUMMARY_COLUMNS`` values and the serialized groups for each text."""
    alignments = [(a, b, reference_groups(a, b)) for a, b in map(plain_tokens, texts)]
    pairs_per_text = [
        [(a[left[-1]][0], b[right[-1]][0]) for left, right in groups]
        for a, b, groups in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_text for pair in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def format_ids(tokens, indices):
        return ",".join(str(tokens[index][0]) for index in indices)

    for (a, b, groups), pairs in zip(alignments, pairs_per_text):
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in pairs)
        serialized = ";".join(
            f"{format_ids(a, left)}|{format_ids(b, right)}" for left, right in groups
        )
        yield len(a), len(b), len(groups), len(pairs), n_best, sum(
            map(counts.get, pairs)
        ), serialized


@pytest.fixture(scope="module")
def aligner():
    return queries.load_production_aligner()


@pytest.mark.parametrize(
    "shape", [(30, 20, 25), (1, 1, 1), (0, 3, 2), (3, 0, 2), (3, 2, 0)]
)
def test_sparse_product_matches_dense_product(shape):
    def to_csr(dense):
        rows, columns = np.nonzero(dense)
        return CsrMatrix(
            sizes_to_offsets((dense != 0).sum(axis=1)),
            columns,
            dense[rows, columns],
            dense.shape[1],
        )

    n_rows, n_inner, n_cols = shape
    a, b = (
        np.maximum(np.random.default_rng(n).integers(-9, 4, (n, n_inner)), 0)
        for n in (n_rows, n_cols)
    )
    with patch.object(sparse, "BLOCK_PRODUCTS", 40):
        actual = to_csr(a) @ to_csr(b).transposed()
        expected = to_csr(a @ b.T)
    assert all(
        np.array_equal(value, vars(expected)[name])
        for name, value in vars(actual).items()
    )


@pytest.mark.parametrize("rule", LinkRule, ids=lambda rule: rule.name)
@settings(database=None, deadline=None, max_examples=120)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_links_match_brute_force(aligner, rule, texts):
    *_, links, _ = replace(aligner, rule=rule)(pa.array(texts))
    actual = [
        np.frombuffer(packed, LINK_DTYPE).tolist() for packed in links.to_pylist()
    ]
    assert actual == [reference_links(*plain_tokens(text), rule) for text in texts]


@pytest.mark.parametrize("max_shipped", [0, 1_000_000], ids=["joined", "shipped"])
def test_aligns_and_scores_edge_case_rows(spark, max_shipped):
    aligner = queries.load_production_aligner()
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "a ▁ b",
        "a  <|endoftext|> <s> b",
        "unrealizable",
        "realizable",
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "n_a", "n_best", "pair"
    )
    aligned_df = align_tokens(documents_df, aligner)
    scored_df = score_links(
        aligned_df, count_links(aligned_df, aligner), aligner, max_shipped
    )
    assert to_multiset(scored_df, *SUMMARY_COLUMNS, "groups") == Counter(
        reference_summaries(texts)
    )
    assert_passed_through(scored_df, "pair")


def test_tied_pairs_all_count_as_best_and_unseen_pairs_score_zero(spark):
    aligner = queries.load_production_aligner()
    aligned_df = align_tokens(
        make_documents(spark, ["17", "27", "37 37", "18", "28"]), aligner
    )
    scored_df = score_links(aligned_df, count_links(aligned_df, aligner), aligner)
    assert collect_by_key(scored_df, "text", "n_best") == {
        "17": 0,
        "27": 0,
        "37 37": 2,
        "18": 1,
        "28": 1,
    }
    empty_counts = count_links(aligned_df.limit(0), aligner)
    assert to_multiset(
        score_links(aligned_df, empty_counts, aligner), "n_best", "count_sum"
    ) == {(0, 0): 5}
    assert score_links(aligned_df.limit(0), empty_counts, aligner).collect() == []


def test_query_matches_reference_implementation(spark, corpus_dir):
    texts = collect_by_key(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    summaries = reference_summaries(texts.values())
    expected = [
        (*counts, serialized and sha256(serialized.encode()).hexdigest())
        for *counts, serialized in summaries
    ]
    actual = collect_by_key(
        queries.token_alignment(spark, corpus_dir),
        "doc_id",
        *SUMMARY_COLUMNS,
        "groups_sha256",
    )
    assert actual == dict(zip(texts, expected))
