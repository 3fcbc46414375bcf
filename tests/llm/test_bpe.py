"""Tests that BPE encoding and decoding match the ``tokenizers`` library exactly."""

import os
import random
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brokerbook.llm import queries
from brokerbook.llm.bpe import (
    TextEncoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from brokerbook.llm.bpe_vocabulary import Vocabulary, WordEncoder
from brokerbook.llm.documents import read_table
from brokerbook.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u3000'!.1²aSé日😀\u088f",
    "'s",
    "'ll",
    "'re",
    "s",
    "l",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_to_packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(database=None, deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_library_for_arbitrary_texts(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_to_packed_ids(library, text) for text in texts
    ]


def test_token_pair_is_compatible_iff_merging_its_bytes_reproduces_it(vocabulary):
    word_encoder = WordEncoder(vocabulary)
    token_bytes = vocabulary.spellings()
    rng = random.Random(1)
    run_token_ids = [
        id_ for token, id_ in vocabulary.ids.items() if set(token) <= set(b"-=a")
    ]
    pairs = [
        [rng.randrange(limit), rng.randrange(limit)]
        for limit in (1_000, 50_000)
        for _ in range(3_000)
    ]
    pairs += [[left, right] for left in run_token_ids for right in run_token_ids]
    expected = [
        word_encoder.merge(token_bytes[left] + token_bytes[right]) == [left, right]
        for left, right in pairs
    ]
    assert word_encoder.compatible(*np.array(pairs).T).tolist() == expected


def test_falls_back_to_merge_only_for_rejected_proposals(vocabulary):
    words = [b" the", b" tokenization", b" thereingerble"]
    encoder = WordEncoder(vocabulary)
    rejected_words = [
        word for word in words if encoder.propose(word) != encoder.merge(word)
    ]
    with patch.object(
        WordEncoder, "merge", autospec=True, side_effect=WordEncoder.merge
    ) as merge_spy:
        TextEncoder(vocabulary).encode_words(words)
    assert (
        [call.args[1] for call in merge_spy.call_args_list]
        == rejected_words
        == words[2:]
    )


def in_two_steps(documents, vocabulary):
    return decode_tokens(encode_texts(documents, vocabulary), vocabulary)


@pytest.mark.parametrize("round_trip", [in_two_steps, encode_and_decode])
def test_round_trips_edge_case_rows(spark, vocabulary, library, round_trip):
    texts = [*EDGE_CASE_TEXTS, "x", "a  <|endoftext|> b"]
    documents = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "token_ids", "ids"
    )
    decoded = round_trip(documents, vocabulary)
    assert sorted(to_multiset(decoded, "token_ids", "decoded").elements()) == sorted(
        (encode_to_packed_ids(library, text), text or "") for text in texts
    )
    assert_passed_through(decoded, "ids")
    assert round_trip(documents.limit(0), vocabulary).collect() == []


def test_decoding_matches_library_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(100, 256), 50_256, 50_257, 2**32 - 1], k=n % 9)
        for n in range(300)
    ]
    rows = [
        (n, np.array(ids, "<u4").tobytes() if n else None)
        for n, ids in enumerate(id_sequences)
    ]
    decoded = collect_by_key(
        decode_tokens(
            create_literal_df(spark, rows, "n int, token_ids binary"), vocabulary
        ),
        "n",
        "decoded",
    )
    assert decoded == {
        n: library.decode(ids, skip_special_tokens=False)
        for n, ids in enumerate(id_sequences)
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_digests_match_library(spark, corpus_dir, library):
    def compute_digests(text):
        ids = encode_to_packed_ids(library, text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    texts = collect_by_key(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    actual = collect_by_key(
        queries.bpe_round_trip(spark, corpus_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {doc_id: compute_digests(text) for doc_id, text in texts.items()}
