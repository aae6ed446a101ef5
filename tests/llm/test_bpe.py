"""Tests that BPE encoding matches tiktoken's token IDs and that decoding restores the text."""

import sys
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import bpe
from daybook.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    random_text,
    with_edge_case_rows,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark):
    rng = Random(12)
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    texts = [random_text(rng, 200, "aeinrst'.  \n1äж医🩺") for _ in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 999 + "ha" * 5001 + "." * 777,
        random_text(rng, 20_000),
    ]
    docs = make_documents_df(spark, with_edge_case_rows(enumerate(texts)))
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    actual = collect_by_id(bpe.decode(bpe.encode(docs, ranks, slab_bytes=9000), ranks))
    assert collect_by_id(bpe.encode(docs, ranks, with_decoded=True)) == actual
    assert actual.pop(None) == actual[len(texts) - 1]
    assert actual == {
        doc_id: (reference_encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_pretokenization_matches_tiktoken_for_every_character(spark):
    """``'s`` stays one pre-token after a letter or digit, and splits at the apostrophe otherwise."""
    all_code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    characters = (
        regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", all_code_points) + "\ue000\uffff"
    )
    texts = [
        "'s".join(characters[i : i + 2000]) + "'s"
        for i in range(0, len(characters), 2000)
    ]
    ranks = SINGLE_BYTE_RANKS | {b"'s": 256}
    actual = collect_by_id(
        bpe.encode(make_documents_df(spark, enumerate(texts)), ranks, slab_bytes=50_000)
    )
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != (reference_encode(text),)
    ] == []


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=25), max_size=8),
)
@settings(deadline=None, max_examples=300)
def test_merges_match_tiktoken_for_any_rank_order(tokens, words):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    merger = bpe._BpeMerger([word.encode() for word in words], bpe._Vocabulary(ranks))
    assert merger.run().to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, words)
    )


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [[104, 105], None, [], [104, None], [256], [-1], [255]]
    encoded = make_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<long>"
    )
    decoded = collect_by_id(
        bpe.decode(encoded, SINGLE_BYTE_RANKS).select("doc_id", "decoded")
    )
    assert [decoded[doc_id][0] for doc_id in range(7)] == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), SINGLE_BYTE_RANKS), SINGLE_BYTE_RANKS
    ).isEmpty()
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(make_documents_df(spark, []), {b"a": 0})
