"""Encoding with the word cache yields the same ids as tokenizing whole texts with the library."""

import json
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm.queries import (
    BYTE_TOKENIZER_FILE,
    PLAIN_WORD_PATTERN,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from daybook.llm.tokenizing import Encoder
from tests.llm.corpora import random_text

TEXT_FRAGMENTS = [
    *"a the Zed 7 42 . , ... ! 's 'll ' - é ß à É ÿ × ÷ Σ 医 🩺 < <|endoftext|>".split(),
    *"   \n\n\t\r\x0b\x1c\x85\xa0   　́\x00",
]


@cache
def definition_of(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def with_library(name: str) -> tuple[Encoder, Tokenizer]:
    encoder = Encoder(
        definition_of(name), name == WORD_TOKENIZER_FILE, PLAIN_WORD_PATTERN, 2000
    )
    return encoder, Tokenizer.from_str(definition_of(name))


def reference_encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=400)
def test_tokens_never_cross_split_boundaries(name, texts):
    encoder, tokenizer = with_library(name)
    assert encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == reference_encode(
        tokenizer, texts
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
def test_cache_respects_byte_limit_and_retains_frequent_words(name):
    random = Random(27)
    tokenizer_json = definition_of(name)
    encoder = Encoder(
        tokenizer_json, name == WORD_TOKENIZER_FILE, "[a-z]+", cache_bytes=20_000
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(30):
        texts = [
            f"frequent {random_text(random, 100)}",
            random_text(random, 50, "aeRST'.1ä"),
        ]
        assert encoder(pa.array(texts)).to_pylist() == reference_encode(
            tokenizer, texts
        )
        assert (
            encoder.cached_bytes <= 20_000 and "frequent" in encoder._words.to_pylist()
        )


def test_unsupported_pre_tokenizer_falls_back_to_whole_texts():
    config = json.loads(definition_of(BYTE_TOKENIZER_FILE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    texts = ["One, two.\nThree", ""]
    encoded = Encoder(tokenizer_json)(pa.array(texts)).to_pylist()
    assert encoded == reference_encode(Tokenizer.from_str(tokenizer_json), texts)
