"""Token ids from the ``tokenizers`` library, inside a task, with a cache of encoded words."""

import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from daybook.llm import arrays

# The UTF-8 lead bytes of the white space beyond ASCII, and of the characters from À to ÿ.
_BLANK_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_LATIN_LEAD = 0xC3
# Words of Latin letters, which the byte-level pattern leaves whole.
_LATIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"
_BYTES_PER_CALL = 256 << 10


def _byte_mask(codes: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(codes))


_IS_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_IS_WORD_START = _IS_ALPHANUMERIC | _byte_mask(
    set(range(0xC0, 0x100)).difference(_BLANK_LEADS)
)
_IS_LATIN_LETTER_END = ~_byte_mask("×÷".encode())
_IS_VISIBLE = _byte_mask(range(0x21, 0x7F))
_IS_WHITESPACE = _byte_mask(string.whitespace.encode())
_IS_PUNCTUATION = _byte_mask(b".,;:!?")


class Encoder:
    """Turns texts into lists of token ids, without added special tokens, padding or truncation.

    Texts are cut into words where no token can reach across, and a word is encoded only if it is
    not in the cache. For a plain byte-level tokenizer such places are known. ``word_by_word``
    declares that another tokenizer drops white space, and parts words there and before the stops
    ``.,;:!?``. ``plain_word`` is then a pattern of words that it neither normalizes nor splits,
    which go straight to its model. All other tokenizers get their texts whole.

    When the cache outgrows ``cache_bytes``, its less used half is evicted.
    """

    def __init__(
        self,
        definition: str,
        word_by_word: bool = False,
        plain_word: str | None = None,
        cache_bytes: int = 48 << 20,
    ):
        # A task has one core, so the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._word_by_word = word_by_word
        self._plain_word = plain_word and f" ?(?:{plain_word})"
        if _is_plain_byte_level(self._tokenizer):
            self._word_by_word = True
            self._plain_word = _LATIN_WORD_PATTERN
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        self._cache_bytes = cache_bytes

    @property
    def cached_bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes + self._uses.nbytes

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._word_by_word:
            return pa.concat_arrays(self._encoded(texts))
        words, numbers, offsets = _pre_tokenize(texts.cast(pa.string()))
        places = self._places_in_cache(words)
        self._uses[places] += 1
        encoded = arrays.concat_selected_lists(self._ids.take(places), numbers, offsets)
        while self.cached_bytes > self._cache_bytes and len(self._uses):
            kept = np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
            self._words, self._ids = self._words.take(kept), self._ids.take(kept)
            self._uses = self._uses[kept] // 2
        # Arrow keeps freed memory, which would count against the executor from then on.
        pa.default_memory_pool().release_unused()
        return encoded

    def _places_in_cache(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words stands, once the new ones have been added."""
        places = np.full(len(words), -1)
        # Looking the cached words up among the slab's keeps the hash table small.
        found = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        is_new = places < 0
        is_plain = np.zeros(len(words), bool)
        if self._plain_word:
            is_plain = np.asarray(
                pc.match_substring_regex(words, f"^(?:{self._plain_word})$")
            )
        plain = np.flatnonzero(is_new & is_plain)
        others = np.flatnonzero(is_new & ~is_plain)
        places[np.r_[plain, others]] = len(self._words) + np.arange(is_new.sum())
        plain = words.take(plain)
        others = words.take(others)
        self._words = pa.concat_arrays([self._words, plain, others])
        self._ids = pa.concat_arrays(
            [self._ids, self._modelled(plain), *self._encoded(others)]
        )
        self._uses = np.pad(self._uses, (0, is_new.sum()))
        return places

    def _modelled(self, words: pa.Array) -> pa.ListArray:
        """Encodes plain words. All that the pre-tokenizer would do is respell their characters."""
        lines = "\n".join(words.to_numpy(zero_copy_only=False))
        if splitter := self._tokenizer.pre_tokenizer:
            parts = {
                ord(char): splitter.pre_tokenize_str(char)
                for char in set(lines) - {"\n"}
            }
            lines = lines.translate(
                {code: own[0][0] if own else "" for code, own in parts.items()}
            )
        spelt = lines.split("\n")
        ids = (
            [token.id for token in word]
            for word in map(self._tokenizer.model.tokenize, spelt)
        )
        return pa.array(ids, self._ids.type, size=len(words))

    def _encoded(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for slab in arrays.split_text_batches(
            [pa.record_batch({"text": texts})], _BYTES_PER_CALL
        ):
            strings = slab["text"].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], self._ids.type)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether only the usual pattern splits a text, and added tokens that no cut can touch."""
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", added.content)
            and not (added.lstrip or added.rstrip or added.single_word)
            for added in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _pre_tokenize(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """As ``arrays.split_words``, but drops nothing and cuts only where no token can cross.

    That is before a space that leads a word, before white space that follows a visible character,
    and before a stop that follows a Latin letter or a digit.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    codes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    marks = np.flatnonzero(codes < ord("A"))
    lead, before, own, after = (
        codes.take(marks + step, mode="clip") for step in range(-2, 2)
    )
    follows_word = (
        _IS_ALPHANUMERIC[before] | (lead == _LATIN_LEAD) & _IS_LATIN_LETTER_END[before]
    )
    is_cut = np.zeros(len(codes) + 1, bool)
    is_cut[marks] = (
        (own == arrays.SPACE) & _IS_WORD_START[after]
        | _IS_WHITESPACE[own] & _IS_VISIBLE[before]
        | _IS_PUNCTUATION[own] & follows_word
    )
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(codes)
    )
    numbered = words.dictionary_encode()
    return numbered.dictionary, numbered.indices.to_numpy(), cuts.searchsorted(bounds)
