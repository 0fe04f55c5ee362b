"""Tokenize texts into serialized token ids using a Hugging Face tokenizer file."""

from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from setwright.llm.batches import to_binary_array
from setwright.llm.words import WHITESPACE, WordCache, split_words

_CACHE_BYTES = 128 << 20
_WORDS_PER_CALL = 512

# A flat array of token ids for a batch of words, and the per-word offsets into it.
_IdsAndBounds = tuple[np.ndarray, np.ndarray]

# Splitting off trailing punctuation reduces the number of distinct words to encode by about 20%.
_SPLIT_PUNCTUATION = b".,;:!?"

# If whole-text and word-by-word encoding agree on this text, they are assumed to agree on every text.
_PROBE_TEXT = " One  two,\tthree;\n\n4.5 it's\r\n(é) \x0b- \x0ce.g. why?! so: end... "


class IdSerializer:
    """Serializes each text's token ids plus ``end_id`` as little-endian integers of the smallest fitting ``id_type``.

    Texts are never truncated. If the tokenizer encodes words independently, each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._cache = WordCache(_CACHE_BYTES)
        tokenizer = self._load()
        vocabulary = tokenizer.get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._end = np.array([end_id], self.id_type).tobytes()
        probe = _PROBE_TEXT + " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        words = split_words(pa.array([probe]), WHITESPACE, _SPLIT_PUNCTUATION)
        word_strings = words.distinct.take(words.codes).cast(pa.string()).to_pylist()
        per_word_encoding = tokenizer.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        self._works_by_word = (
            per_word_encoding.ids
            == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def serialize(self, texts: pa.Array) -> list[bytes]:
        if self._works_by_word:
            payloads = self._cache.translate(
                split_words(texts, WHITESPACE, _SPLIT_PUNCTUATION), self._word_ids
            ).to_pylist()
        else:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            payloads = (
                np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
            )
        return [payload + self._end for payload in payloads]

    def columns(self, texts: pa.Array) -> list:
        return [self.serialize(texts)]

    def _word_ids(self, words: list[bytes]) -> Iterator[bytes]:
        word_strings = [word.decode() for word in words]
        alpha_ids = self._in_groups(
            [word for word in word_strings if word.isalpha()], self._encode_joined
        )
        non_alpha_ids = self._in_groups(
            [word for word in word_strings if not word.isalpha()], self._encode_apart
        )
        return (
            next(alpha_ids if word.isalpha() else non_alpha_ids)
            for word in word_strings
        )

    def _in_groups(
        self, words: list[str], encode: Callable[[list[str]], _IdsAndBounds]
    ) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids, offsets = encode(words[start : start + _WORDS_PER_CALL])
            yield from to_binary_array(ids, offsets * self.id_type.itemsize).to_numpy(
                zero_copy_only=False
            )

    def _encode_apart(self, words: list[str]) -> _IdsAndBounds:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )

    def _encode_joined(self, words: list[str]) -> _IdsAndBounds:
        """Encode alphabetic words as one string. Nearly twice as fast if each has exactly one end-of-word token."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        offsets = np.flatnonzero(np.concatenate([[True], self._ends_word[ids]]))
        return (
            (ids, offsets)
            if len(offsets) == len(words) + 1
            else self._encode_apart(words)
        )
