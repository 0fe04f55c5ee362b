"""Tokenize texts into dictionary-encoded words, so that expensive work runs once per distinct word."""

import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from setwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``codes[bounds[i]:bounds[i + 1]]`` are the indices into ``distinct`` for text ``i``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, content: np.ndarray, starts: np.ndarray, bounds: np.ndarray
    ) -> "Words":
        """Dictionary-encode the words stored contiguously in ``content``, given their start offsets."""
        encoded = to_binary_array(
            content, np.append(starts, len(content))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def joined(cls, parts: Sequence["Words"]) -> "Words":
        """Concatenate one or more parts, re-encoding them as if they had been tokenized together."""
        if len(parts) == 1:
            return parts[0]
        merged = pa.concat_arrays([part.distinct for part in parts]).dictionary_encode()
        merged_codes = merged.indices.to_numpy()
        offsets = lengths_to_offsets([len(part.distinct) for part in parts])
        codes = np.concatenate(
            [merged_codes[offset:][part.codes] for offset, part in zip(offsets, parts)]
        )
        return cls(
            merged.dictionary,
            codes,
            lengths_to_offsets(np.concatenate([part.counts for part in parts])),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> list[bytes]:
        """Return the distinct words as UTF-8 bytes."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in ``vocabulary``, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.distinct, value_set=vocabulary).fill_null(-1).to_numpy()


def split_words(texts: pa.Array, separators: bytes, split_before: bytes = b"") -> Words:
    """Split non-null texts on runs of ASCII ``separators``, and between an ASCII letter and a ``split_before`` byte."""
    content, text_offsets = to_bytes_and_offsets(texts)
    in_word = ~_isin_bytes(content, separators)
    after_break = np.concatenate([[True], ~in_word])
    if split_before:
        after_break[1:-1] |= _isin_bytes(
            content[:-1], string.ascii_letters.encode()
        ) & _isin_bytes(content[1:], split_before)
    after_break[text_offsets] = True
    is_word_start = in_word & after_break[:-1]
    bounds = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    return Words.cut(content[in_word], np.flatnonzero(is_word_start[in_word]), bounds)


def _isin_bytes(content: np.ndarray, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        content.tobytes().translate(bytes(code in characters for code in range(256))),
        bool,
    )


def plain_words(texts: pa.Array) -> Words:
    """Lowercase non-null texts and split them on non-alphanumeric ASCII characters."""
    return split_words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)


class WordCache:
    """Caches the results of a per-word transformation, using about ``max_bytes`` of memory.

    When full, it evicts the newest half of its entries, because frequent words tend to be seen first.
    """

    _ENTRY_OVERHEAD = 130

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def translate(
        self, words: Words, compute_missing: Callable[[list[bytes]], Iterable[bytes]]
    ) -> pa.Array:
        """Return each text's concatenated per-word results, calling ``compute_missing`` for cache misses."""
        if self._n_bytes > self._max_bytes:
            while self._n_bytes > self._max_bytes // 2:
                word, result = self._known.popitem()
                self._n_bytes -= len(word) + len(result) + self._ENTRY_OVERHEAD
        distinct_words = words.spellings()
        results = list(map(self._known.get, distinct_words))
        misses = [code for code, result in enumerate(results) if result is None]
        for code, result in zip(
            misses,
            compute_missing([distinct_words[code] for code in misses]),
            strict=True,
        ):
            results[code] = self._known[distinct_words[code]] = result
            self._n_bytes += (
                len(distinct_words[code]) + len(result) + self._ENTRY_OVERHEAD
            )
        content, word_offsets = to_bytes_and_offsets(
            pa.array(results, pa.large_binary()).take(words.codes)
        )
        return to_binary_array(content, word_offsets[words.bounds])
