"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Encoding starts from single characters and keeps a priority queue of the adjacent pairs that form a piece, ordered by
piece score and then from left to right. Texts are first split into segments between any two characters that are never
adjacent in a piece. No merge can cross such a boundary, so each distinct segment needs to be encoded only once.
"""

import heapq
import re
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, forall, lit, when
from sentencepiece import SentencePieceProcessor

from setwright.errors import InputError, VerificationError
from setwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    with_computed_columns,
)
from setwright.llm.columns import sanitize_text
from setwright.llm.words import WordCache, Words

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_ID_DTYPE = np.dtype("<i4")
_CACHE_BYTES = 48 << 20

# Control tokens decode to no text but terminate a run of byte pieces. Their placeholder is a byte UTF-8 never uses.
_CONTROL_MARKER = b"\xff"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_path: str, text: str = "text", verify: bool = True
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, wrapped in BOS and EOS, without truncation or sampling.

    All rows are kept, including duplicates, and an existing ``ids`` column is replaced. Null text is treated as empty
    and encodes to just BOS and EOS. Pairs with equal scores merge from left to right. With ``verify``, every batch is
    also encoded by the sentencepiece library, and any mismatch fails the job.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text),
        _Codec(model_path, verify).encoded_columns,
        "ids array<int>",
    )


def decode(
    rows: DataFrame, model_path: str, ids: str = "ids", verify: bool = True
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column, replacing any existing column of that name.

    The result is null if the array is null or contains a null or out-of-vocabulary id. Invalid UTF-8 bytes are
    replaced with U+FFFD. See :func:`encode` for ``verify``.
    """
    codec = _Codec(model_path, verify)
    is_valid = forall(
        ids,
        lambda token_id: coalesce(token_id.between(0, codec.n_pieces - 1), lit(False)),
    )
    return with_computed_columns(
        rows,
        when(is_valid, col(ids).cast("array<int>")),
        codec.decoded_columns,
        "decoded string",
    )


def round_trip(
    docs: DataFrame, model_path: str, text: str = "text", verify: bool = True
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, adding ``packed_ids`` (little-endian int32) and ``decoded``."""
    codec = _Codec(model_path, verify)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        codec.round_trip_columns,
        "packed_ids binary, decoded string",
    )


def merge_symbols(segment: str, costs: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to a segment's characters, lowest-cost pair first, breaking ties from left to right."""
    length = len(segment)
    # The symbol that starts at i ends at end_of[i]; the one that ends at i starts at start_of[i].
    end_of = list(range(1, length + 2))
    start_of = list(range(-1, length))
    merge_heap = [
        (cost, left, left + 1, left + 2)
        for left in range(length - 1)
        if (cost := costs.get(segment[left : left + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, left, middle, right = heapq.heappop(merge_heap)
        if end_of[left] != middle or end_of[middle] != right:
            continue
        end_of[left], end_of[middle], start_of[right] = right, 0, left
        if (
            left > 0
            and (cost := costs.get(segment[start_of[left] : right])) is not None
        ):
            heapq.heappush(merge_heap, (cost, start_of[left], left, right))
        if (
            right < length
            and (cost := costs.get(segment[left : end_of[right]])) is not None
        ):
            heapq.heappush(merge_heap, (cost, left, right, end_of[right]))
    return [segment[start:end] for start, end in zip(range(length), end_of) if end]


class _Vocabulary:
    """Batch encoding and decoding with one model's lookup tables. A batch is a flat id array plus per-text offsets."""

    def __init__(self, processor: SentencePieceProcessor):
        self.library = processor
        pieces = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.vocab_size())
        ]
        normal_pieces = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if not (
                processor.is_byte(token_id)
                or processor.is_control(token_id)
                or processor.is_unknown(token_id)
            )
        }
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in normal_pieces.items()
        }
        self._packed = {
            piece: struct.pack("<i", token_id)
            for piece, token_id in normal_pieces.items()
        }
        self._packed_bytes = [
            struct.pack("<i", processor.piece_to_id(f"<0x{byte:02X}>"))
            for byte in range(256)
        ]
        self._surfaces = pa.array(
            map(self._surface, range(len(pieces)), pieces), pa.large_binary()
        )
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        self._drops_space = np.array(
            [adds_dummy_prefix and piece.startswith(_SPACE_MARKER) for piece in pieces]
        )
        self._cache = WordCache(_CACHE_BYTES)

        bigrams = [
            (ord(left), ord(right))
            for piece in normal_pieces
            for left, right in pairwise(piece)
        ]
        code_points = np.unique(np.array(bigrams, np.int64))
        self._symbol_of = np.zeros(0x110000, np.int32)
        self._symbol_of[code_points] = np.arange(1, len(code_points) + 1)
        self._can_join = np.zeros((len(code_points) + 1,) * 2, bool)
        for left, right in set(bigrams):
            self._can_join[self._symbol_of[left], self._symbol_of[right]] = True

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        segments = self._segments(self.library.normalize(texts))
        data, byte_offsets = to_bytes_and_offsets(
            self._cache.translate(segments, partial(map, self._segment_ids))
        )
        offsets = byte_offsets // _ID_DTYPE.itemsize
        insert_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        bos_eos_ids = np.tile(
            [self.library.bos_id(), self.library.eos_id()], len(texts)
        )
        return np.insert(
            data.view(_ID_DTYPE), insert_positions, bos_eos_ids
        ), lengths_to_offsets(np.diff(offsets) + 2)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        data, piece_offsets = to_bytes_and_offsets(self._surfaces.take(ids))
        for id_offset, (start, end) in zip(offsets, pairwise(piece_offsets[offsets])):
            text_bytes = data[start:end].tobytes().lstrip(_CONTROL_MARKER)
            n_leading_controls = end - start - len(text_bytes)
            if text_bytes and self._drops_space[ids[id_offset + n_leading_controls]]:
                text_bytes = text_bytes[1:]
            yield _decode_bytes(text_bytes.rstrip(_CONTROL_MARKER))

    def _segments(self, normalized_texts: list[str]) -> Words:
        concatenated = "".join(normalized_texts)
        symbols = self._symbol_of[
            np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        ]
        text_offsets = lengths_to_offsets([len(text) for text in normalized_texts])
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._can_join.ravel()[
            symbols[:-1] * len(self._can_join) + symbols[1:]
        ]
        is_boundary[text_offsets] = True
        segment_starts = np.flatnonzero(is_boundary[:-1])
        data = np.frombuffer(concatenated.encode(), np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        return Words.cut(
            data,
            character_starts[segment_starts],
            np.searchsorted(segment_starts, text_offsets),
        )

    def _segment_ids(self, segment: bytes) -> bytes:
        pieces = merge_symbols(segment.decode(), self._costs)
        return b"".join(
            [
                self._packed.get(piece) or self._spelled_in_bytes(piece)
                for piece in pieces
            ]
        )

    def _spelled_in_bytes(self, character: str) -> bytes:
        return b"".join([self._packed_bytes[byte] for byte in character.encode()])

    def _surface(self, token_id: int, piece: str) -> bytes:
        if self.library.is_control(token_id):
            return _CONTROL_MARKER
        if self.library.is_unknown(token_id):
            return self.library.decode([token_id]).encode()
        if self.library.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)]).replace(
                _CONTROL_MARKER, "\N{REPLACEMENT CHARACTER}".encode()
            )
        return piece.replace(_SPACE_MARKER, " ").encode()


def _decode_bytes(text_bytes: bytes) -> str:
    try:
        return text_bytes.decode()
    except UnicodeDecodeError:
        escaped = "".join(
            run.decode(errors="surrogateescape")
            for run in text_bytes.split(_CONTROL_MARKER)
        )
        return _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)


class _Codec:
    """Wraps the serialized model sent to the workers. Each worker lazily builds the lookup tables once."""

    def __init__(self, model_path: str, verify: bool):
        self._model = Path(model_path).read_bytes()
        self._verify = verify
        processor = SentencePieceProcessor(model_proto=self._model)
        if (
            not processor.is_byte(processor.piece_to_id("<0x00>"))
            or min(processor.bos_id(), processor.eos_id()) < 0
        ):
            raise InputError(
                f"{model_path} must have byte fallback and begin and end ids"
            )
        self.n_pieces = processor.vocab_size()

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(SentencePieceProcessor(model_proto=self._model))

    def encoded_columns(self, texts: pa.Array) -> list:
        ids, offsets = self._encode(texts)
        return [pa.ListArray.from_arrays(offsets, ids)]

    def decoded_columns(self, id_lists: pa.Array) -> list:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = self._decode(id_lists.flatten().to_numpy(), offsets)
        return [
            pa.array(
                texts,
                pa.string(),
                mask=id_lists.is_null().to_numpy(zero_copy_only=False),
            )
        ]

    def round_trip_columns(self, texts: pa.Array) -> list:
        ids, offsets = self._encode(texts)
        return [
            to_binary_array(ids, offsets * _ID_DTYPE.itemsize),
            self._decode(ids, offsets),
        ]

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_pylist()
        ids, offsets = self._vocabulary.encode(strings)
        if self._verify:
            expected = self._vocabulary.library.encode_as_numpy(
                strings, add_bos=True, add_eos=True, num_threads=1
            )
            if not np.array_equal(ids, np.concatenate(expected)):
                raise VerificationError(
                    "the sentencepiece library encodes a text differently; is this a BPE model?"
                )
        return ids, offsets

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        texts = list(self._vocabulary.decode(ids, offsets))
        if self._verify:
            processor = self._vocabulary.library
            if texts != [
                processor.decode(ids[start:end]) if end > start else ""
                for start, end in pairwise(offsets)
            ]:
                raise VerificationError(
                    "the sentencepiece library decodes a list of ids differently"
                )
        return texts
