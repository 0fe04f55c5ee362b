"""A compressed store of token ids with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly alone, so all frames share one dictionary
trained on serialized id arrays. A store is a directory containing:

``dictionary.zdict``
    The shared compression dictionary.
``shards/*.bin``
    The 8 magic bytes ``SWTOKENS``, the SHA-256 of the dictionary, then the frames of one range partition in ascending
    document id order. A frame holds little-endian unsigned token ids of 2 bytes, or 4 if the vocabulary requires it.
``index/``
    Parquet: ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``shard``, ``offset`` and ``length``.
``manifest.json``
    The dictionary hash and the token id width. It is written last, so a store without it is incomplete.

Each task attempt writes a uniquely named shard. The index references only shards from successful attempts, so orphaned
files from a lost executor are never read.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, xxhash64

from setwright.deployment import share
from setwright.errors import InputError, VerificationError
from setwright.llm.batches import (
    SLICE_SIZE,
    lengths_to_offsets,
    map_slices,
    iter_slices,
)
from setwright.llm.columns import bounded_sample, sanitize_text
from setwright.llm.token_ids import IdSerializer
from setwright.skew import skew_join, repartition_by
from setwright.storage.files import FileSystem
from setwright.storage.scratch import materialize, read_parquet

_MAGIC = b"SWTOKENS"
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"


def write_store(
    docs: DataFrame,
    root: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    dictionary_bytes: int = 112_640,
    sample_documents: int = 2_000,
    sample_text_bytes: int = 8_192,
    level: int = 3,
) -> "TokenStore":
    """Tokenize each text without truncation, append ``end_id``, and write a new store to the directory ``root``.

    The dictionary is trained on a sample of ``sample_documents`` documents, filtered to texts of at most
    ``sample_text_bytes``. Sampling affects only the size of the store. Null text is treated as empty and stored as just
    ``end_id``. Every row is stored: null ids sort first, and rows with duplicate ids are ordered by a hash of their
    text. An empty DataFrame produces an empty store, and other columns are ignored.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, root)
    if filesystem.entries(root):
        raise InputError(f"{root} is not empty; a token store needs a new folder")
    root = filesystem.qualified(root)
    filesystem.make_folder(f"{root}/shards")
    encoder = IdSerializer(tokenizer_path, end_id)
    texts_df = docs.select(
        col(id_column).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )

    sample_df = bounded_sample(texts_df, "doc_id", sample_documents).filter(
        octet_length("text") <= sample_text_bytes
    )
    samples = (
        map_slices(sample_df, col("text"), encoder.columns, "ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    dictionary = _train_dictionary(samples, dictionary_bytes)
    filesystem.write_bytes(f"{root}/dictionary.zdict", dictionary)

    shard_io = _ShardIO(root, dictionary, encoder.id_type.itemsize)
    shared_shard_io = share(spark, shard_io)
    shared_encoder = share(spark, encoder)
    sort_keys = [col("doc_id"), xxhash64("text")]
    index_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: shared_shard_io.value.write(
                batches, shared_encoder.value, level
            ),
            _INDEX_SCHEMA,
        )
    )
    _with_global_starts(materialize(index_df)).write.parquet(f"{root}/index")
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_bytes": shard_io.id_bytes,
    }
    filesystem.write_text(
        f"{root}/manifest.json", json.dumps(manifest | {"end_id": end_id}) + "\n"
    )
    return TokenStore(spark, root)


class TokenStore:
    """Reader for a fully written token store."""

    def __init__(self, spark: SparkSession, root: str):
        filesystem = FileSystem(spark, root)
        if not filesystem.exists(f"{root}/manifest.json"):
            raise InputError(f"{root} holds no finished token store")
        root = filesystem.qualified(root)
        manifest = json.loads(filesystem.first_line(f"{root}/manifest.json"))
        dictionary = filesystem.read_bytes(f"{root}/dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise VerificationError(
                f"the dictionary in {root} is not the one that the store was written with"
            )
        self.index = read_parquet(spark, _INDEX_SCHEMA, f"{root}/index")
        self._shards = share(spark, _ShardIO(root, dictionary, manifest["id_bytes"]))

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the index rows matching ``condition``, each with its ``packed_ids`` as little-endian 32-bit integers.

        Only the byte ranges of the matching documents are fetched.
        """
        shared_shard_io = self._shards
        filtered_df = self.index.filter(condition)
        # Index rows are small but each expands to a whole document, so partition them by 4 MiB block of their shard.
        partitioned_df = repartition_by(
            filtered_df.withColumn("stretch", expr("shiftright(offset, 22)")),
            "shard",
            "stretch",
        )
        sorted_df = partitioned_df.drop("stretch").sortWithinPartitions(
            "shard", "offset"
        )
        return sorted_df.mapInArrow(
            lambda batches: shared_shard_io.value.read(batches),
            f"{_INDEX_SCHEMA}, packed_ids binary",
        )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to their raw content, which is also a valid dictionary.
        return b"".join(samples)[-size:]


def _with_global_starts(index_df: DataFrame) -> DataFrame:
    """Convert shard-relative ``start`` offsets to global ones. The running sum processes only one row per shard."""
    totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_start = F.sum("total").over(Window.orderBy("shard")) - col("total")
    joined_df = skew_join(
        index_df,
        materialize(totals_df.select("shard", shard_start.alias("before"))),
        ["shard"],
    )
    return (
        joined_df.withColumn("start", expr("start + before"))
        .select(*index_df.columns)
        .sortWithinPartitions("start")
    )


@dataclass(frozen=True)
class _ShardIO:
    """Writes and reads a store's shard files from within Spark tasks."""

    root: str
    dictionary: bytes
    id_bytes: int

    @property
    def _header(self) -> bytes:
        return _MAGIC + hashlib.sha256(self.dictionary).digest()

    def write(
        self, batches: Iterator[pa.RecordBatch], encoder: IdSerializer, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Write one partition as a shard and yield its index rows, with ``start`` relative to the shard."""
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True, write_dict_id=False
        )
        filesystem, path = _resolve_filesystem(f"{self.root}/shards/{shard_name}")
        with filesystem.open_output_stream(path, compression=None) as shard:
            offset, start = shard.write(self._header), 0
            for batch in chain([first_batch], batches):
                n_tokens, lengths = [], []
                for texts in iter_slices(batch["text"]):
                    documents = encoder.serialize(texts)
                    frames = [compressor.compress(document) for document in documents]
                    shard.write(b"".join(frames))
                    n_tokens += [
                        len(document) // self.id_bytes for document in documents
                    ]
                    lengths += map(len, frames)
                starts, offsets = start + lengths_to_offsets(
                    n_tokens
                ), offset + lengths_to_offsets(lengths)
                start, offset = starts[-1], offsets[-1]
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        starts[:-1],
                        n_tokens,
                        [shard_name] * len(batch),
                        offsets[:-1],
                        lengths,
                    ],
                    ["doc_id", "start", "n_tokens", "shard", "offset", "length"],
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``packed_ids`` to index rows."""
        for batch in batches:
            documents, n_bytes, n_emitted = [], 0, 0
            for document in self._documents(batch):
                documents.append(document)
                n_bytes += len(document)
                if n_bytes >= SLICE_SIZE or n_emitted + len(documents) == len(batch):
                    yield batch.slice(n_emitted, len(documents)).append_column(
                        "packed_ids", pa.array(documents)
                    )
                    documents, n_bytes, n_emitted = [], 0, n_emitted + len(documents)

    def _documents(self, index_batch: pa.RecordBatch) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        header = self._header
        locations = zip(
            *(
                index_batch[column].to_pylist()
                for column in ("shard", "offset", "length")
            )
        )
        for shard_name, frame_locations in groupby(locations, itemgetter(0)):
            filesystem, path = _resolve_filesystem(f"{self.root}/shards/{shard_name}")
            with filesystem.open_input_file(path) as shard:
                if shard.read_at(len(header), 0) != header:
                    raise VerificationError(
                        f"{shard_name} was not written with the dictionary of {self.root}"
                    )
                for frame in _read_ranges(
                    shard, [(offset, length) for _, offset, length in frame_locations]
                ):
                    yield np.frombuffer(
                        decompressor.decompress(frame), f"<u{self.id_bytes}"
                    ).astype("<u4").tobytes()


def _read_ranges(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """Yield the bytes of each (offset, length) range, coalescing contiguous ranges into a single read."""
    offsets, lengths = np.array(ranges).T
    gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    for run_offsets, run_lengths in zip(
        np.split(offsets, gaps), np.split(lengths, gaps)
    ):
        data = file.read_at(run_lengths.sum(), run_offsets[0])
        for start, length in zip(run_offsets - run_offsets[0], run_lengths):
            yield data[start : start + length]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
