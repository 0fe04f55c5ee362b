"""Split large binary payloads into numbered chunks and reassemble them.

Chunk rows have ``transfer_id``, ``n_chunks``, ``seq``, ``sender``, ``receiver`` and ``chunk``. A *transfer* is
identified by its id and declared chunk count. Rows with the same id and ``seq`` must be exact duplicates.
"""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from setwright.functions import binary, symbols
from setwright.operators.bitmap_search import find_gaps
from setwright.operators.bitmaps import aggregate_positions
from setwright.skew import skew_join

# Chunk size in bytes. The last chunk of a payload may be shorter.
CHUNK_BYTES = 10_024

# Payloads are reassembled in parts of this many chunks (about 80 MB) to bound per-task memory.
PART_CHUNKS = 8192

TRANSFER_KEY = ["transfer_id", "n_chunks"]
PAYLOAD_SCHEMA = "transfer_id bigint, n_chunks int, part int, n_parts int, sender string, receiver string, payload binary"

_IS_VALID_CHUNK = "(chunk IS NOT NULL AND seq >= 0 AND seq < n_chunks)"


def split_payloads(payloads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each non-null ``payload`` into (``n_chunks``, ``seq``, ``chunk``) rows; empty payloads yield one chunk."""
    # Compute the chunk count before exploding, otherwise every chunk row would carry a copy of the full payload.
    return (
        payloads.where("payload IS NOT NULL")
        .selectExpr(
            "*", f"{binary.slice_count('length(payload)', chunk_bytes)} AS n_chunks"
        )
        .selectExpr(
            "* EXCEPT (payload)",
            f"posexplode({binary.slices('payload', chunk_bytes)}) AS (seq, chunk)",
        )
    )


def get_valid_chunks(chunks: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``chunk`` and a ``seq`` within the declared range."""
    return chunks.where(_IS_VALID_CHUNK)


def get_rejected_chunks(chunks: DataFrame) -> DataFrame:
    """Return the invalid chunks with their rejection ``reason``."""
    return chunks.where(f"NOT {_IS_VALID_CHUNK}").selectExpr(
        "*", "IF(chunk IS NULL, 'no_bytes', 'seq_out_of_range') AS reason"
    )


def receipts(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks, adding ``n_copies`` and replacing the data with its size, ``n_bytes`` (null if invalid)."""
    n_bytes = expr(f"IF({_IS_VALID_CHUNK}, length(chunk), NULL) AS n_bytes")
    return chunks.groupBy(*TRANSFER_KEY, "seq", "receiver", "sent_at", n_bytes).agg(
        expr("count(*) AS n_copies")
    )


def compute_transfer_progress(chunks: DataFrame) -> DataFrame:
    """Compute received counts, timestamps and ``is_complete`` for each transfer without shuffling chunk data."""
    return (
        receipts(chunks)
        .groupBy(*TRANSFER_KEY)
        .agg(
            expr("int(count(n_bytes)) AS n_received"),
            expr("n_chunks > 0 AND count(n_bytes) = n_chunks AS is_complete"),
            expr("max(sent_at) FILTER (WHERE n_bytes IS NOT NULL) AS last_counted_at"),
            expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
            expr("sum(n_copies - 1) AS n_repeats"),
            expr("min(receiver) AS receiver"),
            expr("min(sent_at) AS started_at"),
        )
    )


def filter_to_transfers(chunks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Keep the chunks that belong to the given transfers."""
    return skew_join(chunks, transfers, TRANSFER_KEY, "left_semi").select(
        *chunks.columns
    )


def exclude_transfers(chunks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Drop the chunks that belong to the given transfers."""
    return skew_join(chunks, transfers, TRANSFER_KEY, "left_anti").select(
        *chunks.columns
    )


def assemble_payloads(chunks: DataFrame, part_chunks: int = PART_CHUNKS) -> DataFrame:
    """Concatenate the chunks of complete transfers in ``seq`` order, returning rows that match ``PAYLOAD_SCHEMA``.

    Each payload is output as numbered parts of ``part_chunks`` chunks. Chunks are deduplicated before the shuffle, and
    their data is shuffled only once.
    """
    deduplicated_expr = (
        "filter(pieces, (_piece, _i) -> _i = 0 OR _piece.seq != pieces[_i - 1].seq)"
    )
    return (
        get_valid_chunks(chunks)
        .groupBy(*TRANSFER_KEY, expr(f"int(seq div {part_chunks}) AS part"))
        .agg(
            expr(f"{binary.slice_count('n_chunks', part_chunks)} AS n_parts"),
            expr("min(sender) AS sender"),
            expr("min(receiver) AS receiver"),
            expr("sort_array(collect_set(struct(seq, chunk))) AS pieces"),
        )
        # Only string arrays can be concatenated in one step; casting between binary and string preserves the bytes.
        .selectExpr(
            "* EXCEPT (pieces)",
            f"binary(concat_ws('', CAST({deduplicated_expr}.chunk AS array<string>))) AS payload",
        )
    )


def compute_payload_digests(parts: DataFrame) -> DataFrame:
    """Return each payload's transfer key, sender, receiver, ``n_bytes`` and ``payload_digest`` from its stored parts.

    SHA-256 is sequential, so multipart payloads are hashed incrementally, one part at a time.
    """
    passthrough_columns = [*TRANSFER_KEY, "n_parts", "sender", "receiver"]
    single_part_digests = parts.where("n_parts = 1").selectExpr(
        *passthrough_columns,
        "bigint(length(payload)) AS n_bytes",
        f"{symbols.digest('payload')} AS payload_digest",
    )
    schema = to_arrow_schema(single_part_digests.schema)

    def hash_sorted_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for _, payload_parts in itertools.groupby(
            rows, lambda row: (row["transfer_id"], row["n_chunks"])
        ):
            digest, n_bytes = hashlib.sha256(), 0
            for row in payload_parts:
                digest.update(row["payload"])
                n_bytes += len(row["payload"])
            yield pa.RecordBatch.from_pylist(
                [{**row, "n_bytes": n_bytes, "payload_digest": digest.hexdigest()}],
                schema,
            )

    sorted_parts = (
        parts.where("n_parts > 1")
        .repartition(*TRANSFER_KEY)
        .sortWithinPartitions(*TRANSFER_KEY, "part")
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(hash_sorted_parts, single_part_digests.schema)
    )


def find_missing_ranges(chunks: DataFrame) -> DataFrame:
    """Return the maximal ranges ``[from_seq, to_seq)`` of missing sequence numbers for each transfer.

    The ranges are gaps in a bitmap of received sequence numbers, so cost scales with received chunks, not missing ones.
    """
    positions = chunks.where("n_chunks > 0").selectExpr(
        *TRANSFER_KEY,
        f"explode(array(IF({_IS_VALID_CHUNK}, seq, NULL), n_chunks)) AS pos",
    )
    return find_gaps(
        aggregate_positions(positions, TRANSFER_KEY, "pos"), TRANSFER_KEY
    ).selectExpr(*TRANSFER_KEY, "int(from_pos) AS from_seq", "int(to_pos) AS to_seq")


def count_on_time_chunks(chunk_receipts: DataFrame, minutes: int) -> DataFrame:
    """Return each transfer's ``started_at`` and ``n_in_time``, its count of valid chunks sent within ``minutes``."""
    start_times = chunk_receipts.groupBy(*TRANSFER_KEY).agg(
        expr("min(sent_at) AS started_at")
    )
    is_on_time = (
        f"n_bytes IS NOT NULL AND sent_at <= started_at + INTERVAL {minutes} MINUTES"
    )
    return (
        skew_join(chunk_receipts, start_times, TRANSFER_KEY)
        .groupBy(*TRANSFER_KEY, "started_at")
        .agg(expr(f"int(count_if({is_on_time})) AS n_in_time"))
    )
