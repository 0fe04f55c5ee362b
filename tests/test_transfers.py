"""Tests for payload round trips and transfer job outputs."""

import random

import pytest

from setwright.errors import VerificationError
from setwright.literals import create_local_dataframe
from setwright.operators import chunks as chunking
from setwright.plans import transfers, transfers_sql
from setwright.sources.tables import SCHEMAS, read_table
from setwright.storage.workspace import Workspace
from setwright.stores.chunk_store import ChunkStore
from setwright.stores.transfers import DeliveryStore
from setwright.streaming.transfers import stream_reassemble_payloads
from tests.support import (
    assert_matches_sql,
    at,
    read_output,
    to_row_multiset,
    sha,
    write_tables,
)


@pytest.mark.parametrize("part_chunks", [3, chunking.PART_CHUNKS])
def test_payloads_round_trip_with_duplicated_and_shuffled_chunks(spark, part_chunks):
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 9, 10, 11, 30, 31, 1000)
    ]
    rows = [(i, "west", "east", payload) for i, payload in enumerate(payloads)]
    chunks_df = chunking.split_payloads(
        create_local_dataframe(
            spark,
            rows,
            "transfer_id bigint, sender string, receiver string, payload binary",
        ),
        10,
    )
    parts_df = chunking.assemble_payloads(
        chunks_df.union(chunks_df).repartition(5), part_chunks
    )
    sorted_parts = parts_df.orderBy("part").collect()
    assert [
        b"".join(row.payload for row in sorted_parts if row.transfer_id == i)
        for i in range(len(payloads))
    ] == payloads
    assert max(len(row.payload) for row in sorted_parts) <= 10 * part_chunks
    digests_df = chunking.compute_payload_digests(parts_df).select(
        "transfer_id", "n_bytes", "payload_digest"
    )
    assert sorted(to_row_multiset(digests_df).elements()) == [
        (i, len(payload), sha(payload)) for i, payload in enumerate(payloads)
    ]


def test_20_mib_payload_is_delivered_unchanged(spark, tmp_path):
    payload = random.Random(0).randbytes(20 << 20)
    delivered_df = transfers.transfer_payloads(
        spark,
        write_tables(tmp_path, {"payloads": [(1, "west", "east", payload, at())]}),
    )
    assert list(to_row_multiset(delivered_df)) == [
        (1, "west", "east", "delivered", 2093, len(payload), sha(payload))
    ]


def test_transfer_is_idempotent(spark, odd_dir, tmp_path):
    transfers.transfer_payloads(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        transfers.transfer_payloads(spark, odd_dir, str(tmp_path)),
        odd_dir,
        transfers_sql.DELIVERIES,
    )
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "payload_parts")
    )
    sent_df = (
        read_table(spark, odd_dir, "payloads")
        .filter("payload IS NOT NULL")
        .drop("sent_at")
    )
    assert to_row_multiset(
        written_df.select("transfer_id", "sender", "receiver", "payload")
    ) == to_row_multiset(sent_df)
    assert list(tmp_path.glob("payload_parts/*/folder=north"))


def test_nothing_is_delivered_if_a_chunk_is_missing(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_split = chunking.split_payloads
    monkeypatch.setattr(
        chunking,
        "split_payloads",
        lambda *args: original_split(*args).filter("seq != 1"),
    )
    with pytest.raises(VerificationError):
        transfers.transfer_payloads(spark, odd_dir, str(tmp_path))
    assert not (tmp_path / "delivered").exists()
    assert not (tmp_path / "payload_parts").exists()


def test_later_run_completes_transfer_from_pending_chunks(spark, tmp_path):
    def write_chunks(dir_name, *chunks):
        return write_tables(
            tmp_path / dir_name,
            {
                "payload_chunks": [
                    (1, seq, 2, "west", "east", chunk, at()) for seq, chunk in chunks
                ]
            },
        )

    first_run_df = transfers.reassemble_payloads(
        spark, write_chunks("monday", (1, b"b"), (5, b"stray")), str(tmp_path / "out")
    )
    assert first_run_df.first().status == "incomplete"
    assert (
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).first().reason
        == "seq_out_of_range"
    )
    pending_dir = str(tmp_path / "out" / "pending_chunks")
    second_run_df = transfers.reassemble_payloads(
        spark, write_chunks("tuesday", (0, b"a")), carried_over=pending_dir
    )
    assert list(to_row_multiset(second_run_df)) == [(1, 2, "complete", 2, 2, sha("ab"))]


def test_runs_sharing_output_dir_complete_pending_transfers_and_retain_earlier_payloads(
    spark, tmp_path
):
    daily_chunks = [
        [(1, 1, 2, b"b"), (2, 0, 1, b"whole")],
        [(1, 0, 2, b"a"), (3, 0, 2, b"half")],
        [(1, 0, 2, b"a")],
    ]
    for day, chunks in enumerate(daily_chunks):
        rows = [(*chunk[:3], "west", "east", chunk[3], at()) for chunk in chunks]
        data_dir = write_tables(tmp_path / str(day), {"payload_chunks": rows})
        status_df = transfers.reassemble_payloads(
            spark, data_dir, str(tmp_path / "out")
        )
    assert sorted(to_row_multiset(status_df).elements()) == [
        (1, 2, "complete", 2, 2, sha("ab")),
        (2, 1, "complete", 1, 5, sha("whole")),
        (3, 2, "incomplete", 1, 4, None),
    ]
    assert read_output(
        spark, tmp_path, "out/payload_parts/*", "transfer_id", "payload"
    ) == [(1, b"ab"), (2, b"whole")]
    assert read_output(
        spark, tmp_path, "out/pending_chunks", "transfer_id", "chunk"
    ) == [(3, b"half")]


@pytest.mark.parametrize(
    "job",
    [
        transfers.transfer_payloads,
        transfers.reassemble_payloads,
        stream_reassemble_payloads,
    ],
    ids=lambda job: job.__name__,
)
def test_multipart_payload_is_recorded_as_single_delivery(spark, tmp_path, job):
    chunk_data = [
        random.Random(seq).randbytes(chunking.CHUNK_BYTES) for seq in range(5)
    ]
    payloads = {1: b"".join(chunk_data), 2: b"small"}
    chunks = [(1, seq, 5, chunk_data[seq]) for seq in (3, 0, 4, 1, 2, 0)]
    tables = {
        "payloads": [
            (transfer_id, "west", "east", payload, at())
            for transfer_id, payload in payloads.items()
        ],
        "payload_chunks": [
            (*chunk[:3], "west", "east", chunk[3], at())
            for chunk in [*chunks, (2, 0, 1, b"small")]
        ],
    }
    job(spark, write_tables(tmp_path / "data", tables), str(tmp_path), part_chunks=2)
    store = DeliveryStore(Workspace(spark, "reader", str(tmp_path)), part_chunks=2)
    delivered_df = store.table.read().select(
        "transfer_id", "n_parts", "sender", "receiver", "payload_digest"
    )
    assert sorted(to_row_multiset(delivered_df).elements()) == [
        (1, 3, "west", "east", sha(payloads[1])),
        (2, 1, "west", "east", sha(payloads[2])),
    ]
    parts = store.parts.read().orderBy("transfer_id", "part").collect()
    assert b"".join(row.payload for row in parts) == payloads[1] + payloads[2]


def test_chunk_store_deduplicates_chunks_and_detects_payload_mismatch(spark, tmp_path):
    def make_payloads_df(*records):
        return create_local_dataframe(
            spark,
            [(i, None, "east", payload, at()) for i, payload in records],
            SCHEMAS["payloads"],
        )

    chunk = random.Random(0).randbytes(chunking.CHUNK_BYTES)
    store = ChunkStore(Workspace(spark, "test", str(tmp_path)))
    store.load("first", make_payloads_df((1, chunk * 2)))
    store.load("second", make_payloads_df((1, chunk * 2), (2, chunk + b"x")))
    assert sorted(to_row_multiset(store.usage().drop("chunk_digest")).elements()) == [
        (1, 1, 1),
        (len(chunk), 3, 2),
    ]
    restored = store.restore_chunks().orderBy("payload_id", "seq").collect()
    assert b"".join(row.chunk for row in restored) == chunk * 3 + b"x"
    with pytest.raises(VerificationError, match="chunk 1 of payload 2"):
        store.verify(make_payloads_df((2, chunk + b"y")))
