"""Streaming payload reassembly and timeout detection for chunked transfers."""

from pyspark.sql import DataFrame, SparkSession

from setwright.operators.chunks import PART_CHUNKS, TRANSFER_KEY
from setwright.storage.workspace import Workspace
from setwright.stores.transfers import PayloadAssembler, TimeoutStore
from setwright.streaming.batches import for_each_batch

TIMEOUT_MINUTES = 10


def stream_reassemble_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    part_chunks: int = PART_CHUNKS,
) -> DataFrame:
    """Append complete payloads to ``delivered`` and ``payload_parts``; write pending transfers to ``incomplete``."""
    workspace = Workspace(spark, "stream_reassemble_payloads", output_dir)
    assembler = PayloadAssembler(workspace, part_chunks)
    for_each_batch(workspace, data_dir, "payload_chunks", assembler.load)
    workspace.write("incomplete", assembler.incomplete())
    return assembler.deliveries.table.read().select(
        *TRANSFER_KEY, "n_bytes", "payload_digest"
    )


def stream_transfer_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minutes: int = TIMEOUT_MINUTES,
) -> DataFrame:
    """Maintain ``timeouts``: the transfers whose chunks were not all sent within ``minutes`` of their start."""
    workspace = Workspace(spark, "stream_transfer_timeouts", output_dir)
    store = TimeoutStore(workspace, minutes)
    for_each_batch(workspace, data_dir, "payload_chunks", store.load)
    return store.read()
