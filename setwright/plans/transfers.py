"""Jobs that transfer large binary payloads in chunks and report on those transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from setwright.concurrency import run_concurrently
from setwright.errors import VerificationError
from setwright.functions import symbols
from setwright.operators import chunks as chunking
from setwright.operators.chunks import CHUNK_BYTES, PART_CHUNKS, TRANSFER_KEY
from setwright.sources.increments import for_each_increment
from setwright.sources.tables import SCHEMAS, read_table
from setwright.storage.scratch import materialize, read_parquet
from setwright.storage.workspace import Workspace
from setwright.stores.chunk_store import ChunkStore
from setwright.stores.transfers import DeliveryStore


def chunk_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split payloads into numbered chunks and write them to ``chunks``. Null payloads go to ``null_payloads``."""
    workspace = Workspace(spark, "chunk_payloads", output_dir)
    payloads_df = read_table(spark, data_dir, "payloads")
    chunks_df, _ = run_concurrently(
        spark,
        lambda: workspace.write(
            "chunks", chunking.split_payloads(payloads_df, chunk_bytes)
        ),
        lambda: workspace.write(
            "null_payloads", payloads_df.filter("payload IS NULL").drop("payload")
        ),
    )
    return chunks_df.selectExpr(
        "payload_id",
        "seq",
        "n_chunks",
        "length(chunk) AS n_bytes",
        f"{symbols.digest('chunk')} AS chunk_digest",
    )


def transfer_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    part_chunks: int = PART_CHUNKS,
) -> DataFrame:
    """Stage payloads in ``chunks``, then write them to ``payload_parts`` (partitioned by receiver) and ``delivered``.

    Nothing is delivered if a chunk is missing, and a rerun sends only the payloads that have not been delivered.
    """
    workspace = Workspace(spark, "transfer_payloads", output_dir)
    store = DeliveryStore(workspace, part_chunks, folder_by="receiver")
    payloads_df = read_table(spark, data_dir, "payloads").withColumnRenamed(
        "payload_id", "transfer_id"
    )
    pending_df = store.table.unseen(payloads_df, ["transfer_id"]).filter(
        "payload IS NOT NULL"
    )

    staged_df, n_pending = run_concurrently(
        spark,
        lambda: workspace.write(
            "chunks", chunking.split_payloads(pending_df, chunk_bytes)
        ),
        pending_df.count,
    )
    n_complete = (
        chunking.compute_transfer_progress(staged_df).filter("is_complete").count()
    )
    if n_complete != n_pending:
        raise VerificationError(
            f"only {n_complete} of {n_pending} payloads were written with all their chunks"
        )
    if n_pending:
        store.deliver(f"run-{len(store.table.labels)}", staged_df)

    delivered_df = store.table.read().selectExpr(
        "* EXCEPT (n_parts)", "'delivered' AS status"
    )
    rejected_df = payloads_df.filter("payload IS NULL").selectExpr(
        "transfer_id", "sender", "receiver", "'rejected' AS status"
    )
    return rejected_df.unionByName(
        delivered_df, allowMissingColumns=True
    ).withColumnRenamed("transfer_id", "payload_id")


def reassemble_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    carried_over: str | None = None,
    part_chunks: int = PART_CHUNKS,
) -> DataFrame:
    """Append complete transfers to ``delivered`` and ``payload_parts``, and return the progress of every transfer.

    Invalid chunks go to ``quarantine``, and chunks of incomplete transfers to ``pending_chunks``. The next run in the
    same output directory reloads pending chunks; to resume in another directory, pass their path as ``carried_over``.
    """
    workspace = Workspace(spark, "reassemble_payloads", output_dir)
    store = DeliveryStore(workspace, part_chunks)
    chunks_df = incoming_df = read_table(spark, data_dir, "payload_chunks")
    pending_paths = [carried_over] if carried_over else []
    if workspace.files.exists(workspace.path("pending_chunks")):
        pending_paths.append(workspace.path("pending_chunks"))
    if pending_paths:
        chunks_df = chunks_df.union(
            materialize(read_parquet(spark, SCHEMAS["payload_chunks"], *pending_paths))
        )
    chunks_df = store.table.unseen(chunks_df, TRANSFER_KEY)
    incomplete_df = materialize(
        chunking.compute_transfer_progress(chunks_df)
        .filter("NOT is_complete")
        .select(*TRANSFER_KEY, "n_received", "n_bytes")
    )
    run_concurrently(
        spark,
        lambda: store.deliver(
            f"run-{len(store.table.labels)}",
            chunking.exclude_transfers(chunks_df, incomplete_df),
        ),
        lambda: workspace.write(
            "quarantine", chunking.get_rejected_chunks(incoming_df)
        ),
    )
    # Overwrite pending_chunks only after delivery succeeds, because delivery needs the previously pending chunks.
    pending_df = chunking.get_valid_chunks(
        chunking.filter_to_transfers(chunks_df, incomplete_df)
    )
    workspace.write("pending_chunks", pending_df.dropDuplicates([*TRANSFER_KEY, "seq"]))
    complete_df = store.table.read().selectExpr(
        *TRANSFER_KEY,
        "'complete' AS status",
        "n_chunks AS n_received",
        "n_bytes",
        "payload_digest",
    )
    return complete_df.unionByName(
        incomplete_df.selectExpr("*", "'incomplete' AS status"),
        allowMissingColumns=True,
    )


def missing_chunk_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk ranges that must be resent for each incomplete transfer."""
    return chunking.find_missing_ranges(read_table(spark, data_dir, "payload_chunks"))


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer counts, completed bytes, duplicate chunks and maximum duration per receiver and start date."""
    duration_micros_expr = "(last_counted_at - started_at) div INTERVAL 1 MICROSECOND"
    return (
        chunking.compute_transfer_progress(
            read_table(spark, data_dir, "payload_chunks")
        )
        .groupBy("receiver", expr("date(started_at) AS started_on"))
        .agg(
            expr("count(*) AS n_transfers"),
            expr("count_if(is_complete) AS n_complete"),
            expr("sum(IF(is_complete, n_bytes, 0)) AS n_bytes"),
            expr("sum(n_repeats) AS n_repeats"),
            expr(f"max(IF(is_complete, {duration_micros_expr}, NULL)) AS max_micros"),
        )
    )


def chunk_digest_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payloads into a deduplicated chunk store, verify it, and return usage counts per chunk."""
    workspace = Workspace(spark, "chunk_digest_store", output_dir)
    store = ChunkStore(workspace)
    for_each_increment(
        workspace, data_dir, "payloads", "sent_at", store.load, store.manifests.labels
    )
    store.verify(read_table(spark, data_dir, "payloads"))
    return store.usage()
