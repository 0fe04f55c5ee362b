"""Stores for incrementally reassembling chunked transfers and tracking their timeouts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from setwright.concurrency import run_concurrently
from setwright.operators import chunks as chunking
from setwright.operators.chunks import PAYLOAD_SCHEMA, TRANSFER_KEY
from setwright.sources.tables import SCHEMAS
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable, near

_DELIVERY_SCHEMA = (
    "transfer_id bigint, n_chunks int, n_parts int, sender string, receiver string, n_bytes bigint, "
    "payload_digest string"
)
_RECEIPT_SCHEMA = (
    "transfer_id bigint, n_chunks int, seq int, sent_at timestamp_ntz, n_bytes int"
)
_TIMEOUT_SCHEMA = "transfer_id bigint, n_chunks int, started_at timestamp_ntz, n_in_time int, version int"


class DeliveryStore:
    """Stores each payload's length and digest in ``delivered`` and its bytes, by ``part``, in ``payload_parts``.

    Parts are committed first, so a delivery is never missing any. If set, ``folder_by`` is their partition column.
    """

    def __init__(
        self, workspace: Workspace, part_chunks: int, folder_by: str | None = None
    ):
        self._part_chunks = part_chunks
        self._folder_by = folder_by
        self.parts = IncrementalTable(
            workspace, "payload_parts", PAYLOAD_SCHEMA, folder_by=folder_by
        )
        self.table = IncrementalTable(
            workspace, "delivered", _DELIVERY_SCHEMA, locality=near("transfer_id")
        )
        self._announce()

    def deliver(self, label: str, chunks: DataFrame) -> None:
        """Assemble and store payloads from the chunks of complete transfers."""
        parts = chunking.assemble_payloads(chunks, self._part_chunks)
        self.parts.merge(
            label,
            parts.hint("rebalance", self._folder_by) if self._folder_by else parts,
        )
        self._announce()

    def _announce(self) -> None:
        """Write any missing ``delivered`` rows for committed parts, including parts left by an interrupted run."""
        for label in self.parts.labels[len(self.table.labels) :]:
            self.table.merge(
                label, chunking.compute_payload_digests(self.parts.increments(label))
            )


class PayloadAssembler:
    """Delivers each payload once complete. Pending chunks are buffered in ``waiting``, not in executor memory."""

    def __init__(self, workspace: Workspace, part_chunks: int):
        self.deliveries = DeliveryStore(workspace, part_chunks)
        self.waiting = IncrementalTable(
            workspace,
            "waiting",
            SCHEMAS["payload_chunks"],
            self._undelivered,
            near("transfer_id"),
        )

    def _undelivered(self, chunks: DataFrame) -> DataFrame:
        return self.deliveries.table.unseen(chunks, TRANSFER_KEY)

    def load(self, label: str, chunks: DataFrame) -> None:
        """Deliver the transfers that these chunks complete, and buffer the chunks of incomplete transfers."""
        new_chunks = self._undelivered(chunks)
        combined = new_chunks.union(
            self.waiting.unfolded(new_chunks.select(*TRANSFER_KEY).distinct())
        )
        status = materialize(
            chunking.compute_transfer_progress(combined).select(
                *TRANSFER_KEY, "is_complete"
            )
        )
        pending_chunks = chunking.filter_to_transfers(
            chunks, status.filter("NOT is_complete")
        )
        run_concurrently(
            chunks.sparkSession,
            lambda: self.deliveries.deliver(
                label,
                chunking.filter_to_transfers(combined, status.filter("is_complete")),
            ),
            lambda: self.waiting.merge(
                label, pending_chunks.dropDuplicates([*TRANSFER_KEY, "seq"])
            ),
        )

    def incomplete(self) -> DataFrame:
        """Return the progress of each incomplete transfer."""
        return chunking.compute_transfer_progress(self.waiting.read()).drop(
            "is_complete", "n_repeats"
        )


def _get_active_timeouts(verdicts: DataFrame) -> DataFrame:
    latest = verdicts.groupBy(*TRANSFER_KEY).agg(
        expr("max_by(started_at, version) AS started_at"),
        expr("max_by(n_in_time, version) AS n_in_time"),
        expr("max(version) AS version"),
    )
    return latest.filter("n_in_time < n_chunks")


class TimeoutStore:
    """Maintains ``timeouts``: the transfers whose chunks were not all sent within ``minutes`` of their start.

    A late-arriving chunk can retract a timeout, or cause one by moving the start time. Each increment therefore
    re-evaluates the affected transfers from ``receipts``, a log of chunk metadata without the payload bytes.
    """

    def __init__(self, workspace: Workspace, minutes: int):
        workspace.pin("minutes", minutes)
        self._minutes = minutes
        self._receipts = IncrementalTable(
            workspace,
            "receipts",
            _RECEIPT_SCHEMA,
            lambda df: df.distinct(),
            near("transfer_id"),
        )
        self._timeouts = IncrementalTable(
            workspace, "timeouts", _TIMEOUT_SCHEMA, _get_active_timeouts
        )

    def load(self, label: str, chunks: DataFrame) -> None:
        affected_keys = (
            self._receipts.merge(label, chunking.receipts(chunks))
            .select(*TRANSFER_KEY)
            .distinct()
        )
        on_time_counts = chunking.count_on_time_chunks(
            self._receipts.read(affected_keys), self._minutes
        )
        self._timeouts.merge(
            label, on_time_counts.withColumn("version", lit(len(self._timeouts.labels)))
        )

    def read(self) -> DataFrame:
        return self._timeouts.read().drop("version")
