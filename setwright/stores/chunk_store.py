"""Content-addressed payload storage, with chunks deduplicated by digest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.errors import VerificationError
from setwright.functions import symbols
from setwright.operators.chunks import split_payloads
from setwright.skew import skew_join
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable, near, hash_bucket_expr

_DIGEST = symbols.digest("chunk")
_INDEX_SCHEMA = "chunk_digest string, n_bytes int"
_MANIFEST_SCHEMA = "payload_id bigint, seq int, n_chunks int, chunk_digest string"


class ChunkStore:
    """Stores bytes by ``chunk_digest`` in ``chunks``, and each payload's digests by ``seq`` in ``manifests``.

    Loads look up digests in ``chunk_index`` to avoid reading or rewriting stored bytes.
    """

    def __init__(self, workspace: Workspace):
        self.chunks = IncrementalTable(
            workspace, "chunks", f"{_INDEX_SCHEMA}, chunk binary"
        )
        self._index = IncrementalTable(
            workspace,
            "chunk_index",
            _INDEX_SCHEMA,
            locality=hash_bucket_expr("chunk_digest"),
        )
        self.manifests = IncrementalTable(
            workspace, "manifests", _MANIFEST_SCHEMA, locality=near("payload_id")
        )

    def load(self, label: str, payloads: DataFrame) -> None:
        """Add payloads that have no manifest yet. Chunks are written first to avoid dangling manifest references."""
        new_payloads = self.manifests.unseen(payloads, ["payload_id"])
        chunks = split_payloads(new_payloads).selectExpr(
            "*", f"{_DIGEST} AS chunk_digest", "length(chunk) AS n_bytes"
        )
        new_chunks = self._index.unseen(
            chunks.select("chunk_digest", "n_bytes", "chunk"), ["chunk_digest"]
        )
        self._index.merge(
            label, self.chunks.merge(label, new_chunks.dropDuplicates(["chunk_digest"]))
        )
        self.manifests.merge(label, chunks)

    def restore_chunks(self) -> DataFrame:
        """Return the chunks of all stored payloads as ``payload_id``, ``seq``, ``n_chunks`` and ``chunk``."""
        restored = skew_join(
            self.manifests.read(), self.chunks.read(), ["chunk_digest"]
        )
        return restored.select("payload_id", "seq", "n_chunks", "chunk")

    def verify(self, payloads: DataFrame) -> None:
        """Raise ``VerificationError`` unless every payload can be restored from the manifests and stored chunks.

        Stored chunks are rehashed and compared by position, so the check shuffles digests instead of raw bytes.
        """
        position_cols = ["payload_id", "seq", "n_chunks"]
        stored_digests = self.chunks.read().selectExpr(
            "chunk_digest", f"{_DIGEST} AS content"
        )
        restored = skew_join(self.manifests.read(), stored_digests, ["chunk_digest"])
        expected = split_payloads(payloads).selectExpr(
            *position_cols,
            f"{_DIGEST} AS content",
            "1 AS n_expected",
            "0 AS n_restored",
        )
        mismatches = (
            expected.union(restored.selectExpr(*position_cols, "content", "0", "1"))
            .groupBy(*position_cols, "content")
            .agg(expr("max(n_expected) = 1 AND sum(n_restored) != 1 AS is_faulty"))
            .filter("is_faulty")
        )
        if mismatch := mismatches.first():
            raise VerificationError(
                f"the store does not restore chunk {mismatch.seq} of payload {mismatch.payload_id}"
            )

    def usage(self) -> DataFrame:
        """Return each chunk's size (``n_bytes``), reference count (``n_uses``) and payload count (``n_payloads``)."""
        ref_counts = (
            self.manifests.read()
            .groupBy("chunk_digest")
            .agg(
                expr("count(*) AS n_uses"),
                expr("count(DISTINCT payload_id) AS n_payloads"),
            )
        )
        return self._index.read().join(ref_counts, "chunk_digest")
