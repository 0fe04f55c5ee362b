"""Persistent stores for digest search results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.operators import keyspace, recovery
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable, near, hash_bucket_expr

RESULT_SCHEMA = (
    "record_id bigint, issued_at timestamp_ntz, status string, plaintext string"
)
SETTLED_SCHEMA = "symbol_set string, word_length int, digest string, plaintext string"
_LEDGER_SCHEMA = (
    "digest string, n_tasks bigint, plaintext string, solved_at timestamp_ntz"
)


class LatestResultStore:
    """Maintains ``results``: one row per ``record_id``, for the latest loaded version of the record."""

    def __init__(self, workspace: Workspace):
        self.table = IncrementalTable(
            workspace,
            "results",
            RESULT_SCHEMA,
            recovery.latest_versions,
            near("record_id"),
        )

    def load(self, label: str, records: DataFrame) -> None:
        """Solve the records that are new or newer than their stored result, and upsert the results."""
        if label in self.table.labels:
            return
        existing_results = self.table.read(records.select("record_id").distinct())
        changed_records = (
            recovery.latest_versions(records.drop("holder"))
            .join(
                existing_results.selectExpr("record_id", "issued_at AS stored_at"),
                "record_id",
                "left",
            )
            .filter("stored_at IS NULL OR stored_at < issued_at")
            .drop("stored_at")
        )
        self.table.merge(label, recovery.solve(materialize(changed_records)))


class SearchResultCache:
    """Caches search results in ``settled``: the plaintext for each keyspace and digest, or null if none matched."""

    def __init__(self, workspace: Workspace):
        self._table = IncrementalTable(
            workspace, "settled", SETTLED_SCHEMA, locality=hash_bucket_expr("digest")
        )

    def find(self, label: str, targets: DataFrame) -> DataFrame:
        """Find plaintexts for ``targets``, searching only for those not cached by an earlier increment."""
        targets = targets.select(*keyspace.TARGET_KEY).distinct()
        uncached = self._table.unseen(targets, keyspace.TARGET_KEY)
        self._table.merge(
            label,
            uncached.join(keyspace.find_words(uncached), keyspace.TARGET_KEY, "left"),
        )
        return self._table.read(targets)


def _sum_backlog_changes(changes: DataFrame) -> DataFrame:
    return changes.selectExpr("sum(n_pending) AS n_pending")


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("digest").agg(
        expr("sum(n_tasks) AS n_tasks"),
        expr("min(plaintext) AS plaintext"),
        expr("min(solved_at) AS solved_at"),
    )


class DigestLedger:
    """Maintains ``ledger``: every digest requested by a search task, with its plaintext once found.

    ``backlog_changes`` stores each increment's net change in the number of pending digests.
    """

    def __init__(self, workspace: Workspace):
        self.table = IncrementalTable(
            workspace,
            "ledger",
            _LEDGER_SCHEMA,
            _merge_entries,
            hash_bucket_expr("digest"),
        )
        self._backlog = IncrementalTable(
            workspace, "backlog_changes", "n_pending bigint", _sum_backlog_changes
        )
        self._settled = SearchResultCache(workspace)

    def load(self, label: str, tasks: DataFrame) -> None:
        """Search the tasks' keyspaces and merge the results by digest."""
        if label in self.table.labels:
            return
        requests = keyspace.validate_tasks(tasks.filter("digest IS NOT NULL"))
        results = keyspace.search(
            requests, partial(self._settled.find, label)
        ).selectExpr(
            "digest",
            "1L AS n_tasks",
            "plaintext",
            "IF(status = 'solved', queued_at, NULL) AS solved_at",
        )
        entries = materialize(_merge_entries(results))
        existing = self.table.read(entries.select("digest")).selectExpr(
            "digest", "solved_at IS NULL AS was_pending"
        )
        delta_expr = "count_if(solved_at IS NULL AND was_pending IS NOT FALSE) - count_if(was_pending) AS n_pending"
        self._backlog.merge(
            label, entries.join(existing, "digest", "left").selectExpr(delta_expr)
        )
        self.table.merge(label, entries)

    def n_pending(self) -> int:
        return sum(row.n_pending for row in self._backlog.read().collect())

    def read(self) -> DataFrame:
        """Return each digest's task count, status, plaintext and the queue time of its first successful task."""
        return self.table.read().selectExpr(
            "digest",
            "n_tasks",
            "IF(solved_at IS NULL, 'pending', 'solved') AS status",
            "plaintext",
            "solved_at",
        )
