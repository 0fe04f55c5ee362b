"""Streaming digest searches over hint records and search tasks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from setwright.operators import recovery
from setwright.storage.workspace import Workspace
from setwright.stores.hint_digests import HintDigestStore
from setwright.stores.incremental import IncrementalTable, near
from setwright.stores.recovery_results import (
    RESULT_SCHEMA,
    DigestLedger,
    SearchResultCache,
)
from setwright.streaming.batches import for_each_batch


def stream_recover_from_hints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hint_table_dir: str | None = None,
) -> DataFrame:
    """Solve records as they arrive and append each to ``results`` once, ignoring duplicates.

    Each alphabet's hints are enumerated once and cached in ``hint_digests``, and no target is searched for twice. If
    ``hint_table_dir`` is set, e.g. to the output directory of ``build_hint_digest_table``, hints are cached there.
    """
    workspace = Workspace(spark, "stream_recover_from_hints", output_dir)
    results = IncrementalTable(
        workspace, "results", RESULT_SCHEMA, locality=near("record_id")
    )
    hints = HintDigestStore(
        Workspace(spark, workspace.job, hint_table_dir) if hint_table_dir else workspace
    )
    cache = SearchResultCache(workspace)

    def load_batch(label: str, records: DataFrame) -> None:
        if label not in results.labels:
            new_records = results.unseen(records.drop("holder"), recovery.RECORD_KEY)
            results.merge(
                label,
                recovery.solve(
                    new_records, matcher=hints.match, finder=partial(cache.find, label)
                ),
            )

    for_each_batch(workspace, data_dir, "hint_records", load_batch)
    return results.read()


def stream_search_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run incoming search tasks, track solved and pending digests in ``ledger``, and report the backlog size."""
    workspace = Workspace(spark, "stream_search_backlog", output_dir)
    ledger = DigestLedger(workspace)

    def load_batch(label: str, tasks: DataFrame) -> None:
        ledger.load(label, tasks)
        workspace.report("backlog", batch=label, n_pending=ledger.n_pending())

    for_each_batch(workspace, data_dir, "search_tasks", load_batch)
    return ledger.read()
