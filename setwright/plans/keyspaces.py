"""Jobs that expand and search the keyspaces of search tasks."""

import math

from pyspark.sql import DataFrame, SparkSession

from setwright.functions import symbols
from setwright.operators import keyspace
from setwright.sources.tables import read_table
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable
from setwright.stores.recovery_results import SETTLED_SCHEMA

# About one minute of work per batch, which bounds the progress lost if a run is interrupted.
WORDS_PER_CORE_AND_WAVE = 100_000_000


def _quarantine_rejected(
    workspace: Workspace, requests: DataFrame, reason_expr: str
) -> DataFrame:
    """Deduplicate requests, write those with a rejection reason to ``refused``, and return the rest."""
    validated = materialize(
        requests.distinct().selectExpr("*", f"{reason_expr} AS reason")
    )
    workspace.write("refused", validated.filter("reason IS NOT NULL"))
    return validated.filter("reason IS NULL").drop("reason")


def expand_permutations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate all permutations of each distinct symbol set, writing invalid or oversized sets to ``refused``."""
    workspace = Workspace(spark, "expand_permutations", output_dir)
    requests = read_table(spark, data_dir, "search_tasks").select("symbols")
    accepted = _quarantine_rejected(
        workspace, requests, keyspace.permutation_rejection_reason("symbols")
    )
    return keyspace.expand_permutations(accepted, "symbols")


def expand_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enumerate each distinct keyspace's words and ranks, writing invalid or oversized keyspaces to ``refused``."""
    workspace = Workspace(spark, "expand_words", output_dir)
    requests = read_table(spark, data_dir, "search_tasks").select(
        "symbols", "word_length"
    )
    accepted = _quarantine_rejected(
        workspace, requests, keyspace.word_rejection_reason("symbols", "word_length")
    )
    return keyspace.expand_words(accepted, "symbols")


def match_keyspace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words_per_wave: int | None = None,
) -> DataFrame:
    """Search each task's keyspace for a word matching its digest, and write ``results``.

    Keyspaces are searched in batches (waves). Each batch checkpoints its keyspaces, target digests and matching words
    to ``finished_keyspaces``, so a rerun with the same output directory searches only the remaining targets.
    """
    workspace = Workspace(spark, "match_keyspace", output_dir)
    checkpoint = IncrementalTable(workspace, "finished_keyspaces", SETTLED_SCHEMA)
    tasks = keyspace.with_symbol_set(
        keyspace.validate_tasks(read_table(spark, data_dir, "search_tasks")), "symbols"
    )
    targets = tasks.filter("refusal IS NULL").select(*keyspace.TARGET_KEY).distinct()
    pending_targets = materialize(
        targets.join(checkpoint.read(), keyspace.TARGET_KEY, "left_anti")
    )

    keyspaces = pending_targets.select("symbol_set", "word_length").distinct()
    n_words = (
        keyspaces.selectExpr(
            f"sum({symbols.keyspace_size('symbol_set', 'word_length')})"
        ).first()[0]
        or 0
    )
    n_waves = math.ceil(
        n_words
        / (
            words_per_wave
            or WORDS_PER_CORE_AND_WAVE * spark.sparkContext.defaultParallelism
        )
    )
    workspace.report("work", n_words=int(n_words), n_waves=n_waves)
    scheduled_targets = pending_targets.selectExpr(
        "*", f"pmod(xxhash64(symbol_set, word_length), {n_waves}) AS wave"
    )
    for wave in range(n_waves):
        batch = scheduled_targets.filter(f"wave = {wave}")
        checkpoint.merge(
            f"wave-{len(checkpoint.labels)}",
            batch.join(keyspace.find_words(batch), keyspace.TARGET_KEY, "left"),
        )

    results = keyspace.with_search_status(tasks, checkpoint.read()).selectExpr(
        "task_id",
        "status",
        "plaintext",
        f"{symbols.word_rank('symbols', 'plaintext')} AS word_rank",
    )
    return workspace.write("results", results)
