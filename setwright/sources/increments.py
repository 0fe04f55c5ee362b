"""Incremental loading of a growing table, processing each file once.

Rows can arrive arbitrarily late, so progress is tracked by file rather than by timestamp. The unprocessed files found
by a run form a *load*, which is recorded in a manifest before it is read and then split into time-based increments.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from setwright.sources.tables import SCHEMAS, table_path
from setwright.storage.files import literal_path
from setwright.storage.scratch import read_parquet, scratch_scope
from setwright.storage.workspace import Workspace

NUM_INCREMENTS = 2

_FILE_SCHEMA = "path string, length bigint, modified bigint"


def for_each_increment(
    workspace: Workspace,
    data_dir: str,
    table_name: str,
    timestamp_col: str,
    load: Callable[[str, DataFrame], object],
    completed_labels: Collection[str],
) -> None:
    """Call ``load(label, df)`` for each increment of a table whose label is not in ``completed_labels``.

    An increment retried after an interruption has the same label and rows. A rewritten file is treated as new.
    """
    for load_idx, manifest_path in enumerate(
        _plan_loads(workspace, table_path(data_dir, table_name))
    ):
        labels = [f"load-{load_idx}-part-{part}" for part in range(NUM_INCREMENTS)]
        if labels[-1] in completed_labels:
            continue
        file_paths = [
            row.path
            for row in read_parquet(
                workspace.spark, _FILE_SCHEMA, manifest_path
            ).collect()
        ]
        df = read_parquet(workspace.spark, SCHEMAS[table_name], *file_paths)
        for label, increment in zip(
            labels, _split_by_time(df, timestamp_col), strict=True
        ):
            if label not in completed_labels:
                with scratch_scope(workspace.spark):
                    load(label, increment)


def _plan_loads(workspace: Workspace, source_path: str) -> list[str]:
    """Write a manifest for any new files and return the manifest paths of all loads, oldest first."""
    spark = workspace.spark
    manifest_paths = [
        entry.path for entry in workspace.files.entries(workspace.path("loads"))
    ]
    new_files = (
        spark.read.format("binaryFile")
        .load(literal_path(source_path))
        .selectExpr("path", "length", "unix_micros(modificationTime) AS modified")
    )
    if manifest_paths:
        new_files = new_files.exceptAll(
            read_parquet(spark, _FILE_SCHEMA, *manifest_paths)
        )
    if not new_files.isEmpty():
        manifest_paths.append(workspace.path(f"loads/{len(manifest_paths):09d}"))
        workspace.files.move(
            workspace.prepare(new_files.write.format("parquet")), manifest_paths[-1]
        )
    return manifest_paths


def _split_by_time(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split rows into equal intervals of ``timestamp_col``. Rows with a null timestamp go into the last interval."""
    min_ts, max_ts = df.selectExpr(
        f"min({timestamp_col})", f"max({timestamp_col})"
    ).first()
    increments = []
    for step in range(1, NUM_INCREMENTS):
        upper_bound = (
            f"TIMESTAMP_NTZ '{min_ts + (max_ts - min_ts) * step // NUM_INCREMENTS}'"
            if min_ts
            else "NULL"
        )
        increments.append(df.filter(f"{timestamp_col} <= {upper_bound}"))
        df = df.filter(f"{timestamp_col} > {upper_bound} OR {timestamp_col} IS NULL")
    return [*increments, df]
