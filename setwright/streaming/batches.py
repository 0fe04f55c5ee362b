"""Helpers for reading a stored table as a stream and processing it in micro-batches."""

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from setwright.sources.tables import SCHEMAS, read_table
from setwright.storage.files import literal_path
from setwright.storage.scratch import scratch_scope
from setwright.storage.workspace import Workspace, parquet_writer

NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# By default, a file stream silently skips new files with a timestamp over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def stream_table(workspace: Workspace, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema, split into several micro-batches.

    Files are streamed in place. A file cannot be split across batches, so if the first run finds fewer files than
    batches, their rows are staged as smaller files in the workspace's ``inbox`` and streamed from there.
    """
    source_df = read_table(workspace.spark, data_dir, name)
    n_files = len(source_df.inputFiles())
    staging_dir = workspace.path("inbox")
    has_started = workspace.files.exists(staging_dir) or workspace.files.exists(
        workspace.path("checkpoint")
    )
    if n_files < NUM_BATCHES and not has_started:
        _stage_input_files(workspace, source_df, staging_dir)

    def read_file_stream(pattern: str, n_input_files: int) -> DataFrame:
        files_per_batch = min(
            max(math.ceil(n_input_files / NUM_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        reader = workspace.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.schema(SCHEMAS[name]).parquet(pattern)

    # A streaming source path must be a glob pattern to match a single file as well as a directory.
    source_stream = read_file_stream(
        f"{literal_path(data_dir.rstrip('/'))}/{{{name}.parquet}}", n_files
    )
    if not workspace.files.exists(staging_dir):
        return source_stream
    copied_paths = json.loads(workspace.files.first_line(f"{staging_dir}/_copied.json"))
    staged_stream = read_file_stream(
        literal_path(staging_dir), len(workspace.files.matching(staging_dir, "part-*"))
    )
    return staged_stream.union(
        source_stream.filter(~col("_metadata.file_path").isin(copied_paths))
    )


def _stage_input_files(
    workspace: Workspace, source_df: DataFrame, staging_dir: str
) -> None:
    rows_per_file = dict(source_df.groupBy("_metadata.file_path").count().collect())
    temp_dir = workspace.prepare(
        parquet_writer(source_df).option(
            "maxRecordsPerFile", math.ceil(sum(rows_per_file.values()) / NUM_BATCHES)
        )
    )
    workspace.files.write_text(
        f"{temp_dir}/_copied.json", json.dumps(list(rows_per_file)) + "\n"
    )
    workspace.files.move(temp_dir, staging_dir)


def process_available_input(workspace: Workspace, writer: DataStreamWriter) -> None:
    """Process all input not yet recorded in the workspace's checkpoint."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=workspace.path("checkpoint")
    ).awaitTermination()


def for_each_batch(
    workspace: Workspace,
    data_dir: str,
    name: str,
    load: Callable[[str, DataFrame], object],
) -> None:
    """Stream a table into ``load(label, batch_df)``. A batch replayed after a restart has the same label and rows.

    The intermediate tables of a batch are released when it ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            load(f"batch-{batch_id}", batch_df)

    process_available_input(
        workspace,
        stream_table(workspace, data_dir, name).writeStream.foreachBatch(process_batch),
    )
