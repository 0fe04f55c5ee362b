"""Manage a job's output directory."""

import json
import logging
import uuid
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_replace, substring

from setwright.errors import InputError
from setwright.literals import create_local_dataframe
from setwright.storage.files import FileSystem
from setwright.storage.scratch import read_parquet, get_shared_folder

logger = logging.getLogger("setwright")

_MAX_PARTITION_LABEL_LENGTH = 60

# By default, Parquet buffers at least 100 rows before checking the page size, which is too many for 100 MB rows.
_PAGE_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


class Writer(Protocol):
    """An object that saves output to a new directory, such as a DataFrame writer or an ML model writer."""

    def save(self, path: str) -> None: ...


class Workspace:
    """The named outputs of a job, each in its own subdirectory of ``root``.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. A job rerun with the same ``root`` replaces
    its outputs or resumes from them. Nothing is deleted: an output is replaced only after the new version is fully
    written, and the previous version is archived under ``_replaced``.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.job = job
        self.root = (
            root.rstrip("/")
            if root
            else f"{get_shared_folder(spark)}/setwright/{job}-{uuid.uuid4().hex}"
        )
        self.files = FileSystem(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, writer: Writer) -> str:
        """Save the output ``name`` using a configured writer and return its path."""
        target_path = self.path(name)
        if not self.files.exists(target_path):
            writer.save(target_path)
            return target_path
        staging_path = self.prepare(writer)
        self.files.move(target_path, self.path(f"_replaced/{name}-{uuid.uuid4().hex}"))
        self.files.move(staging_path, target_path)
        return target_path

    def prepare(self, writer: Writer) -> str:
        """Write to a staging directory hidden from readers and return its path, for the caller to commit by rename."""
        path = self.path(f"_unfinished/{uuid.uuid4().hex}")
        writer.save(path)
        return path

    def write(
        self, name: str, df: DataFrame, folder_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by ``folder_by``, and read it back."""
        path = self.save(name, parquet_writer(df, folder_by))
        return read_parquet(self.spark, df.schema, path).drop("folder")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet output from this or an earlier run, or return an empty DataFrame if it does not exist."""
        path = self.path(name)
        if not self.files.exists(path):
            return create_local_dataframe(self.spark, [], schema)
        return read_parquet(self.spark, schema, path)

    def report(self, name: str, **metrics: object) -> None:
        """Log metrics and save them to ``<name>.json``."""
        text = json.dumps(metrics, default=str)
        logger.info("%s: %s %s", self.job, name, text)
        self.files.write_text(self.path(f"{name}.json"), text + "\n")

    def pin(self, name: str, setting: object) -> None:
        """Persist a setting that stored state depends on. Raise ``InputError`` if a different value is already saved."""
        path = self.path(f"{name}.json")
        text = json.dumps(setting)
        pinned = self.files.first_line(path) if self.files.exists(path) else None
        if pinned is None:
            self.files.write_text(path, text + "\n")
        elif pinned != text:
            raise InputError(
                f"{self.root} was started with other {name}; use a new output folder"
            )


def parquet_writer(df: DataFrame, folder_by: str | None = None) -> DataFrameWriter:
    """Build a Parquet writer. Partitioning uses a sanitized copy of ``folder_by``, preserving the original column."""
    writer = df.write
    if folder_by:
        writer = df.withColumn("folder", _partition_label(folder_by)).write.partitionBy(
            "folder"
        )
    has_binary_column = any(dtype == "binary" for _, dtype in df.dtypes)
    return writer.format("parquet").options(
        **(_PAGE_SIZE_CHECK_OPTIONS if has_binary_column else {})
    )


def _partition_label(column: str) -> Column:
    return substring(
        regexp_replace(column, "[^A-Za-z0-9_.-]", "_"), 1, _MAX_PARTITION_LABEL_LENGTH
    )
