"""Intermediate tables in the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from setwright.errors import InputError
from setwright.storage.files import FileSystem, literal_path

_scratch_roots: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="setwright-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage. It is deleted on application exit."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _scratch_roots:
        root = f"{shared_dir}/setwright/scratch-{uuid.uuid4().hex}"
        FileSystem(spark, root).make_temporary(root)
        _scratch_roots[shared_dir] = root
    return _scratch_roots[shared_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when its scope or the application ends."""
    return f"{_scope.get() or get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit. DataFrames must not read them afterwards."""
    scope_dir = new_scratch_path(spark)
    cleanup = FileSystem(spark, scope_dir).make_temporary(scope_dir)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        cleanup()


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet paths with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, tolerates executor loss, avoids recomputation across consumers, and gives the
    optimizer an actual size instead of an estimate.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path)
    return read_parquet(spark, df.schema, path)
