"""Helpers for building small test inputs and comparing results."""

import hashlib
import json
import struct
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from setwright.sources.tables import SCHEMAS


def at(**offset):
    """Return the timestamp at the given offset from 2025-03-08 00:00 (a Saturday)."""
    return datetime(2025, 3, 8) + timedelta(**offset)


def sha(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def pack_words(*words):
    return struct.pack(f">i{len(words)}q", len(words), *words)


def make_arrow_table(table_name, rows):
    if isinstance(rows, pa.Table):
        return rows
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, tables):
    """Write each table as a single Parquet file. Row values must follow the declared schema's column order."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def to_row_multiset(result):
    """Return the rows of a DataFrame or an Arrow table as a multiset of tuples."""
    return Counter(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def assert_matches_sql(result, data_dir, sql):
    actual = _as_arrow(result)
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert to_row_multiset(actual) == to_row_multiset(expected)


def prefetch_results(request, func):
    """Submit ``func`` for each selected test that uses the calling fixture, and yield a result lookup function.

    ``func`` is called with each test's parameters. Jobs on small tables mostly wait, so several run concurrently.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        item.nodeid: pool.submit(func, **item.callspec.params) for item in test_items
    }
    yield lambda test_request: futures[test_request.node.nodeid].result()
    pool.shutdown(cancel_futures=True)


def read_report(output_dir, name):
    return json.loads((Path(output_dir) / f"{name}.json").read_text())


def read_text_lines(output_dir):
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


def read_output(spark, output_dir, name, *columns):
    """Return the rows of a job's Parquet output, sorted with nulls first."""
    rows = to_row_multiset(
        spark.read.parquet(str(Path(output_dir) / name)).select(*columns)
    ).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def measured_work(spark):
    """Yield a counter that is filled on exit with the block's ``rows_read``, ``rows_written`` and shuffle metrics."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from its status store first. They ran no tasks, so they are safe to ignore.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(),
            rows_written=stage.outputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )
