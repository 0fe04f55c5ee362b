"""Tests for workspace outputs, incremental tables and the shared scratch folder."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from setwright.errors import InputError
from setwright.literals import create_local_dataframe
from setwright.storage.scratch import materialize, get_shared_folder
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable
from tests.support import to_row_multiset

SCHEMA = "key string, total bigint"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, "test", str(tmp_path / "out [1]"))


def totals(workspace):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total")).filter("total != 0")

    return IncrementalTable(workspace, "totals", SCHEMA, sum_by_key)


def test_increments_insert_update_and_delete_across_snapshots_and_restarts(
    spark, workspace
):
    assert totals(workspace).read().isEmpty()
    for step in range(7):
        increment_df = create_local_dataframe(
            spark,
            [("always", 1), ("toggled", (-1) ** step), (f"only {step}", 5)],
            SCHEMA,
        )
        totals(workspace).merge(f"step-{step}", increment_df)
        totals(workspace).merge("step-0", increment_df)
        expected = {
            ("always", step + 1),
            *((f"only {i}", 5) for i in range(step + 1)),
            *[("toggled", 1)][step % 2 :],
        }
        assert sorted(to_row_multiset(totals(workspace).read()).elements()) == sorted(
            expected
        )
    assert workspace.files.matching(workspace.path("totals"), "*-snapshot")
    assert list(
        to_row_multiset(
            totals(workspace).read(
                create_local_dataframe(spark, [("always",)], "key string")
            )
        )
    ) == [("always", 7)]


def test_uncommitted_increment_is_ignored_and_can_be_retried(spark, workspace):
    increment_df = create_local_dataframe(spark, [("a", 1)], SCHEMA)
    writer_without_marker = increment_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(workspace.path("totals/000000000-first"))
    assert totals(workspace).labels == []
    totals(workspace).merge("first", increment_df)
    assert list(to_row_multiset(totals(workspace).read())) == [("a", 1)]


def test_output_is_replaced_only_on_success_and_previous_version_is_archived(
    spark, workspace
):
    workspace.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        workspace.write("numbers", spark.range(3).selectExpr("1 div id AS id"))
    assert workspace.read("numbers", "id bigint").count() == 3
    assert workspace.write("numbers", spark.range(5)).count() == 5
    assert (
        len(workspace.files.matching(workspace.root, "_replaced/numbers-*/_SUCCESS"))
        == 1
    )


def test_resume_rejects_changed_settings(workspace):
    workspace.pin("columns", ["a", "b"])
    workspace.pin("columns", ["a", "b"])
    with pytest.raises(InputError, match="other columns"):
        workspace.pin("columns", ["a"])


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in materialize(spark.range(3)).inputFiles()[0]
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
