"""Test the physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest

from setwright.literals import create_local_dataframe
from setwright.operators import bitmaps, hints
from setwright.plans import bitmaps as bitmap_jobs
from setwright.plans import bloom, profiling, recovery, transfers, typed_tables, uploads
from setwright.skew import skew_join


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def like_a_cluster(spark):
    """Return a session that simulates cluster-scale data by disabling auto-broadcast and lowering AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.mark.parametrize(
    "job",
    [
        typed_tables.discover_inds,
        uploads.scan_csv_dialect,
        recovery.attach_hint_matches,
        bitmap_jobs.bitmap_overlap_join,
        bloom.bloom_skip_index,
        transfers.reassemble_payloads,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "EvalPython|MapInArrow|InPandas|Cartesian|NestedLoop",
        get_final_plan(job(spark, sample_dir)),
    )


def test_profiling_scans_parses_and_shuffles_data_once(spark, sample_dir):
    plan = get_final_plan(profiling.column_containment(spark, sample_dir))
    assert (
        plan.count("FileScan")
        == plan.count("regexp_extract_all")
        == plan.count("hashpartitioning(value")
        == 1
    )
    assert "ReadSchema: struct<file_id:bigint,line_text:string>" in plan


def test_candidates_are_hashed_once_and_never_shuffled(spark):
    targets_df = create_local_dataframe(
        spark, [("abcdef", "0" * 64)], "symbol_set string, hint_digest string"
    )
    plan = get_final_plan(hints.enumerate_hints(targets_df))
    assert plan.count("sha2") == 1
    assert "Exchange" not in plan[: plan.index("sha2")]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(like_a_cluster):
    skewed_df = like_a_cluster.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg({"text": "max", "count": "max"})
    )


def test_skewed_bitmap_words_are_split_across_tasks(like_a_cluster):
    catalog_df = bitmaps.with_word_count(
        like_a_cluster.range(1000).selectExpr("id AS bitmap_id", "1L << 30 AS capacity")
    )
    marks_df = like_a_cluster.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS bitmap_id",
        "pmod(xxhash64(id), 1 << 30) AS pos",
    )
    assert "skew=true" in get_final_plan(
        bitmaps.compute_statistics(bitmaps.build_from_marks(catalog_df, marks_df))
    )
