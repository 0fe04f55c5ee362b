"""Test Bloom filter jobs with approximate or nondeterministic output against exact results."""

import pytest

from setwright.errors import InputError, VerificationError
from setwright.operators import bitmap_packing, bloom
from setwright.operators.bloom import FilterSpec
from setwright.plans import bloom as jobs
from setwright.plans import bloom_sql
from setwright.storage.workspace import Workspace
from setwright.streaming.bloom import stream_bloom_first_seen
from tests.support import (
    at,
    pack_words,
    read_output,
    read_report,
    to_row_multiset,
    run_sql,
    sha,
    write_tables,
)


@pytest.mark.parametrize("size_bits", [1000, bloom.DEFAULT_SIZE_BITS, 2**40])
def test_semi_join_keeps_each_member_once_with_few_false_positives(spark, size_bits):
    filter_df = bloom.build_filters(spark.range(100), "id", FilterSpec(size_bits))
    matched_ids = sorted(
        row.id for row in bloom.semi_join(spark.range(2000), "id", filter_df).collect()
    )
    assert matched_ids[:100] == list(range(100))
    assert len(matched_ids) - 100 <= 2 * 1900 * 100 / size_bits


@pytest.mark.parametrize("hash_name", ["xxhash64", "sha256"])
def test_filter_has_no_false_negatives_across_probe_types(spark, hash_name):
    spec = FilterSpec(hash_name=hash_name)
    numbers_df = spark.range(-500, 500)
    date_expr = "date_add(DATE '2025-01-01', int(id))"
    probes = {
        "id": [
            f"CAST(id AS {data_type})"
            for data_type in ("int", "smallint", "decimal(9, 2)", "double", "string")
        ],
        "id / 4": ["CAST(id / 4 AS decimal(9, 3))", "float(id / 4)"],
        date_expr: [f"CAST({date_expr} AS timestamp_ntz)"],
    }
    for build_expr, probe_exprs in probes.items():
        filter_df = bloom.build_filters(numbers_df, build_expr, spec)
        assert {
            bloom.semi_join(numbers_df, probe_expr, filter_df, spec).count()
            for probe_expr in probe_exprs
        } == {1000}


def test_jobs_accept_filter_size_and_resume_from_stored_filters(spark, tmp_path):
    # The fingerprint of a bitset with a single small word is 1234 XOR that word.
    def write_feed(name, *elements):
        rows = [
            (set_id, source, pack_words(bucket ^ 1234), at())
            for set_id, (source, bucket) in enumerate(elements)
        ]
        return write_tables(tmp_path / name, {"packed_sets": rows})

    monday_dir = write_feed("monday", ("feed_00", 1), ("b", 2))
    tuesday_dir = write_feed("tuesday", ("b", 101), ("b", 2), ("feed_00", 3))
    jobs.bloom_build(spark, monday_dir, str(tmp_path), size_bits=100)
    options = {"size_bits": 100, "start_from": [str(tmp_path / "filters")]}
    assert sorted(to_row_multiset(jobs.bloom_build(spark, tuesday_dir, **options))) == [
        ("b", 0, 0b110),
        ("feed_00", 0, 0b1010),
    ]
    assert list(
        to_row_multiset(jobs.bloom_semi_join(spark, tuesday_dir, **options))
    ) == [(0, "b", 1)]
    assert [
        row[-1]
        for row in sorted(
            to_row_multiset(jobs.bloom_first_seen(spark, tuesday_dir, **options))
        )
    ] == [True, False, True]
    assert sorted(
        to_row_multiset(stream_bloom_first_seen(spark, tuesday_dir, **options))
    ) == [(3, 2)]

    workspace = Workspace(spark, "test", str(tmp_path / "kept"))
    for _ in range(2):
        stats = sorted(
            to_row_multiset(jobs.keep_filters(workspace, tuesday_dir, **options))
        )
        assert stats == [(100, "b", 2, 3, 2, 1, 3), (100, "feed_00", 2, 4, 1, 0, 3)]
    assert read_output(
        spark, workspace.root, "union", "word", "size_bits", "hash_name"
    ) == [(0b1110, 100, "fingerprint")]
    with pytest.raises(InputError, match="differ"):
        jobs.bloom_build(spark, tuesday_dir, start_from=options["start_from"])
    with pytest.raises(InputError, match="other filter_settings"):
        jobs.keep_filters(workspace, tuesday_dir, size_bits=101)


@pytest.mark.parametrize("broadcast_bits", [1, bloom.BROADCAST_SIZE_BITS])
def test_prefilter_keeps_all_members_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bits
):
    monkeypatch.setattr(bloom, "BROADCAST_SIZE_BITS", broadcast_bits)
    df = spark.range(1000).selectExpr("-id AS other", "id")
    assert to_row_multiset(
        bloom.prefilter(df, "id", spark.range(100))
    ) == to_row_multiset(df.filter("id < 100"))


def test_portable_hash_is_reproducible_without_spark(spark):
    filter_df = bloom.build_filters(spark.range(50), "id", FilterSpec(2048, "sha256"))
    assert set(to_row_multiset(bloom.explode_set_buckets(filter_df, []))) == {
        (int(sha(str(i))[:15], 16) % 2048,) for i in range(50)
    }


def test_merging_filters_equals_building_one_from_all_elements(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS day")
    spec = FilterSpec(4096)
    merged_df = bloom.merge_filters(bloom.build_filters(df, "id", spec, ["day"]))
    assert to_row_multiset(merged_df) == to_row_multiset(
        bloom.build_filters(df, "id", spec)
    )


@pytest.mark.parametrize("other", [FilterSpec(100), FilterSpec(128, "fingerprint")])
def test_merge_rejects_mismatched_size_or_hash(spark, other):
    df = spark.sql("SELECT X'00000000' AS element")
    with pytest.raises(InputError, match="differ"):
        bloom.merge_filters(
            bloom.build_filters(df, "element", FilterSpec(128)).union(
                bloom.build_filters(df, "element", other)
            )
        )


def test_elements_in_initial_filter_are_not_flagged_as_new(spark):
    events_df = bloom.with_bucket(
        spark.range(6).selectExpr("id", "id % 3 AS element"), "element", FilterSpec()
    )
    flagged_df = bloom.flag_first_seen(
        events_df,
        [],
        ["id"],
        start=bloom.build_filters(spark.range(1), "id", FilterSpec()),
    )
    assert sorted(row.id for row in flagged_df.filter("is_new").collect()) == [1, 2]


def test_skipped_elements_are_counted(spark, odd_dir, tmp_path):
    jobs.bloom_build(spark, odd_dir, str(tmp_path))
    assert read_report(tmp_path, "skipped") == {"n_skipped": 24}
    assert FilterSpec.of(spark.read.parquet(str(tmp_path / "filters"))) == FilterSpec(
        167_772_160, "fingerprint"
    )


def test_filter_transfer_fails_verification_when_chunk_is_missing(
    spark, odd_dir, monkeypatch
):
    original_pack = bitmap_packing.pack_into_chunks
    monkeypatch.setattr(
        bitmap_packing,
        "pack_into_chunks",
        lambda *args: original_pack(*args).filter("seq > 0"),
    )
    with pytest.raises(VerificationError):
        jobs.ship_bloom_filter(spark, odd_dir)


def test_distinct_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in to_row_multiset(run_sql(data_dir, bloom_sql.EXACT_RUNNING_DISTINCT))
    }
    estimated = {
        row[:3]: row[3]
        for row in to_row_multiset(jobs.bloom_distinct_estimate(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.01)


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(spark, data_dir):
    count_sql = "SELECT l_orderkey, count(*) FROM lineitem {} GROUP BY ALL"
    urgent_join = (
        "SEMI JOIN orders ON o_orderkey = l_orderkey AND o_orderpriority = '1-URGENT'"
    )
    exact, unfiltered = (
        to_row_multiset(run_sql(data_dir, count_sql.format(join)))
        for join in (urgent_join, "")
    )
    candidates = to_row_multiset(jobs.bloom_prefilter_rows(spark, data_dir))
    assert exact <= candidates <= unfiltered
    assert len(candidates - exact) <= 10


def test_skip_index_lists_all_months_per_part_with_few_false_positives(spark, data_dir):
    ship_months_sql = """SELECT DISTINCT p_partkey, date_trunc('month', l_shipdate)::DATE
                   FROM lineitem JOIN part ON p_partkey = l_partkey WHERE l_shipdate IS NOT NULL"""
    exact = to_row_multiset(run_sql(data_dir, ship_months_sql))
    candidates = to_row_multiset(jobs.bloom_skip_index(spark, data_dir))
    assert exact <= candidates
    assert (candidates - exact).total() <= 5


def test_streaming_filter_deduplicates_by_bucket(spark, data_dir):
    bucket_by_set_id = {
        set_id: bucket
        for set_id, _, bucket, _ in to_row_multiset(
            run_sql(data_dir, bloom_sql.FIRST_SEEN)
        )
    }
    deduplicated_rows = stream_bloom_first_seen(spark, data_dir).collect()
    assert sorted(row.bucket for row in deduplicated_rows) == sorted(
        set(bucket_by_set_id.values())
    )
    assert all(bucket_by_set_id[row.set_id] == row.bucket for row in deduplicated_rows)
