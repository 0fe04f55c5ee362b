"""Incremental and streaming jobs give the same result after a stop, a rerun or the arrival of more input."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from setwright.concurrency import run_concurrently
from setwright.literals import create_local_dataframe
from setwright.operators import keyspace
from setwright.plans import (
    bitmaps,
    bitmaps_sql,
    bloom,
    bloom_sql,
    keyspaces,
    keyspaces_sql,
    profiling,
    profiling_sql,
    recovery,
    recovery_sql,
    transfers,
    transfers_sql,
)
from setwright.sources.tables import SCHEMAS
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores import incremental
from setwright.stores.incremental import IncrementalTable
from setwright.stores.recovery_results import LatestResultStore
from setwright.streaming.batches import for_each_batch
from setwright.streaming.bitmaps import stream_bitmap_build, stream_bitmap_changes
from setwright.streaming.bloom import stream_bloom_first_seen
from setwright.streaming.profiling import stream_discover_inds
from setwright.streaming.recovery import (
    stream_recover_from_hints,
    stream_search_backlog,
)
from setwright.streaming.transfers import (
    stream_reassemble_payloads,
    stream_transfer_timeouts,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    pack_words,
    read_report,
    to_row_multiset,
    prefetch_results,
    sha,
    write_tables,
)


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def run_until_stopped(spark):
    """Run a job and stop it right after it has merged so many increments, before anything else has recorded that."""
    merge, countdowns = IncrementalTable.merge, {}

    def merge_then_stop(table, label, rows):
        watched = [
            folder for folder in Path(table.path).parents if folder in countdowns
        ]
        n_left = next(countdowns[watched[0]]) if watched else 1
        stored = merge(table, label, rows) if n_left >= 0 else None
        if n_left <= 0:
            raise Stopped("stopped on purpose")
        return stored

    def run(n_merges, job, data_dir, output_dir, **options):
        countdowns[output_dir] = itertools.count(n_merges - 1, -1)
        with pytest.raises((Stopped, StreamingQueryException), match="on purpose"):
            job(spark, data_dir, str(output_dir), **options)
        del countdowns[output_dir]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(IncrementalTable, "merge", merge_then_stop)
        # The tables behave as large, old ones do.
        patch.setattr(incremental, "FEWEST_TO_COMPACT", 2)
        patch.setattr(incremental, "PREFILTER_FROM_BYTES", 1)
        yield run


# Jobs that keep several tables are stopped between the merges of their second increment.
RESUMABLE_JOBS = {
    profiling.upsert_table_attribute_sets: (3, profiling_sql.TABLE_VALUE_INDEX),
    recovery.upsert_recovery_results: (1, recovery_sql.LATEST_OUTCOMES),
    bitmaps.bitmap_apply_changes: (2, bitmaps_sql.CHANGED_WORDS),
    bloom.upsert_bloom_filters: (1, bloom_sql.PERSISTED_FILTERS),
    transfers.reassemble_payloads: (1, transfers_sql.TRANSFER_STATUS),
    transfers.transfer_payloads: (1, transfers_sql.DELIVERIES),
    transfers.chunk_digest_store: (4, transfers_sql.CHUNK_USAGE),
    stream_discover_inds: (3, profiling_sql.SIZED_INCLUSIONS),
    stream_recover_from_hints: (5, recovery_sql.OUTCOMES),
    stream_search_backlog: (5, keyspaces_sql.DIGEST_LEDGER),
    stream_bitmap_build: (2, bitmaps_sql.DATED_WORDS),
    stream_bitmap_changes: (5, bitmaps_sql.WORDS_FROM_CHANGES),
    stream_reassemble_payloads: (5, transfers_sql.COMPLETE_TRANSFERS),
    stream_transfer_timeouts: (3, transfers_sql.TIMEOUTS),
}


@pytest.fixture(scope="module")
def resumed_result(request, spark, odd_dir, tmp_path_factory, run_until_stopped):
    outputs = tmp_path_factory.mktemp("resumed")

    def stop_and_resume(job):
        run_until_stopped(RESUMABLE_JOBS[job][0], job, odd_dir, outputs / job.__name__)
        return job(spark, odd_dir, str(outputs / job.__name__)).toArrow()

    yield from prefetch_results(request, stop_and_resume)


@pytest.mark.parametrize("job", RESUMABLE_JOBS, ids=lambda job: job.__name__)
def test_a_stopped_job_resumes_without_losing_or_repeating_anything(
    request, resumed_result, odd_dir, job
):
    assert_matches_sql(resumed_result(request), odd_dir, RESUMABLE_JOBS[job][1])


def test_finished_keyspaces_are_not_searched_again(
    spark, sample_dir, tmp_path, monkeypatch, run_until_stopped
):
    run_until_stopped(
        1, keyspaces.match_keyspace, sample_dir, tmp_path, words_per_wave=5000
    )
    all_words = read_report(tmp_path, "work")["n_words"]
    assert_matches_sql(
        keyspaces.match_keyspace(spark, sample_dir, str(tmp_path)),
        sample_dir,
        keyspaces_sql.TASK_RESULTS,
    )
    assert 0 < read_report(tmp_path, "work")["n_words"] < all_words
    monkeypatch.delattr(keyspace, "find_words")
    assert_matches_sql(
        keyspaces.match_keyspace(spark, sample_dir, str(tmp_path)),
        sample_dir,
        keyspaces_sql.TASK_RESULTS,
    )


def test_the_hint_table_gains_only_missing_alphabets_and_serves_the_stream(
    spark, odd_dir, tmp_path
):
    table_dir = str(tmp_path / "table")
    recovery.build_hint_digest_table(
        spark,
        write_tables(
            tmp_path / "few",
            {"hint_records": make_edge_case_tables()["hint_records"][:3]},
        ),
        table_dir,
    )
    assert_matches_sql(
        recovery.build_hint_digest_table(spark, odd_dir, table_dir),
        odd_dir,
        recovery_sql.HINT_DIGEST_SUMMARY,
    )
    assert_matches_sql(
        stream_recover_from_hints(spark, odd_dir, hint_table_dir=table_dir),
        odd_dir,
        recovery_sql.OUTCOMES,
    )
    assert len(list(tmp_path.glob("table/hint_digests/*"))) == 2


def test_a_late_older_version_does_not_overwrite_a_newer_result(spark, tmp_path):
    results = LatestResultStore(Workspace(spark, "test", str(tmp_path)))
    for word, day in [("ab", 2), ("ba", 1)]:
        results.load(
            word,
            create_local_dataframe(
                spark,
                [(1, None, "ab", 2, sha(word), [], at(days=day))],
                SCHEMAS["hint_records"],
            ),
        )
    assert list(to_row_multiset(results.table.unfolded())) == [
        (1, at(days=2), "solved", "ab")
    ]


def test_the_value_index_takes_in_lines_that_land_after_a_run(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", {"export_files": tables["export_files"]})
    for is_early in (True, False):
        add_file(
            data_dir,
            "export_lines",
            [
                line
                for line in tables["export_lines"]
                if (line[3] < at(days=2)) == is_early
            ],
        )
        index = profiling.upsert_table_attribute_sets(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_matches_sql(index, data_dir, profiling_sql.TABLE_VALUE_INDEX)


def test_the_value_index_counts_late_tied_and_rewritten_lines_once(
    spark, tmp_path, run_until_stopped
):
    def lines(*landings):
        return [(line_id, 1, value, at(days=day)) for line_id, value, day in landings]

    data_dir = write_tables(
        tmp_path / "data 1%", {"export_files": [(1, "t.csv", "a", None)]}
    )
    add_file(data_dir, "export_lines", lines((1, "x", 1), (2, "y", 3)))
    run_until_stopped(
        1, profiling.upsert_table_attribute_sets, data_dir, tmp_path / "out"
    )
    add_file(data_dir, "export_lines", lines((3, "y", 2), (4, "tied", 3), (5, "x", 4)))
    profiling.upsert_table_attribute_sets(spark, data_dir, str(tmp_path / "out"))
    add_file(data_dir, "export_lines", lines((1, "x", 1), (6, "late", 0)))
    assert sorted(
        to_row_multiset(
            profiling.upsert_table_attribute_sets(
                spark, data_dir, str(tmp_path / "out")
            )
        )
    ) == [
        ("t", "late", "a", 1, at(days=0)),
        ("t", "tied", "a", 1, at(days=3)),
        ("t", "x", "a", 2, at(days=1)),
        ("t", "y", "a", 2, at(days=2)),
    ]


def test_a_one_file_table_comes_in_several_batches_whose_intermediate_tables_are_released(
    spark, odd_dir
):
    n_rows, files = [], []

    def load(label, tasks):
        (kept,) = run_concurrently(spark, lambda: materialize(tasks))
        n_rows.append(kept.count())
        files.extend(Path(file.removeprefix("file://")) for file in kept.inputFiles())
        assert files[-1].exists()

    for_each_batch(Workspace(spark, "test"), odd_dir, "search_tasks", load)
    assert sorted(n_rows) == [5, 6, 6]
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("n_files", [1, 4])
def test_a_restarted_stream_picks_up_new_files_and_remembers_its_filter(
    spark, tmp_path, n_files
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    for i in range(n_files):
        add_file(data_dir, "packed_sets", [(i, None, pack_words(i), at())])
    stream_bloom_first_seen(spark, data_dir, output_dir)
    add_file(
        data_dir,
        "packed_sets",
        [(10, None, pack_words(0), at()), (11, None, pack_words(11), at())],
    )
    kept = stream_bloom_first_seen(spark, data_dir, output_dir)
    assert sorted(row.set_id for row in kept.collect()) == [*range(n_files), 11]
    assert len(list(tmp_path.glob("out/inbox/**/part-*"))) == (n_files == 1)


def test_a_stream_reads_no_row_twice_when_old_files_have_expired(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    for task_id in range(3):
        add_file(data_dir, "search_tasks", [(task_id, None, 1, "digest", at())])
    stream_search_backlog(spark, str(data_dir), output_dir)
    (data_dir / "search_tasks.parquet" / "part-0.parquet").unlink()
    assert stream_search_backlog(spark, str(data_dir), output_dir).first().n_tasks == 3
