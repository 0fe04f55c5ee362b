"""Test that every deterministic job matches its reference SQL query."""

import pytest

from setwright.plans import (
    bitmaps,
    bitmaps_sql,
    bloom,
    bloom_sql,
    integrity,
    integrity_sql,
    keyspaces,
    keyspaces_sql,
    profiling,
    profiling_sql,
    recovery,
    recovery_sql,
    transfers,
    transfers_sql,
    typed_tables,
    typed_tables_sql,
)
from setwright.streaming import bitmaps as bitmap_streams
from setwright.streaming import profiling as profiling_streams
from setwright.streaming import recovery as recovery_streams
from setwright.streaming import transfers as transfer_streams
from tests.support import assert_matches_sql, prefetch_results

SQL_BY_JOB = {
    typed_tables.discover_inds: typed_tables_sql.INCLUSIONS,
    typed_tables.unpivot_cells: typed_tables_sql.CELLS,
    typed_tables.table_attribute_sets: typed_tables_sql.LINEITEM_ATTRIBUTE_SETS,
    typed_tables.union_attribute_sets: typed_tables_sql.ATTRIBUTE_SETS_BY_TABLE,
    typed_tables.inclusion_lists: typed_tables_sql.INCLUSION_LISTS,
    typed_tables.intersect_inclusion_lists: typed_tables_sql.INCLUDING_COLUMNS,
    typed_tables.filter_nonempty_inds: typed_tables_sql.INCLUDED_COLUMNS,
    typed_tables.sort_inds: typed_tables_sql.SORTED_INCLUSIONS,
    typed_tables.write_ind_report: typed_tables_sql.INCLUSION_REPORT,
    profiling.profile_csv_folder: profiling_sql.FOLDER_REPORT,
    profiling.scan_csv_directory: profiling_sql.FOLDER_ROWS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.global_attribute_sets: profiling_sql.VALUE_INDEX,
    profiling.attribute_set_counts: profiling_sql.ATTRIBUTE_SET_COUNTS,
    profiling.discover_inds_qualified: profiling_sql.QUALIFIED_INCLUSIONS,
    profiling.foreign_key_candidates: profiling_sql.FOREIGN_KEY_CANDIDATES,
    profiling.column_containment: profiling_sql.COLUMN_CONTAINMENT,
    profiling.equivalent_columns: profiling_sql.EQUIVALENT_COLUMNS,
    profiling.ind_minimal_cover: profiling_sql.MINIMAL_COVER,
    profiling.table_join_paths: profiling_sql.TABLE_JOIN_PATHS,
    profiling.ind_daily_changes: profiling_sql.DAILY_INCLUSION_CHANGES,
    profiling.upsert_table_attribute_sets: profiling_sql.TABLE_VALUE_INDEX,
    integrity.check_declared_keys: integrity_sql.KEY_CHECKS,
    integrity.quarantine_orphan_lines: integrity_sql.ORPHAN_CELLS,
    integrity.prune_dangling_rows: integrity_sql.DANGLING_LINES,
    profiling_streams.stream_discover_inds: profiling_sql.SIZED_INCLUSIONS,
    recovery.recover_from_hints: recovery_sql.RESULTS,
    recovery.write_match_results: recovery_sql.SOLVED_RECORDS,
    recovery.pending_records: recovery_sql.PENDING_RECORDS,
    recovery.retry_unresolved_records: recovery_sql.FALLBACK_SEARCH,
    recovery.recovery_summary: recovery_sql.SUMMARY,
    recovery.upsert_recovery_results: recovery_sql.LATEST_OUTCOMES,
    recovery.search_parameters: recovery_sql.SEARCH_SHAPES,
    recovery.shared_digest_groups: recovery_sql.SHARED_DIGESTS,
    recovery.flatten_hints: recovery_sql.FLAT_HINTS,
    recovery.leave_one_out_alphabets: recovery_sql.LEAVE_ONE_OUT,
    recovery.match_hint_digests: recovery_sql.MATCHED_HINTS,
    recovery.attach_hint_matches: recovery_sql.ATTACHED_HINTS,
    recovery.excluded_symbols: recovery_sql.EXCLUDED_SYMBOLS,
    recovery.filter_resolved_records: recovery_sql.RESOLVED_RECORDS,
    recovery.residual_alphabet: recovery_sql.RESIDUAL_ALPHABETS,
    recovery.build_hint_digest_table: recovery_sql.HINT_DIGEST_SUMMARY,
    recovery.digest_columns: recovery_sql.DIGESTED_COLUMNS,
    keyspaces.expand_permutations: keyspaces_sql.PERMUTATIONS,
    keyspaces.expand_words: keyspaces_sql.WORDS,
    keyspaces.match_keyspace: keyspaces_sql.TASK_RESULTS,
    recovery_streams.stream_recover_from_hints: recovery_sql.OUTCOMES,
    recovery_streams.stream_search_backlog: keyspaces_sql.DIGEST_LEDGER,
    bitmaps.bitmap_build: bitmaps_sql.WORDS,
    bitmaps.bitmap_build_ranges: bitmaps_sql.RANGE_WORDS,
    bitmaps.bitmap_stats: bitmaps_sql.STATISTICS,
    bitmaps.bitmap_lookup: bitmaps_sql.LOOKUPS,
    bitmaps.bitmap_nearest_set: bitmaps_sql.NEAREST_SET,
    bitmaps.bitmap_nearest_clear: bitmaps_sql.NEAREST_CLEAR,
    bitmaps.bitmap_free_ranges: bitmaps_sql.FREE_RANGES,
    bitmaps.bitmap_overlap_join: bitmaps_sql.OVERLAPS,
    bitmaps.bitmap_containment_join: bitmaps_sql.CONTAINMENTS,
    bitmaps.bitmap_most_similar: bitmaps_sql.MOST_SIMILAR,
    bitmaps.bitmap_overlap_components: bitmaps_sql.COMPONENTS,
    bitmaps.bitmap_equal_groups: bitmaps_sql.EQUAL_GROUPS,
    bitmaps.bitmap_combine: bitmaps_sql.COMBINATIONS,
    bitmaps.bitmap_family_rollup: bitmaps_sql.FAMILY_ROLLUP,
    bitmaps.bitmap_daily_turnover: bitmaps_sql.DAILY_TURNOVER,
    bitmaps.bitmap_apply_changes: bitmaps_sql.CHANGED_WORDS,
    bitmaps.bitmap_lookup_as_of: bitmaps_sql.LOOKUPS_AS_OF,
    bitmaps.bitmap_pack_unpack: bitmaps_sql.PACKED_VALUES,
    bitmaps.bitmap_import_packed: bitmaps_sql.IMPORTED_WORDS,
    bitmaps.bitmap_index_query: bitmaps_sql.DAILY_AUDIENCES,
    bitmap_streams.stream_bitmap_build: bitmaps_sql.DATED_WORDS,
    bitmap_streams.stream_bitmap_changes: bitmaps_sql.WORDS_FROM_CHANGES,
    bloom.bloom_build: bloom_sql.FEED_FILTERS,
    bloom.bloom_merge: bloom_sql.WEEKLY_FILTERS,
    bloom.bloom_semi_join: bloom_sql.MAYBE_KNOWN,
    bloom.bloom_first_seen: bloom_sql.FIRST_SEEN,
    bloom.upsert_bloom_filters: bloom_sql.PERSISTED_FILTERS,
    bloom.bloom_size_audit: bloom_sql.SIZE_AUDIT,
    bloom.ship_bloom_filter: bloom_sql.SHIPPED_CHUNKS,
    transfers.chunk_payloads: transfers_sql.PAYLOAD_CHUNKS,
    transfers.transfer_payloads: transfers_sql.DELIVERIES,
    transfers.reassemble_payloads: transfers_sql.TRANSFER_STATUS,
    transfers.missing_chunk_ranges: transfers_sql.MISSING_RANGES,
    transfers.transfer_summary: transfers_sql.DAILY_SUMMARY,
    transfers.chunk_digest_store: transfers_sql.CHUNK_USAGE,
    transfer_streams.stream_reassemble_payloads: transfers_sql.COMPLETE_TRANSFERS,
    transfer_streams.stream_transfer_timeouts: transfers_sql.TIMEOUTS,
}


@pytest.fixture(scope="module")
def job_result(request, spark, sample_dir, odd_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir}
    yield from prefetch_results(
        request, lambda job, data_dir: job(spark, data_dirs[data_dir]).toArrow()
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, job_result, data_dir, job):
    assert_matches_sql(job_result(request), data_dir, SQL_BY_JOB[job])
