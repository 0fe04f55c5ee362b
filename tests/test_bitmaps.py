"""Test bit arithmetic against Python integers, and the skew handling of the bitmap operators."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from setwright.errors import InputError, VerificationError
from setwright.functions import bits
from setwright.literals import create_local_dataframe
from setwright.operators import (
    bitmap_changes,
    bitmap_history,
    bitmap_packing,
    bitmap_pairs,
    bitmaps,
)
from setwright.plans import bitmaps as jobs
from setwright.plans import bitmaps_sql
from setwright.sources.tables import read_table
from tests.support import assert_matches_sql, pack_words, to_row_multiset

WORDS = st.integers(-(2**63), 2**63 - 1).filter(bool)


def read_marked_bitmaps(spark, data_dir):
    catalog_df = bitmaps.with_word_count(read_table(spark, data_dir, "bitmaps"))
    return bitmaps.build_from_marks(
        catalog_df, read_table(spark, data_dir, "bit_marks")
    )


def build_bitmap(spark, capacity, positions):
    catalog_df = bitmaps.with_word_count(
        create_local_dataframe(
            spark, [(1, capacity)], "bitmap_id bigint, capacity bigint"
        )
    )
    return bitmaps.build_from_marks(
        catalog_df,
        create_local_dataframe(
            spark, [(1, pos) for pos in positions], "bitmap_id bigint, pos bigint"
        ),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(WORDS, st.integers(0, 2**31 - 2)), min_size=20))
@example([(-(2**63), 0), (-1, 2**31 - 2), (1, 0), (2**63 - 1, 1)])
def test_word_arithmetic_matches_python_integers(spark, words):
    result_df = create_local_dataframe(
        spark, words, "word bigint, idx bigint"
    ).selectExpr(
        "*", bits.set_bit_positions("word", "idx"), bits.fingerprint_term("word", "idx")
    )
    for word, idx, positions, term in result_df.collect():
        assert positions == [64 * idx + bit for bit in range(64) if word >> bit & 1]
        assert term % 2**64 == word * (idx + 1) % 2**64


@pytest.mark.parametrize("chunk_bytes", [1, 3, 8, 12, 1000])
def test_chunks_match_packed_bytes_and_round_trip(spark, chunk_bytes):
    source = build_bitmap(spark, 300, [0, 63, 64, 200, 255])
    chunks_df = bitmap_packing.pack_into_chunks(source, chunk_bytes)
    expected_bytes = pack_words(-(2**63) + 1, 1, 0, -(2**63) + 256, 0)
    assert [row.chunk for row in chunks_df.orderBy("seq").collect()] == [
        expected_bytes[start : start + chunk_bytes]
        for start in range(0, len(expected_bytes), chunk_bytes)
    ]
    assert bitmaps.diff_words(
        source.words, bitmap_packing.unpack_chunks(chunks_df, chunk_bytes)
    ).isEmpty()


def test_export_fails_verification_when_unpack_loses_bits(spark, odd_dir, monkeypatch):
    original_unpack = bitmap_packing.unpack
    monkeypatch.setattr(
        bitmap_packing, "unpack", lambda df: original_unpack(df).filter("word_idx = 0")
    )
    with pytest.raises(VerificationError):
        jobs.bitmap_pack_unpack(spark, odd_dir)


def test_combine_rejects_mismatched_word_counts(spark):
    assert (
        bitmaps.combine_bitmaps(
            build_bitmap(spark, 100, [1]), build_bitmap(spark, 128, [2])
        )
        .first()
        .or_word
        == 6
    )
    with pytest.raises(InputError, match="2 words on the left and 3"):
        bitmaps.combine_bitmaps(
            build_bitmap(spark, 128, [1]), build_bitmap(spark, 129, [])
        )


def test_invalid_marks_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    jobs.bitmap_build(spark, odd_dir, str(tmp_path))
    reasons = to_row_multiset(
        spark.read.parquet(str(tmp_path / "quarantine")).select("reason")
    )
    assert reasons == {
        ("missing_position",): 1,
        ("unknown_bitmap",): 1,
        ("outside_span",): 5,
    }
    assert "capacity" in spark.read.parquet(str(tmp_path / "words")).columns


def test_tiling_skewed_join_keys_preserves_pairs(spark, data_dir):
    source = read_marked_bitmaps(spark, data_dir)
    assert_matches_sql(
        bitmap_pairs.find_overlaps(source, crowd=2), data_dir, bitmaps_sql.OVERLAPS
    )
    assert_matches_sql(
        bitmap_pairs.find_containments(source, crowd=2),
        data_dir,
        bitmaps_sql.CONTAINMENTS,
    )


@pytest.mark.parametrize("crowd", [1, 3])
def test_skipping_self_join_on_hot_positions_preserves_matches(spark, data_dir, crowd):
    assert_matches_sql(
        bitmap_pairs.find_most_similar(read_marked_bitmaps(spark, data_dir), 3, crowd),
        data_dir,
        bitmaps_sql.MOST_SIMILAR,
    )


def test_trim_log_shrinks_log_and_preserves_results_with_late_changes(spark, odd_dir):
    catalog_df = read_marked_bitmaps(spark, odd_dir).catalog
    changes_df = bitmap_changes.get_effective_changes(
        catalog_df, read_table(spark, odd_dir, "bit_changes")
    )
    early_df = changes_df.filter("change_id < 250")
    late_df = changes_df.filter("change_id >= 250")
    trimmed_df = bitmap_changes.trim_log(early_df)
    assert trimmed_df.count() < early_df.distinct().count() / 2
    assert_matches_sql(
        bitmap_changes.apply_changes(None, trimmed_df.union(late_df)),
        odd_dir,
        bitmaps_sql.WORDS_FROM_CHANGES,
    )


def test_splitting_skewed_timelines_preserves_as_of_lookups(spark, data_dir):
    catalog_df = read_marked_bitmaps(spark, data_dir).catalog
    changes_df = bitmap_changes.get_effective_changes(
        catalog_df, read_table(spark, data_dir, "bit_changes")
    )
    result_df = bitmap_history.look_up_as_of(
        catalog_df, changes_df, read_table(spark, data_dir, "bit_probes"), busy_rows=10
    )
    assert_matches_sql(
        result_df.select("probe_id", "is_set"), data_dir, bitmaps_sql.LOOKUPS_AS_OF
    )
