"""Test that Spark read, write and shuffle volumes scale with the data a step touches, not with total stored data."""

import random

import pytest

from setwright.literals import create_local_dataframe
from setwright.operators import bitmap_pairs, bitmaps, keyspace
from setwright.operators.integrity import ForeignKey, dangling_lines
from setwright.plans import profiling
from setwright.sources.tables import SCHEMAS
from setwright.sources.text_tables import TextTables
from setwright.storage.workspace import Workspace
from setwright.stores import hint_digests, incremental
from setwright.stores.bitmaps import MutableBitmapStore
from setwright.stores.recovery_results import DigestLedger
from setwright.stores.transfers import PayloadAssembler
from tests.support import at, measured_work, to_row_multiset, sha

STATE_ROWS = 200_000


@pytest.fixture
def workspace(spark, tmp_path, monkeypatch):
    """Return a workspace with lowered size thresholds, so tables of a few megabytes get the large-table layout."""
    monkeypatch.setattr(incremental, "PREFILTER_FROM_BYTES", 100_000)
    monkeypatch.setattr(incremental, "ROW_GROUP_BYTES", 16_000)
    return Workspace(spark, "test", str(tmp_path))


def test_chunk_batches_prune_state_reads_and_leave_few_directories(spark, workspace):
    assembler = PayloadAssembler(workspace, part_chunks=10)
    columns = "id AS transfer_id, 0 AS seq, int(1 + id % 2) AS n_chunks, 'west' AS sender, 'east' AS receiver"
    first_chunks_df = spark.sql(
        f"SELECT {columns}, X'61' AS chunk, TIMESTAMP_NTZ '2025' AS sent_at FROM range({STATE_ROWS})"
    )
    assembler.load("start", first_chunks_df)
    for batch_idx in range(10):
        transfer_id = 19_000 * batch_idx + 1
        rows = [
            (transfer_id, 1, 2, "west", "east", b"b", at()),
            (transfer_id + 1, 0, 1, "west", "east", b"a", at()),
        ]
        with measured_work(spark) as metrics:
            assembler.load(
                f"batch-{batch_idx}",
                create_local_dataframe(spark, rows, SCHEMAS["payload_chunks"]),
            )
        assert metrics["rows_read"] < STATE_ROWS / 10
    deliveries_df = assembler.deliveries.table.read()
    assert dict(deliveries_df.groupBy("payload_digest").count().collect()) == {
        sha("a"): STATE_ROWS / 2,
        sha("ab"): 10,
    }
    assert len({file.rpartition("/")[0] for file in deliveries_df.inputFiles()}) <= 5


def test_ledger_prunes_reads_on_hashed_keys_and_searches_each_target_once(
    spark, workspace, monkeypatch
):
    ledger = DigestLedger(workspace)
    columns = "id AS task_id, '' AS symbols, 1 AS word_length, sha2(string(id), 256) AS digest"
    ledger.load(
        "start",
        spark.sql(
            f"SELECT {columns}, TIMESTAMP_NTZ '2025' AS queued_at FROM range({STATE_ROWS})"
        ),
    )
    original_find_words = keyspace.find_words
    target_counts = []
    monkeypatch.setattr(
        keyspace,
        "find_words",
        lambda targets_df: target_counts.append(targets_df.count())
        or original_find_words(targets_df),
    )
    for batch_label in ("first", "second"):
        tasks = [(0, "21", 2, sha("12"), at()), (1, "12", 2, sha("33"), at())]
        with measured_work(spark) as metrics:
            ledger.load(
                batch_label,
                create_local_dataframe(spark, tasks, SCHEMAS["search_tasks"]),
            )
            assert ledger.n_pending() == STATE_ROWS - 1
        assert metrics["rows_read"] < STATE_ROWS / 10
    assert target_counts == [2, 0]


def test_cached_alphabet_skips_enumeration_and_reads_only_its_hints(
    spark, workspace, monkeypatch
):
    def make_hints_df(*hints):
        return create_local_dataframe(
            spark, hints, "symbol_set string, hint_digest string"
        )

    store = hint_digests.HintDigestStore(workspace)
    store.match(make_hints_df(("abcdefghi", sha("abcdefgh")), ("wxyz", sha("wxy"))))
    monkeypatch.delattr(hint_digests, "possible_hints")
    with measured_work(spark) as metrics:
        assert list(
            to_row_multiset(store.match(make_hints_df(("wxyz", sha("zyx")))))
        ) == [("wxyz", sha("zyx"), "w")]
    assert metrics["rows_read"] < 362_880 / 20


def test_log_is_replayed_only_for_blocks_with_late_changes(
    spark, workspace, monkeypatch
):
    catalog_df = bitmaps.with_word_count(
        create_local_dataframe(spark, [(1, 10**6)], "bitmap_id bigint, capacity bigint")
    )
    store = MutableBitmapStore(workspace, catalog_df)
    original_unfolded = store.log.unfolded
    replayed_ids = []

    def record_replay(keys=None):
        if keys is not None:
            replayed_ids.append(
                sorted(row.change_id for row in original_unfolded(keys).collect())
            )
        return original_unfolded(keys)

    monkeypatch.setattr(store.log, "unfolded", record_replay)
    batches = [
        ([(10, "set", 0), (11, "set", 1), (12, "set", 640_000)], [(0, 3), (10_000, 1)]),
        ([(20, "flip", 0), (21, "flip", 640_001)], [(0, 2), (10_000, 3)]),
        ([(15, "clear", 0)], [(0, 3), (10_000, 3)]),
        ([(30, "clear_all", None), (31, "flip", 2)], [(0, 4)]),
    ]
    for batch_idx, (changes, expected_words) in enumerate(batches):
        rows = [
            (minute, 1, op, pos, None, at(minutes=minute))
            for minute, op, pos in changes
        ]
        store.load(
            f"batch-{batch_idx}",
            create_local_dataframe(spark, rows, SCHEMAS["bit_changes"]),
        )
        assert (
            sorted(to_row_multiset(store.words.read().drop("bitmap_id")))
            == expected_words
        )
    assert replayed_ids == [[], [], [10, 11, 20], []]


def test_cascade_iteration_reads_only_its_frontier(spark, workspace):
    def measure_rows_read(chain_length):
        cells_expr = (
            f"array(string(id), string(IF(id < {chain_length}, id - 1, id))) AS cells"
        )
        lines_df = spark.range(STATE_ROWS).selectExpr(
            "id AS line_id", "0 AS table_id", cells_expr
        )
        with measured_work(spark) as metrics:
            removed_df = dangling_lines(
                TextTables({"t": ("id", "parent")}, lines_df),
                [ForeignKey("t.parent", "t.id")],
            )
        assert sorted(to_row_multiset(removed_df)) == [
            (line_id, 0, line_id + 1) for line_id in range(chain_length)
        ]
        return metrics["rows_read"]

    assert (measure_rows_read(6) - measure_rows_read(1)) / 5 < STATE_ROWS / 20


def test_large_family_of_dense_bitmaps_avoids_all_pairs_join(spark):
    n_bitmaps, rng = 3000, random.Random(0)
    values = [rng.getrandbits(63) for _ in range(n_bitmaps - 1)]
    values.append(values[0] & values[1])
    schema = "bitmap_id bigint, family_id bigint, n_words bigint, word_idx bigint, word bigint"
    words_df = create_local_dataframe(
        spark,
        [(bitmap_id, 1, 1, 0, value) for bitmap_id, value in enumerate(values)],
        schema,
    )
    family = bitmaps.Bitmaps(
        words_df.select("bitmap_id", "family_id", "n_words"), words_df
    )
    with measured_work(spark) as metrics:
        matches = to_row_multiset(bitmap_pairs.find_most_similar(family, 3))
        containments = to_row_multiset(
            bitmap_pairs.find_containments(family).drop("n_extra")
        )
    assert metrics["rows_shuffled"] + metrics["rows_written"] < n_bitmaps**2 / 10

    for bitmap_id in range(0, n_bitmaps, 100):
        ranked = sorted(
            (
                -(values[bitmap_id] & value).bit_count()
                / (values[bitmap_id] | value).bit_count(),
                other_id,
            )
            for other_id, value in enumerate(values)
        )
        assert all(
            matches[bitmap_id, rank, other_id, -neg_jaccard] == 1
            for rank, (neg_jaccard, other_id) in enumerate(ranked[1:4], 1)
        )
    assert matches.total() == 3 * n_bitmaps
    pairs = (
        (a, b)
        for a, subset in enumerate(values)
        for b, superset in enumerate(values)
        if subset & superset == subset
    )
    assert sorted(containments.elements()) == [
        (subset_id, superset_id)
        for subset_id, superset_id in pairs
        if subset_id != superset_id
    ]


def test_approx_ind_discovery_shuffles_less_than_exact(spark, largest_dir):
    with measured_work(spark) as approx_metrics:
        profiling.approx_discover_inds(spark, largest_dir).collect()
    with measured_work(spark) as exact_metrics:
        profiling.discover_inds_qualified(spark, largest_dir).collect()
    assert approx_metrics["rows_shuffled"] < exact_metrics["rows_shuffled"] / 4
    assert approx_metrics["bytes_shuffled"] < 0.7 * exact_metrics["bytes_shuffled"]
