"""Test job results and side outputs against hand-computed rows. All plaintexts are synthetic."""

import pytest

from setwright.operators import key_model
from setwright.plans import bitmaps, keyspaces, recovery, transfers
from setwright.streaming.recovery import stream_search_backlog
from setwright.streaming.transfers import stream_reassemble_payloads
from tests.support import (
    add_file,
    at,
    pack_words,
    read_output,
    read_report,
    to_row_multiset,
    sha,
    read_text_lines,
    write_tables,
)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    changes = [
        (1, "set_range", 0, 3),
        (1, "set_range", 60, 65),
        (1, "set_range", 1, None),
        (9, "set_range", 0, 1),
        (1, "toggle", 0, None),
        (1, "flip", 64, None),
        (1, "flip", 1, None),
    ]
    records = [
        ("abc", sha("ab"), [sha("ba")]),
        ("abc", sha("cc"), [sha("ba"), "junk"]),
        ("abcdefghijkl", sha("aa"), [sha("ba"), sha("ca")]),
        ("aba", sha("ab"), [sha("a")]),
        (None, None, None),
    ]
    chunks = [
        (1, 0, 1, b"done"),
        (2, 0, 3, b"ab"),
        (2, 2, 3, b"c"),
        (3, 7, 2, b"stray"),
    ]
    tables = {
        "bitmaps": [(1, 7, 64), (2, 7, 10), (3, 8, 64), (4, 8, 65)],
        "bit_marks": [
            (1, 0, at()),
            (1, 1, at()),
            (2, 1, at()),
            (2, 2, at()),
            (3, 0, at()),
            (4, 0, at()),
        ],
        "bit_changes": [
            (change_id, *change, at(minutes=change_id))
            for change_id, change in enumerate(changes)
        ],
        "packed_sets": [
            (1, None, pack_words(5, 0), at()),
            (2, None, pack_words(), at()),
            (3, None, pack_words(5)[:-1], at()),
        ],
        "payloads": [(1, "west", "east", None, at()), (2, "west", "east", b"", at())],
        "payload_chunks": [
            (*chunk[:3], "west", "east", chunk[3], at()) for chunk in chunks
        ],
        "hint_records": [
            (i, " A;b", symbols, 2, *rest, at())
            for i, (symbols, *rest) in enumerate(records)
        ],
        "search_tasks": [
            (i, symbols, 1, "d", at())
            for i, symbols in enumerate(["ab", "aa", "", None, "abcdefghijkl"])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("small"), tables)


EXPECTED_OUTPUTS = [
    (
        bitmaps.bitmap_build,
        "catalog",
        ["bitmap_id", "n_words"],
        [(1, 1), (2, 1), (3, 1), (4, 2)],
    ),
    (
        bitmaps.bitmap_overlap_join,
        "mixed_families",
        ["family_id", "fewest_words", "most_words"],
        [(8, 1, 2)],
    ),
    (
        bitmaps.bitmap_family_rollup,
        "folded_words",
        ["family_id", "or_word", "and_word", "xor_word"],
        [(7, 7, 2, 5)],
    ),
    (
        bitmaps.bitmap_build_ranges,
        "quarantine",
        ["change_id", "reason"],
        [(1, "outside_span"), (2, "missing_position"), (3, "unknown_bitmap")],
    ),
    (
        bitmaps.bitmap_apply_changes,
        "quarantine",
        ["change_id", "reason"],
        [
            (1, "outside_span"),
            (2, "missing_position"),
            (3, "unknown_bitmap"),
            (4, "unknown_op"),
            (5, "outside_span"),
        ],
    ),
    (bitmaps.bitmap_import_packed, "catalog", ["set_id", "n_words"], [(1, 2), (2, 0)]),
    (
        bitmaps.bitmap_import_packed,
        "quarantine",
        ["set_id", "packed"],
        [(3, pack_words(5)[:-1])],
    ),
    (
        transfers.chunk_payloads,
        "null_payloads",
        ["payload_id", "sender", "receiver"],
        [(1, "west", "east")],
    ),
    (
        stream_reassemble_payloads,
        "incomplete",
        ["transfer_id", "n_received", "n_bytes"],
        [(2, 2, 3), (3, 0, 0)],
    ),
    (
        keyspaces.expand_permutations,
        "refused",
        ["symbols", "reason"],
        [
            (None, "null_symbols"),
            ("", "no_symbols"),
            ("aa", "repeated_symbol"),
            ("abcdefghijkl", "too_large"),
        ],
    ),
]


@pytest.mark.parametrize(
    ("job", "name", "columns", "expected"),
    EXPECTED_OUTPUTS,
    ids=[f"{job.__name__}-{name}" for job, name, *_ in EXPECTED_OUTPUTS],
)
def test_side_outputs_match_expected_rows(
    spark, small_dir, tmp_path, job, name, columns, expected
):
    job(spark, small_dir, str(tmp_path))
    assert read_output(spark, tmp_path, name, *columns) == expected


def test_excluded_symbols_returns_every_record_regardless_of_alphabet(spark, small_dir):
    assert sorted(
        to_row_multiset(
            recovery.excluded_symbols(spark, small_dir).drop("issued_at")
        ).elements()
    ) == [
        (0, 1, 0, "c"),
        (1, 2, 1, "c"),
        (2, 2, 2, ""),
        (3, 1, 1, ""),
        (4, 0, 0, ""),
    ]


def test_leave_one_out_supports_any_alphabet_size(spark, small_dir):
    rows = sorted(
        to_row_multiset(recovery.leave_one_out_alphabets(spark, small_dir)).elements()
    )
    assert rows[:3] == [("abc", "a", "bc"), ("abc", "b", "ac"), ("abc", "c", "ab")]
    assert (len(rows), rows[-1]) == (15, ("abcdefghijkl", "l", "abcdefghijk"))


def test_matches_are_written_as_text(spark, small_dir, tmp_path):
    recovery.write_match_results(spark, small_dir, str(tmp_path))
    assert set(read_text_lines(tmp_path / "results")) == {
        "record_id;issued_at;holder;digest;plaintext",
        f'0;2025-03-08T00:00:00.000;" A;b";{sha("ab")};ab',
    }


def test_pending_records_are_counted(spark, small_dir, tmp_path):
    recovery.pending_records(spark, small_dir, str(tmp_path))
    pending = read_output(spark, tmp_path, "pending", "record_id", "status")
    assert pending == [(1, "unresolved_hints"), (2, "too_large"), (4, "invalid")]
    assert read_report(tmp_path, "outcome") == {"n_left": 3}


def test_backlog_tracks_digests_from_pending_to_solved(spark, tmp_path):
    for batch_index, (tasks, n_pending) in enumerate(
        [(["xa", "xb", "xb", "cc"], 2), (["aa", "xb", "xc", "dd"], 1)]
    ):
        rows = [
            (10 * batch_index + i, symbols, 1, sha(word), at())
            for i, (symbols, word) in enumerate(tasks)
        ]
        add_file(tmp_path, "search_tasks", rows)
        stream_search_backlog(spark, str(tmp_path), str(tmp_path / "out"))
        assert read_report(tmp_path / "out", "backlog")["n_pending"] == n_pending


def test_cross_fit_has_no_table_leakage_between_folds(spark, monkeypatch):
    def collect_dependent_tables(pairs_df):
        return {row.dependent_table for row in pairs_df.collect()}

    def fake_score_inclusions(pairs_df, training_tables):
        assert training_tables and not training_tables & collect_dependent_tables(
            pairs_df
        )
        return pairs_df

    monkeypatch.setattr(key_model, "fit_model", collect_dependent_tables)
    monkeypatch.setattr(key_model, "score_inclusions", fake_score_inclusions)
    pairs_df = spark.range(40).selectExpr(
        "string(id) dependent", "'t.id' referenced", "string(id % 10) dependent_table"
    )
    scores_df, _ = key_model.cross_fit(
        key_model.label_inclusions(pairs_df, [str(table) for table in range(8)], [])
    )
    assert scores_df.count() == 40
