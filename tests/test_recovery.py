"""Test keyspace expansion against itertools, and plaintext recovery end to end. All plaintexts are synthetic."""

import csv
import itertools
import random
from collections import Counter

import pytest

from setwright.errors import InputError
from setwright.literals import create_local_dataframe
from setwright.operators import keyspace
from setwright.operators import recovery as recovery_operators
from setwright.operators.bloom import FilterSpec
from setwright.plans import keyspaces, recovery, recovery_sql, uploads
from setwright.sources.tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    at,
    read_report,
    to_row_multiset,
    run_sql,
    sha,
    write_tables,
)

ALPHABETS = ["q", "ba", "x \U0001f600", "abcd", "é山'\\.", "gfedcba"]


def test_permutations_match_itertools(spark):
    expanded_df = keyspace.expand_permutations(
        create_local_dataframe(spark, zip(ALPHABETS), "symbols string"), "symbols"
    )
    assert to_row_multiset(expanded_df) == Counter(
        (alphabet, "".join(permutation))
        for alphabet in ALPHABETS
        for permutation in itertools.permutations(alphabet)
    )


def test_words_and_ranks_match_itertools(spark):
    large_alphabet = "".join(map(chr, range(0x400, 0x400 + 260)))
    keyspace_specs = [
        *itertools.product([*ALPHABETS, ""], range(4)),
        ("01", 16),
        ("abc", 10),
        (large_alphabet, 2),
    ]
    expanded_df = keyspace.expand_words(
        create_local_dataframe(
            spark, keyspace_specs, "symbols string, word_length int"
        ),
        "symbols",
    )
    assert to_row_multiset(expanded_df) == Counter(
        (alphabet, length, rank, "".join(word))
        for alphabet, length in keyspace_specs
        for rank, word in enumerate(itertools.product(alphabet, repeat=length))
    )


def test_rejected_keyspaces_are_reported_with_reason(spark, odd_dir, tmp_path):
    keyspaces.expand_words(spark, odd_dir, str(tmp_path))
    assert set(to_row_multiset(spark.read.parquet(str(tmp_path / "refused")))) == {
        ("xy", 64, "too_large"),
        ("xyx", 2, "repeated_symbol"),
        ("", 0, "no_symbols"),
        (None, 1, "null_symbols"),
        ("xy", None, "null_length"),
        ("xy", -2, "negative_length"),
    }


def test_prefilter_stays_selective_when_shared_bloom_filter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(keyspace, "_SIEVE", FilterSpec(1024))
    alphabets = [chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(5000)]
    targets = [(alphabet, 6, sha(alphabet * 3)) for alphabet in alphabets]
    candidates_df = keyspace.find_words(
        create_local_dataframe(
            spark, targets, "symbol_set string, word_length int, digest string"
        )
    )
    plaintexts = [row.plaintext for row in candidates_df.collect()]
    assert {alphabet * 3 for alphabet in alphabets} <= set(plaintexts)
    assert len(plaintexts) < 1.1 * len(targets)


def test_solves_records_with_max_alphabet_size(spark):
    rng, alphabet = random.Random(0), "ZYXWVUTSRQP"
    records, plaintexts = [], {}
    for record_id in range(100):
        used_symbols = rng.sample(alphabet, 2)
        plaintexts[record_id] = "".join(rng.choices(used_symbols, k=10))
        permutations = [
            "".join(rng.sample(alphabet.replace(symbol, ""), 10))
            for symbol in alphabet
            if symbol not in used_symbols
        ]
        records.append(
            (
                record_id,
                None,
                alphabet,
                10,
                sha(plaintexts[record_id]),
                list(map(sha, permutations)),
                at(),
            )
        )
    solved_df = recovery_operators.solve(
        create_local_dataframe(spark, records, SCHEMAS["hint_records"])
    )
    assert dict(solved_df.select("record_id", "plaintext").collect()) == plaintexts


def test_recovery_from_files_matches_recovery_from_parsed_records(
    spark, data_dir, tmp_path
):
    results_df = uploads.recover_from_files(spark, data_dir, str(tmp_path))
    records = spark.read.parquet(str(tmp_path / "records")).collect()
    hint_records = [
        (i, row.holder, row.alphabet, row.word_length, row.digest, row.hints, at())
        for i, row in enumerate(records)
    ]
    sql_results = to_row_multiset(
        run_sql(
            write_tables(tmp_path / "typed", {"hint_records": hint_records}),
            recovery_sql.RESULTS,
        )
    )
    expected = Counter(
        (records[i].upload_id, records[i].record_id, *outcome)
        for i, _, *outcome in sql_results
    )
    assert to_row_multiset(results_df) == expected

    written_rows = Counter()
    for part_path in (tmp_path / "results").glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            written_rows.update(
                map(
                    tuple,
                    list(
                        csv.reader(
                            csv_file, delimiter=";", escapechar="\\", doublequote=False
                        )
                    )[1:],
                )
            )
    assert written_rows == Counter(
        tuple("" if cell is None else str(cell) for cell in row)
        for row in expected.elements()
    )
    n_solved = sum(row[4] == "solved" for row in expected.elements())
    assert read_report(tmp_path, "outcome") == {
        "n_solved": n_solved,
        "n_left": len(records) - n_solved,
    }


def test_large_hint_digest_table_summary_is_exact(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"hint_records": [(1, None, "abcdefghi", 1, None, None, at())]}
    )
    assert_matches_sql(
        recovery.build_hint_digest_table(spark, data_dir),
        data_dir,
        recovery_sql.HINT_DIGEST_SUMMARY,
    )


def test_digest_columns_rejects_non_string_columns(spark):
    with pytest.raises(InputError, match="not text"):
        recovery_operators.digest_columns(spark.range(1), ["id"])
