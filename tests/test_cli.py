"""Test the command-line interface."""

import pytest

from setwright.cli import main
from tests.support import read_output, read_report, sha, read_text_lines, write_tables


def test_profile_prints_and_writes_report(spark, tmp_path, capsys):
    (tmp_path / "boats.csv").write_text('flag;berth;boat\n"red";4;Gull\nred;5;"Tern\n')
    (tmp_path / "piers.csv").write_text("paint;pier;signal\nred;4;red\nred;5;green\n")
    assert main(["profile", str(tmp_path), "--output", str(tmp_path / "out")]) == 0
    expected = [
        "berth < pier",
        "flag < paint, signal",
        "paint < flag, signal",
        "pier < berth",
    ]
    assert (
        capsys.readouterr().out.splitlines()
        == read_text_lines(tmp_path / "out" / "report")
        == expected
    )


def test_profile_reports_error_for_empty_directory(spark, tmp_path, capsys):
    assert main(["profile", str(tmp_path)]) == 1
    assert "holds no table" in capsys.readouterr().err


@pytest.mark.parametrize("line_mode", ["--multi-line", "--no-multi-line"])
def test_recover_uses_csv_dialect_options(spark, tmp_path, line_mode):
    # The plaintext is synthetic test data.
    (tmp_path / "puzzles.txt").write_bytes(
        f"1,'Zoë, Jr',aéc,3,{sha('éaé')},{sha('éa')}\nbroken\n".encode("latin-1")
    )
    dialect_args = [
        "--no-header",
        "--charset",
        "ISO-8859-1",
        "--separator",
        ",",
        "--quote",
        "'",
        line_mode,
    ]
    assert (
        main(
            [
                "recover",
                str(tmp_path / "puzzles.txt"),
                "--output",
                str(tmp_path / "out"),
                *dialect_args,
            ]
        )
        == 0
    )
    assert read_report(tmp_path / "out", "outcome") == {"n_solved": 1, "n_left": 0}
    assert read_text_lines(tmp_path / "out" / "results")[-1].endswith(
        f";1;Zoë, Jr;{sha('éaé')};solved;éaé"
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "quarantine"))
        .first()
        .file_path.endswith("puzzles.txt")
    )


def test_run_writes_job_result(spark, odd_dir, tmp_path):
    assert main(["run", "bitmap_stats", odd_dir, "--output", str(tmp_path)]) == 0
    assert tuple(
        spark.read.parquet(str(tmp_path / "answer")).filter("bitmap_id = 2").first()
    ) == (2, 3, False, 65, 2)


def test_run_parses_options_as_declared_types(spark, odd_dir, tmp_path, capsys):
    options = [
        "--option",
        "sizes=64",
        "--option",
        "sizes=128",
        "--option",
        "feed=feed_01",
    ]
    assert (
        main(["run", "bloom_size_audit", odd_dir, "--output", str(tmp_path), *options])
        == 0
    )
    assert read_output(spark, tmp_path, "answer", "size_bits") == [(64,), (128,)]
    assert main(["run", "bloom_build", odd_dir, "--option", "colour=red"]) == 1
    assert main(["run", "bloom_build", odd_dir, "--option", "size_bits=many"]) == 1
    assert "it has size_bits, start_from" in capsys.readouterr().err


def test_filters_accepts_size_and_resumes_from_previous_run(spark, odd_dir, tmp_path):
    empty_data_dir = write_tables(tmp_path / "nothing", {"packed_sets": []})
    assert (
        main(
            ["filters", odd_dir, "--output", str(tmp_path / "a"), "--size-bits", "999"]
        )
        == 0
    )
    resume_args = [
        "filters",
        empty_data_dir,
        "--start-from",
        str(tmp_path / "a" / "filters"),
    ]
    assert (
        main([*resume_args, "--output", str(tmp_path / "b"), "--size-bits", "999"]) == 0
    )
    assert (
        read_output(spark, tmp_path, "b/filters", "*")
        == read_output(spark, tmp_path, "a/filters", "*")
        != []
    )
    assert main(resume_args) == 1


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "bitmap_lookup                For each probe, whether its bit is set."
        in capsys.readouterr().out
    )
