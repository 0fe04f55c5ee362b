"""Round-trip tests for the delimited text readers, using files rendered from synthetic fields."""

import random
from collections import Counter
from dataclasses import astuple
from pathlib import Path

import pytest

from setwright.errors import InputError, VerificationError
from setwright.literals import create_local_dataframe
from setwright.plans import profiling, uploads
from setwright.sources import csv_folder
from setwright.sources import uploads as upload_source
from setwright.sources.csv_folder import read_csv_folder
from setwright.sources.exports import (
    write_export_folder,
    read_exports,
    read_exports_as_files,
)
from setwright.sources.tables import SCHEMAS, read_table
from setwright.sources.uploads import Dialect, read_records
from tests.support import (
    at,
    read_output,
    to_row_multiset,
    run_sql,
    sha,
    read_text_lines,
    write_tables,
)

DIALECTS = [
    Dialect(),
    Dialect(False, "ISO-8859-1", ",", "'", "\\", False),
    Dialect(True, "UTF-16LE", "|", '"', "^", True),
    Dialect(False, "UTF-8", "\t", "$", "]", False),
    Dialect(True, "UTF-8", "\U0001f600", "%", "E", True),
]


def render_field(rng, field, dialect):
    quote = dialect.quote_char
    escape = dialect.escape_char
    padding = " " * rng.randrange(3) if dialect.trim_leading else ""
    if field is None:
        return padding
    is_plain = field[:1] not in ("", " ", quote) and not set(field) & {
        dialect.sep_char,
        "\r",
        "\n",
    }
    if is_plain and rng.random() < 0.7:
        return padding + field
    return (
        padding
        + quote
        + field.replace(escape, escape * 2).replace(quote, escape + quote)
        + quote
    )


def generate_random_fields(rng, chars):
    return [
        rng.choice([None, "".join(rng.choices(chars, k=rng.randrange(6)))])
        for _ in range(rng.randint(2, 6))
    ]


def test_fields_round_trip_in_every_dialect(spark, tmp_path):
    rng = random.Random(0)
    files, expected = [], Counter()
    for upload_id, dialect in enumerate(DIALECTS * 3):
        chars = (
            "aé \r\n\\\"';"
            + dialect.sep_char
            + dialect.quote_char
            + dialect.escape_char
        )
        records = [generate_random_fields(rng, chars) for _ in range(60)] + [
            [chars * 5000, "end"]
        ]
        lines = [
            dialect.sep_char.join(render_field(rng, field, dialect) for field in record)
            for record in records
        ]
        text = (
            "\n"
            + "".join(
                line + rng.choice(["\n", "\r\n", "\n\r\n"]) for line in lines[:-1]
            )
            + lines[-1]
        )
        files.append(
            (upload_id, *astuple(dialect)[:-1], text.encode(dialect.charset_name))
        )
        for record in records[dialect.has_header :]:
            while record and record[-1] is None:
                record.pop()
            expected[
                upload_id,
                len(record),
                "\t".join("<null>" if field is None else field for field in record),
            ] += 1
    assert (
        to_row_multiset(
            uploads.scan_csv_dialect(
                spark, write_tables(tmp_path, {"hint_files": files})
            )
        )
        == expected
    )


@pytest.mark.parametrize("read", [read_exports, read_exports_as_files])
def test_cells_round_trip_through_export_lines(spark, tmp_path, read):
    rng = random.Random(1)
    rows = [
        generate_random_fields(
            rng, 'aé  \\\\"";;\t#\0\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}'
        )
        for _ in range(500)
    ]
    lines = [
        ";".join(render_field(rng, cell, Dialect(trim_leading=False)) for cell in row)
        for row in rows
    ]
    tables = {
        "export_files": [(1, "t.csv", 'a;"b;c";d.e;f', None)],
        "export_lines": [(i, 1, line, at()) for i, line in enumerate(lines)],
    }
    table_df = read(spark, write_tables(tmp_path, tables)).table("t")
    assert table_df.columns == ["a", "b;c", "d.e", "f"]
    assert to_row_multiset(table_df) == Counter(
        tuple(cell or None for cell in (row + [None] * 4)[:4]) for row in rows
    )


def test_parses_fields_by_position_and_quarantines_malformed_records(
    spark, odd_dir, tmp_path
):
    assert to_row_multiset(
        uploads.scan_hint_records(spark, odd_dir, str(tmp_path))
    ) == Counter(
        [
            (1, 1, 'A;\n"b', "abc", 2, sha("ab"), 1, sha("ba")),
            (1, 2, None, "abc", 2, sha("cc"), 1, sha("ba")),
            (2, 4, "é'", " abc", 2, sha(" a"), 0, ""),
            (2, 7, "G", "", 1, "", 0, ""),
        ]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "upload_id", "record_no", "reason"
    )
    assert sorted(to_row_multiset(quarantine_df)) == [
        (1, 2, "bad_record_id"),
        (1, 4, "bad_word_length"),
        (1, 5, "bad_record_id"),
        (2, 2, "no_digest"),
        (2, 3, "bad_record_id"),
        (2, 4, "no_alphabet"),
    ]


def test_long_hint_list_is_not_truncated(spark, tmp_path):
    csv_text = "h\n1;x;ab;1;d;" + ";".join(map(str, range(30_000)))
    data_dir = write_tables(
        tmp_path, {"hint_files": [(1, *[None] * 6, csv_text.encode())]}
    )
    assert uploads.scan_hint_records(spark, data_dir).first().n_hints == 30_000


def test_dialect_rejects_identical_quote_and_escape_chars():
    with pytest.raises(InputError):
        Dialect(escape_char='"')


def test_export_folder_contains_header_and_lines_for_each_listed_file(
    spark, sample_dir, tmp_path
):
    write_export_folder(
        read_table(spark, sample_dir, "export_files"),
        read_table(spark, sample_dir, "export_lines"),
        str(tmp_path),
    )
    written_lines = Counter()
    manifest = to_row_multiset(
        run_sql(sample_dir, "SELECT file_id, file_path, header_line FROM export_files")
    )
    for file_id, path, header in manifest:
        assert Path(tmp_path, path).read_text("utf-8") == f"{header}\n"
        written_lines.update(
            (file_id, line)
            for line in read_text_lines(tmp_path / "_parts" / f"file_id={file_id}")
        )
    lines_sql = "SELECT file_id, line_text FROM export_lines SEMI JOIN export_files USING (file_id)"
    assert written_lines == to_row_multiset(run_sql(sample_dir, lines_sql))


def test_large_table_is_written_as_multiple_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    manifest_df = create_local_dataframe(
        session, [(1, "t.csv", "a", None)], SCHEMAS["export_files"]
    )
    lines_df = session.range(0, 20_000, 1, 8).selectExpr(
        "1L AS file_id", "md5(string(id)) AS line_text"
    )
    tables = read_csv_folder(
        session,
        str(tmp_path),
        further_lines=write_export_folder(manifest_df, lines_df, str(tmp_path)),
    )
    assert len(list(tmp_path.glob("_parts/file_id=1/part-*"))) > 2
    assert to_row_multiset(tables.table("t")) == to_row_multiset(
        lines_df.select("line_text")
    )


def test_scan_reads_only_listed_tables_and_preserves_line_content(spark, tmp_path):
    lines = [
        (1, '"x\ry";z'),
        (1, "\t"),
        (1, "  "),
        (1, "p;q\r"),
        (1, "\r"),
        (2, "not;a table"),
    ]
    tables = {
        "export_files": [
            (1, "t.csv", "a;b", None),
            (2, "t.csv.shard-00001", "a;b", None),
        ],
        "export_lines": [(line_id, *line, at()) for line_id, line in enumerate(lines)],
    }
    assert sorted(
        to_row_multiset(
            profiling.scan_csv_directory(spark, write_tables(tmp_path, tables))
        ).elements()
    ) == [
        ("t", 2, 0, "p\tq\r"),
        ("t", 2, 0, "x\ry\tz"),
        ("t", 2, 1, "\t\t"),
        ("t", 2, 1, "\r\t"),
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, csv_folder.WHOLE_FILE_BYTES])
def test_folder_reader_reads_only_top_level_csv_files(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", whole_file_bytes)
    (tmp_path / "a b+%.csv").write_bytes(
        '\N{BYTE ORDER MARK}x;y\r\n1;2\r\n\r\nx;y\r\n"c\rr";3\n\t\n  \n4'.encode()
    )
    (tmp_path / "a b+%.csv.shard-00001").write_text("x;y\n8;9\n")
    (tmp_path / "late.csv").write_bytes(
        '\N{BYTE ORDER MARK}\n \r\n"h\ri"\n5\n'.encode()
    )
    (tmp_path / "twins.csv").write_text("x;;x\n")
    (tmp_path / "nothing.csv").write_text("")
    (tmp_path / "upper.CSV").write_text("z\n1\n")
    (tmp_path / "inner.csv").mkdir()
    (tmp_path / "inner.csv" / "deep.csv").write_text("z\n1\n")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 10)
    tables = read_csv_folder(small_split_session, str(tmp_path))
    assert tables.headers == {
        "a b+%": ("x", "y"),
        "late": ("h\ri",),
        "twins": ("x0", "_c1", "x2"),
    }
    assert to_row_multiset(tables.table("a b+%")) == Counter(
        [("1", "2"), ("x", "y"), ("c\rr", "3"), ("\t", None), ("4", None)]
    )
    assert to_row_multiset(tables.table("late")) == {("5",): 1}


def test_strict_quotes_ignore_unquoted_text(spark, tmp_path):
    (tmp_path / "upload").write_text('plain;"quoted"tail;"";"a\\"b"\n')
    for multi_line in (True, False):
        records_df = read_records(
            spark,
            str(tmp_path),
            Dialect(has_header=False, strict_quotes=True),
            multi_line,
        )
        assert records_df.first().fields == [None, "quoted", "", 'a"b']


def test_converts_uploads_to_strictly_quoted_files(spark, tmp_path):
    original = "head\n1, 'é\"\\',,'',x,,\n,,\n'two\nlines'".encode("utf-16-le")
    files = [
        (1, True, "UTF-16LE", ",", "'", "^", True, original),
        (2, *[None] * 6, b"only a header"),
    ]
    converted = '"1";"é\\"\\\\";;"";"x"\n"two\nlines"\n'.encode()
    result_df = uploads.convert_hint_files(
        spark, write_tables(tmp_path, {"hint_files": files}), str(tmp_path)
    )
    assert sorted(to_row_multiset(result_df)) == [
        (1, 2, 5, 2, len(converted), sha(converted)),
        (2, 0, 0, 0, 0, sha(b"")),
    ]
    assert read_output(
        spark,
        tmp_path,
        "files",
        "upload_id",
        "file_bytes",
        "has_header",
        "strict_quotes",
    ) == [
        (1, converted, False, True),
        (2, b"", False, True),
    ]


def test_conversion_fails_verification_if_records_change(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        upload_source, "quoted_record", lambda fields: f"array_join({fields}, ';')"
    )
    with pytest.raises(VerificationError):
        uploads.convert_hint_files(spark, odd_dir)


def test_folder_without_tables_returns_no_rows_and_fails_profiling(spark, tmp_path):
    tables = {
        "export_files": [(1, "notes.txt", "a", None)],
        "export_lines": [(1, 1, "x", at())],
    }
    data_dir = write_tables(tmp_path, tables)
    assert profiling.scan_csv_directory(spark, data_dir).isEmpty()
    with pytest.raises(InputError, match="holds no table"):
        profiling.profile_csv_folder(spark, data_dir)


def test_rejects_file_that_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "_hidden.csv").write_text("a\n1\n")
    with pytest.raises(InputError, match="rename it"):
        read_csv_folder(spark, str(tmp_path))
