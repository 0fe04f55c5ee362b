"""Read database exports stored as two tables: a file listing and the lines of those files."""

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from setwright.concurrency import run_concurrently
from setwright.functions.delimited import split_export_line
from setwright.literals import create_local_dataframe
from setwright.skew import skew_join
from setwright.sources.csv_folder import read_csv_folder
from setwright.sources.tables import read_table
from setwright.sources.text_tables import TextTables
from setwright.storage.files import FileSystem, literal_path
from setwright.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class ExportedTable:
    """Exported table metadata. ``declared_keys`` holds (column, "table.column") pairs, or None if undocumented."""

    file_id: int
    name: str
    columns: tuple[str, ...]
    declared_keys: frozenset[tuple[str, str]] | None


def read_catalog(spark: SparkSession, data_dir: str) -> list[ExportedTable]:
    """Return table metadata for each top-level file in the listing that has a lowercase ``.csv`` extension."""
    listing_df = (
        read_table(spark, data_dir, "export_files")
        .filter("endswith(file_path, '.csv') AND NOT contains(file_path, '/')")
        .withColumn("header", expr(split_export_line("header_line")))
    )
    return sorted(
        map(_to_exported_table, listing_df.collect()), key=lambda table: table.name
    )


def _to_exported_table(row: Row) -> ExportedTable:
    foreign_keys = None
    if row.declared_keys is not None:
        foreign_keys = frozenset(
            tuple(key) for key in row.declared_keys if key and None not in tuple(key)
        )
    return ExportedTable(
        row.file_id, row.file_path.removesuffix(".csv"), tuple(row.header), foreign_keys
    )


def parse_lines(catalog: list[ExportedTable], lines_df: DataFrame) -> TextTables:
    """Split the non-blank lines of the catalog's tables into cells, preserving ``line_id`` and ``landed_at``."""
    id_pairs = [(table.file_id, table_id) for table_id, table in enumerate(catalog)]
    table_ids_df = create_local_dataframe(
        lines_df.sparkSession, id_pairs, "file_id bigint, table_id int"
    )
    parsed_df = skew_join(
        lines_df.filter("ltrim(line_text) != ''"), table_ids_df, ["file_id"]
    ).selectExpr(
        "table_id", f"{split_export_line('line_text')} AS cells", "line_id", "landed_at"
    )
    return TextTables({table.name: table.columns for table in catalog}, parsed_df)


def read_exports(
    spark: SparkSession, data_dir: str, catalog: list[ExportedTable] | None = None
) -> TextTables:
    """Read the exported tables in ``data_dir``."""
    catalog = read_catalog(spark, data_dir) if catalog is None else catalog
    return parse_lines(catalog, read_table(spark, data_dir, "export_lines"))


def read_exports_as_files(spark: SparkSession, data_dir: str) -> TextTables:
    """Write the exports as files to a scratch folder and read them back."""
    folder = new_scratch_path(spark)
    listing_df = read_table(spark, data_dir, "export_files")
    lines_df = read_table(spark, data_dir, "export_lines")
    return read_csv_folder(
        spark,
        folder,
        table_name=unquote,
        further_lines=write_export_folder(listing_df, lines_df, folder),
    )


def write_export_folder(
    listing_df: DataFrame, lines_df: DataFrame, folder: str
) -> DataFrame:
    """Write every listed file under ``folder``, and return the part file contents as ``file_name`` and ``line``.

    Tasks cannot write to the same file, and one table may hold most of the data. Regardless of file size, the header
    is therefore written to the listed path and the data lines to part files under ``_parts/file_id=<id>``.
    """
    spark = lines_df.sparkSession
    fs = FileSystem(spark, folder)
    listing_rows = listing_df.select("file_id", "file_path", "header_line").collect()
    header_files = [
        (file_id, _sanitize_path(path), header)
        for file_id, path, header in listing_rows
    ]
    parts_dir = f"{folder}/_parts"
    writer = (
        lines_df.select("file_id", "line_text")
        .hint("rebalance", "file_id")
        .write.partitionBy("file_id")
    )

    def write_headers() -> None:
        for _, path, header in header_files:
            fs.write_text(f"{folder}/{path}", f"{header or ''}\n")

    run_concurrently(spark, lambda: writer.text(parts_dir), write_headers)
    parts_df = spark.read.schema("line string, file_id bigint").text(
        literal_path(parts_dir), lineSep="\n"
    )
    names_df = create_local_dataframe(
        spark, [entry[:2] for entry in header_files], "file_id bigint, file_name string"
    )
    return skew_join(parts_df, names_df, ["file_id"]).select("file_name", "line")


def _sanitize_path(file_path: str) -> str:
    """Percent-encode a path to prevent path traversal, invalid file names and names that Spark treats as hidden."""
    segments = (quote(segment, safe=" ") or "%" for segment in file_path.split("/"))
    return "/".join(
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", segment)
        for segment in segments
    )
