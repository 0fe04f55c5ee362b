"""Read a folder of CSV files in the export format as one table per file.

Lines end at LF or CRLF. Empty and space-only lines are skipped; the first remaining line is the header.
Spark's CSV reader would also end a line at a lone CR and skip tab-only lines, so the files are read as text.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from setwright.errors import InputError
from setwright.functions.delimited import split_export_line
from setwright.literals import create_local_dataframe, union_all
from setwright.skew import skew_join
from setwright.sources.text_tables import TextTables
from setwright.storage.files import FileEntry, FileSystem, literal_path

# Files up to this size share one wholetext scan. Each larger file gets its own scan, split across tasks.
WHOLE_FILE_BYTES = 4 << 20

_ENDING = ".csv"
_HEADER_READ_PARALLELISM = 16
_IS_NON_BLANK = r"ltrim(line) NOT IN ('', '\r')"
_STRIP_BOM = "trim(LEADING '\N{BYTE ORDER MARK}' FROM value)"


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    table_name: Callable[[str], str] = str,
    further_lines: DataFrame | None = None,
) -> TextTables:
    """Read the top-level files in ``folder`` that have a lowercase ``.csv`` extension.

    ``table_name`` maps a file name without its extension to a table name. ``further_lines`` (``file_name``, ``line``)
    supplies additional data lines for those files, to support writers that produce one part file per task.
    """
    fs = FileSystem(spark, folder)
    entries = _filter_table_files(fs.entries(folder))
    with ThreadPoolExecutor(_HEADER_READ_PARALLELISM) as pool:
        first_lines = pool.map(fs.first_line, [entry.path for entry in entries])
        header_lines = {
            entry: line for entry, line in zip(entries, first_lines) if line
        }
    listing_df = create_local_dataframe(
        spark,
        [
            (entry.name, table_id, line)
            for table_id, (entry, line) in enumerate(header_lines.items())
        ],
        "file_name string, table_id int, line string",
    )
    headers = {
        table_name(name.removesuffix(_ENDING)): _parse_column_names(header)
        for name, header in listing_df.selectExpr(
            "file_name", split_export_line("line")
        ).collect()
    }
    lines_df = _read_data_lines(spark, list(header_lines))
    if further_lines is not None:
        lines_df = lines_df.unionByName(further_lines.filter("ltrim(line) != ''"))
    joined_df = skew_join(lines_df, listing_df.drop("line"), ["file_name"])
    return TextTables(
        headers,
        joined_df.selectExpr("table_id", f"{split_export_line('line')} AS cells"),
    )


def _filter_table_files(entries: list[FileEntry]) -> list[FileEntry]:
    csv_files = [
        entry for entry in entries if entry.is_file and entry.name.endswith(_ENDING)
    ]
    for entry in csv_files:
        if entry.name.startswith(("_", ".")):
            raise InputError(
                f"Spark cannot read {entry.path}: rename it, so that it starts with neither _ nor ."
            )
    return csv_files


def _parse_column_names(header: list[str | None]) -> tuple[str, ...]:
    """Return the column names, disambiguating missing and duplicate names by index as Spark's CSV reader does."""
    counts = Counter(header)
    return tuple(
        name if name and counts[name] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    )


def _read_data_lines(spark: SparkSession, entries: Sequence[FileEntry]) -> DataFrame:
    dfs = [
        _read_large_file_lines(spark, entry)
        for entry in entries
        if entry.n_bytes > WHOLE_FILE_BYTES
    ]
    dfs.append(
        _read_small_file_lines(
            spark, [entry for entry in entries if entry.n_bytes <= WHOLE_FILE_BYTES]
        )
    )
    return union_all(dfs).selectExpr(
        "file_name",
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS line",
    )


def _read_large_file_lines(spark: SparkSession, entry: FileEntry) -> DataFrame:
    lines_df = spark.read.text(literal_path(entry.path), lineSep="\n")
    # In a single-file scan, monotonically_increasing_id() is 0 for the first row of the file.
    return (
        lines_df.selectExpr(
            f"IF(monotonically_increasing_id() = 0, {_STRIP_BOM}, value) AS line"
        )
        .filter(_IS_NON_BLANK)
        .filter("monotonically_increasing_id() > 0")
        .select(lit(entry.name).alias("file_name"), "line")
    )


def _read_small_file_lines(
    spark: SparkSession, entries: Sequence[FileEntry]
) -> DataFrame:
    files_df = spark.read.text(
        [literal_path(entry.path) for entry in entries], wholetext=True
    )
    encoded_names = [uri.rsplit("/", 1)[1] for uri in files_df.inputFiles()]
    names_df = create_local_dataframe(
        spark,
        [(name, unquote(name)) for name in encoded_names],
        "encoded string, file_name string",
    )
    lines_expr = rf"filter(split({_STRIP_BOM}, '\n'), line -> {_IS_NON_BLANK})"
    joined_df = skew_join(
        files_df.selectExpr("_metadata.file_name AS encoded", "value"),
        names_df,
        ["encoded"],
    )
    return (
        joined_df.selectExpr("file_name", f"posexplode({lines_expr}) AS (place, line)")
        .filter("place > 0")
        .drop("place")
    )
