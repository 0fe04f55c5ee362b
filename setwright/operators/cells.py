"""Unpivot tables to long format, one row per cell, and compute statistics from it."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, posexplode, transform

from setwright.errors import InputError
from setwright.literals import array_literal, create_local_dataframe, union_all
from setwright.sources.text_tables import TextTables
from setwright.storage.files import FileSystem

NULL_TEXT = "null"

MAX_SCANS_PER_TABLE = 16
_LARGE_TABLE_BYTES = 4 << 20

Headers = Mapping[str, tuple[str, ...]]
NamingStrategy = Callable[[Headers], dict[tuple[str, str], str]]


def bare_names(headers: Headers) -> dict[tuple[str, str], str]:
    """Use unqualified column names. Columns with the same name are treated as one column."""
    return {
        (table, column): column
        for table, header in headers.items()
        for column in header
    }


def qualified_names(headers: Headers) -> dict[tuple[str, str], str]:
    """Qualify every column name as ``table.column``."""
    return {
        (table, column): f"{table}.{column}" for table, column in bare_names(headers)
    }


def shortest_names(headers: Headers) -> dict[tuple[str, str], str]:
    """Qualify a column name as ``table.column`` only if another table uses the same name."""
    name_counts = Counter(bare_names(headers).values())
    return {
        key: name if name_counts[key[1]] > 1 else key[1]
        for key, name in qualified_names(headers).items()
    }


@dataclass(frozen=True)
class Cells:
    """Table cells in long format.

    ``rows`` has ``column_id`` and ``value``. ``names`` is sorted, so ids sort in the same order as their names.
    """

    names: tuple[str, ...]
    rows: DataFrame

    def nulls_as_text(self) -> "Cells":
        """Replace null values with the string ``null``."""
        return replace(
            self,
            rows=self.rows.withColumn("value", expr(f"coalesce(value, '{NULL_TEXT}')")),
        )

    def without_nulls(self) -> "Cells":
        """Drop null values, matching foreign key semantics."""
        return replace(self, rows=self.rows.filter("value IS NOT NULL"))

    def named(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Replace the column ids in ``id_columns`` with column names."""
        names = array_literal(self.names, "string")
        return df.withColumns({column: get(names, column) for column in id_columns})

    def names_of(self, ids_expr: str) -> Column:
        """Map an array of column ids, given as a SQL expression, to column names."""
        names = array_literal(self.names, "string")
        return transform(expr(ids_expr), lambda column_id: get(names, column_id))


def unpivot_cells(
    tables: TextTables,
    naming: NamingStrategy = qualified_names,
    only: Collection[str] | None = None,
) -> Cells:
    """Unpivot all columns, or those named in ``only``, to one row per cell. Row metadata columns are preserved."""
    column_names = {
        key: name
        for key, name in naming(tables.headers).items()
        if only is None or name in only
    }
    column_ids = _assign_column_ids(column_names.values())
    ids_by_table = [
        [column_ids.get(column_names.get((table, column))) for column in header]
        for table, header in tables.headers.items()
    ]
    exploded_ids = posexplode(
        get(array_literal(ids_by_table, "array<int>"), "table_id")
    ).alias("place", "column_id")
    rows = (
        tables.rows.select("*", exploded_ids)
        .filter("column_id IS NOT NULL")
        .selectExpr("* EXCEPT (cells, place)", "get(cells, place) AS value")
    )
    return Cells(tuple(column_ids), rows)


def unpivot_frames(
    tables: Mapping[str, DataFrame], naming: NamingStrategy = qualified_names
) -> Cells:
    """Unpivot typed tables to cells using Spark's string cast, so the integer 1 differs from the double 1.0.

    The rows also have ``table_id``, the table's index in ``tables``. The columns of a large Parquet table are scanned
    separately. This reads no extra bytes, and the downstream aggregation then processes one column per task, whose
    distinct values usually fit in the CPU cache.
    """
    if not tables:
        raise InputError("no table was given")
    column_names = naming(
        {name: tuple(table.columns) for name, table in tables.items()}
    )
    column_ids = _assign_column_ids(column_names.values())
    scans = []
    for table_id, (name, table) in enumerate(tables.items()):
        cell_exprs = [
            (column_ids[column_names[name, column]], _cast_to_string(column))
            for column in table.columns
        ]
        n_scans = (
            min(len(cell_exprs), MAX_SCANS_PER_TABLE) if _is_large_parquet(table) else 1
        )
        scans += [
            table.selectExpr(
                f"{table_id} AS table_id", *_build_stack_exprs(cell_exprs[i::n_scans])
            )
            for i in range(n_scans)
        ]
    return Cells(tuple(column_ids), union_all(scans))


def _assign_column_ids(names: Iterable[str]) -> dict[str, int]:
    return {name: column_id for column_id, name in enumerate(sorted(set(names)))}


def _cast_to_string(column: str) -> str:
    return "string(`{}`)".format(column.replace("`", "``"))


def _build_stack_exprs(cell_exprs: list[tuple[int, str]]) -> list[str]:
    if len(cell_exprs) == 1:
        return [f"{cell_exprs[0][0]} AS column_id", f"{cell_exprs[0][1]} AS value"]
    stack_args = ", ".join(
        f"{column_id}, {value_expr}" for column_id, value_expr in cell_exprs
    )
    return [f"stack({len(cell_exprs)}, {stack_args}) AS (column_id, value)"]


def _is_large_parquet(table: DataFrame) -> bool:
    files = table.inputFiles()
    if not files or not all(file.endswith(".parquet") for file in files):
        return False
    sample_path = unquote(files[0])
    return (
        FileSystem(table.sparkSession, sample_path).size(sample_path) * len(files)
        >= _LARGE_TABLE_BYTES
    )


def compute_column_statistics(cells: Cells) -> DataFrame:
    """Return row, null and distinct counts, min/max length and uniqueness per column, including empty columns."""
    stats = (
        cells.rows.groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS n_nulls"),
            expr("count(value) AS n_distinct"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
        )
    )
    all_columns = create_local_dataframe(
        cells.rows.sparkSession,
        [(i,) for i in range(len(cells.names))],
        "column_id int",
    )
    return (
        all_columns.join(stats, "column_id", "left")
        .fillna(0, ["n_rows", "n_nulls", "n_distinct"])
        .selectExpr(
            "*", "n_distinct > 0 AND n_distinct = n_rows - n_nulls AS is_unique"
        )
    )


def build_table_value_index(tables: TextTables) -> DataFrame:
    """Build an inverted index from each table and value to its columns, cell count and earliest ``landed_at``.

    Nulls are indexed as the string ``null``.
    """
    cells = unpivot_cells(tables, bare_names).nulls_as_text()
    return (
        cells.rows.groupBy("table_id", "value")
        .agg(
            cells.names_of("sort_array(collect_set(column_id))").alias("columns"),
            expr("count(*) AS n_cells"),
            expr("min(landed_at) AS first_landed"),
        )
        .select(
            tables.table_name(),
            expr("value AS cell_value"),
            "columns",
            "n_cells",
            "first_landed",
        )
    )


def merge_value_indexes(entries: DataFrame) -> DataFrame:
    """Merge partial value indexes, built from disjoint input rows, into a single index."""
    return entries.groupBy("table_name", "cell_value").agg(
        expr("sort_array(array_distinct(flatten(collect_list(columns)))) AS columns"),
        expr("sum(n_cells) AS n_cells"),
        expr("min(first_landed) AS first_landed"),
    )
