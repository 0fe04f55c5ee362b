"""Jobs that discover inclusion dependencies (INDs) between typed tables and expose each intermediate step.

Values are compared as strings, with nulls represented as the string ``null``. Column names are unqualified.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, get

from setwright.concurrency import run_concurrently
from setwright.literals import array_literal
from setwright.operators import inclusions
from setwright.operators.cells import Cells, bare_names, unpivot_frames
from setwright.plans.profiling import write_inclusion_report
from setwright.sources.tables import read_table
from setwright.storage.workspace import Workspace

WAREHOUSE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def _read(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    dfs = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in table_names)
    )
    return dict(zip(table_names, dfs))


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> Cells:
    return unpivot_frames(tables, bare_names).nulls_as_text()


def _read_cells(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> Cells:
    return _unpivot_tables(_read(spark, data_dir, table_names))


def _with_referenced_list(cells: Cells, inclusion_lists_df: DataFrame) -> DataFrame:
    referenced_list = array_join(cells.names_of("referenced"), ", ").alias(
        "referenced_list"
    )
    return cells.named(
        inclusion_lists_df.select("dependent", referenced_list, "n_values"), "dependent"
    )


def discover_table_inclusions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all inclusion dependencies in the given DataFrames as (``dependent``, ``referenced``) column pairs."""
    return inclusions.discover_inclusions(_unpivot_tables(tables)).select(
        "dependent", "referenced"
    )


def discover_inds(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return every column pair, within or across stored tables, where all values of one occur in the other."""
    return discover_table_inclusions(_read(spark, data_dir, tables))


def unpivot_cells(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Unpivot the tables into one row per cell, with the column name and the value as a string."""
    cells = _read_cells(spark, data_dir, tables)
    return cells.named(
        cells.rows.selectExpr("column_id AS column_name", "value AS cell_value"),
        "column_name",
    )


def table_attribute_sets(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Return each distinct value in a table with the columns that contain it."""
    return union_attribute_sets(spark, data_dir, [table]).drop("table_name")


def union_attribute_sets(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the union of the per-table attribute sets, with one row per table and distinct value."""
    dfs_by_table = _read(spark, data_dir, tables)
    cells = _unpivot_tables(dfs_by_table)
    table_name = get(array_literal(list(dfs_by_table), "string"), "table_id").alias(
        "table_name"
    )
    column_list = array_join(cells.names_of(inclusions.column_ids_expr()), ", ").alias(
        "column_list"
    )
    attribute_sets_df = inclusions.build_attribute_sets(cells, within=["table_id"])
    return attribute_sets_df.select(
        table_name, expr("value AS cell_value"), column_list
    )


def inclusion_lists(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """For each column in each distinct attribute set, list the other columns. An empty list rules out all its INDs."""
    cells = _read_cells(spark, data_dir, tables)
    inclusion_lists_df = inclusions.build_inclusion_lists(
        inclusions.count_attribute_sets(cells)
    )
    referenced_expr = (
        f"array_remove({inclusions.column_ids_expr()}, dependent) AS referenced"
    )
    return _with_referenced_list(
        cells, inclusion_lists_df.selectExpr("*", referenced_expr)
    )


def intersect_inclusion_lists(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return every non-empty column with its list of referenced columns, which may be empty."""
    cells = _read_cells(spark, data_dir, tables)
    return _with_referenced_list(cells, inclusions.find_referenced_columns(cells))


def filter_nonempty_inds(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the columns included in at least one other column, each with its list of referenced columns."""
    cells = _read_cells(spark, data_dir, tables)
    return _with_referenced_list(
        cells,
        inclusions.filter_included_columns(inclusions.find_referenced_columns(cells)),
    )


def sort_inds(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the dependent columns, sorted by name and numbered, each with its sorted list of referenced columns."""
    return inclusions.get_sorted_inclusions(
        _read_cells(spark, data_dir, tables)
    ).orderBy("line_no")


def write_ind_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = WAREHOUSE_TABLES,
) -> DataFrame:
    """Write ``report`` with one line per dependent column, such as ``A < B, C``, and return its lines."""
    return write_inclusion_report(
        _read_cells(spark, data_dir, tables),
        Workspace(spark, "write_ind_report", output_dir),
    )
