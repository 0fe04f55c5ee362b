"""Jobs that profile a directory of database exports and infer its structure."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from setwright.errors import InputError
from setwright.literals import array_literal
from setwright.operators import column_filters, column_sketches, inclusions
from setwright.operators.cells import (
    Cells,
    bare_names,
    compute_column_statistics,
    qualified_names,
    shortest_names,
    unpivot_cells,
)
from setwright.operators.composite_inclusions import find_composite_inclusions
from setwright.operators.graphs import shortest_hops
from setwright.sources.exports import read_catalog, read_exports, read_exports_as_files
from setwright.sources.increments import for_each_increment
from setwright.sources.tables import read_table
from setwright.storage.workspace import Workspace
from setwright.stores.attribute_sets import ValueIndex

MIN_CONTAINMENT = Fraction(9, 10)
MIN_SIMILARITY = Fraction(1, 2)


def write_inclusion_report(cells: Cells, workspace: Workspace) -> DataFrame:
    """Write all inclusion dependencies in ``cells`` to ``inclusions`` and, as sorted text lines, to ``report``."""
    if not cells.names:
        raise InputError(
            "the folder holds no table: no *.csv file with a header lies directly in it"
        )
    report = workspace.write("inclusions", inclusions.build_inclusion_report(cells))
    workspace.save(
        "report",
        report.coalesce(1)
        .sortWithinPartitions("line_no")
        .select("report_line")
        .write.format("text"),
    )
    return report


def profile_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the exports as CSV files, discover all inclusion dependencies, and write the sorted report."""
    cells = unpivot_cells(
        read_exports_as_files(spark, data_dir), bare_names
    ).nulls_as_text()
    return write_inclusion_report(
        cells, Workspace(spark, "profile_csv_folder", output_dir)
    )


def scan_csv_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exports as CSV files and return each row parsed by the directory reader as tab-separated text."""
    tables = read_exports_as_files(spark, data_dir)
    return tables.rows.select(tables.table_name(), tables.fitted_cells()).selectExpr(
        "table_name",
        "size(cells) AS n_columns",
        "size(cells) - size(array_compact(cells)) AS n_nulls",
        r"array_join(cells, '\t', '') AS row_text",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts, value lengths and uniqueness for each column."""
    cells = unpivot_cells(read_exports(spark, data_dir))
    return cells.named(compute_column_statistics(cells), "column_id").withColumnRenamed(
        "column_id", "column_name"
    )


def global_attribute_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``value_index``, an inverted index from each value in the database to the columns that contain it."""
    cells = unpivot_cells(read_exports(spark, data_dir)).nulls_as_text()
    index = (
        inclusions.build_attribute_sets(cells)
        .withColumn("columns", cells.names_of(inclusions.column_ids_expr()))
        .selectExpr(
            "value AS cell_value",
            "size(columns) AS n_columns",
            "array_join(columns, ', ') AS column_list",
        )
    )
    return Workspace(spark, "global_attribute_sets", output_dir).write(
        "value_index", index
    )


def attribute_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values for each distinct attribute set (the set of columns that contain a value)."""
    cells = unpivot_cells(read_exports(spark, data_dir)).nulls_as_text()
    return (
        inclusions.count_attribute_sets(cells)
        .withColumn("columns", cells.names_of(inclusions.column_ids_expr()))
        .selectExpr(
            "array_join(columns, ', ') AS column_list",
            "size(columns) AS n_columns",
            "n_values",
        )
    )


def discover_inds_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover all inclusion dependencies, qualifying ambiguous column names and flagging mutual dependencies."""
    cells = unpivot_cells(read_exports(spark, data_dir), shortest_names).nulls_as_text()
    return inclusions.discover_inclusions(cells).selectExpr(
        "dependent", "referenced", "n_dependent = n_referenced AS mutual"
    )


def discover_composite_inds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write composite inclusion dependencies to ``inclusions``; return them plus those that only hold in part."""
    candidates = find_composite_inclusions(read_exports(spark, data_dir))
    Workspace(spark, "discover_composite_inds", output_dir).write(
        "inclusions", candidates.filter("n_missing = 0")
    )
    return candidates.selectExpr(
        "array_join(dependent, ', ') AS dependent",
        "array_join(referenced, ', ') AS referenced",
        "n_combinations",
        "n_missing",
        "n_missing = 0 AS holds",
    )


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inclusion dependencies that reference a unique column, with the fraction of referenced values in use."""
    cells = unpivot_cells(read_exports(spark, data_dir))
    return cells.named(
        inclusions.find_foreign_key_candidates(cells), "dependent", "referenced"
    ).selectExpr(
        "dependent",
        "referenced",
        "n_dependent",
        "n_referenced",
        "n_dependent / n_referenced AS coverage",
    )


def column_containment(
    spark: SparkSession, data_dir: str, min_share: Fraction = MIN_CONTAINMENT
) -> DataFrame:
    """Find partial inclusion dependencies, so that a few invalid references don't hide a foreign key."""
    cells = unpivot_cells(read_exports(spark, data_dir)).without_nulls()
    pairs = inclusions.find_partial_inclusions(
        inclusions.count_attribute_sets(cells), min_share
    )
    return cells.named(pairs, "dependent", "referenced").selectExpr(
        "*", "n_shared / n_values AS containment"
    )


def equivalent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with identical value sets, such as copies and one-to-one relationships."""
    cells = unpivot_cells(read_exports(spark, data_dir)).nulls_as_text()
    group_members = (
        inclusions.find_equivalence_groups(inclusions.find_referenced_columns(cells))
        .filter("size(columns) > 1")
        .selectExpr(
            "explode(columns) AS column_name",
            "columns[0] AS group_name",
            "size(columns) AS group_size",
            "n_values",
        )
    )
    return cells.named(group_members, "column_name", "group_name")


def ind_minimal_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimal cover of the inclusion dependencies, for use as the edges of a readable schema diagram."""
    cells = unpivot_cells(read_exports(spark, data_dir)).nulls_as_text()
    cover = inclusions.compute_minimal_cover(
        inclusions.find_equivalence_groups(inclusions.find_referenced_columns(cells))
    )
    return cells.named(cover, "dependent", "referenced")


def table_join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of joins from each table to every table reachable via foreign key candidates."""
    tables = read_exports(spark, data_dir)
    cells = unpivot_cells(tables)
    table_by_column = {
        name: table for (table, _), name in qualified_names(tables.headers).items()
    }
    table_names = array_literal(
        [table_by_column[name] for name in cells.names], "string"
    )
    edges = inclusions.find_foreign_key_candidates(cells).select(
        get(table_names, "dependent"), get(table_names, "referenced")
    )
    return shortest_hops(edges.toDF("source", "target")).toDF(
        "from_table", "to_table", "hops"
    )


def ind_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion dates on which each inclusion dependency started or stopped holding."""
    cells = unpivot_cells(read_exports(spark, data_dir)).without_nulls()
    changes = inclusions.compute_inclusion_changes(
        cells, "date(landed_at)"
    ).withColumnRenamed("day", "landed_on")
    return cells.named(changes, "dependent", "referenced")


def upsert_table_attribute_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``value_index``, which maps each table's values to their columns, from new files only."""
    workspace = Workspace(spark, "upsert_table_attribute_sets", output_dir)
    index = ValueIndex(workspace, read_catalog(spark, data_dir))
    for_each_increment(
        workspace, data_dir, "export_lines", "landed_at", index.load, index.lines.labels
    )
    return index.table.read().selectExpr(
        "table_name",
        "cell_value",
        "array_join(columns, ', ') AS column_list",
        "n_cells",
        "first_landed",
    )


def approx_discover_inds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one Bloom filter per column to ``column_filters`` and use them to find candidate inclusion dependencies."""
    cells = unpivot_cells(read_exports(spark, data_dir)).nulls_as_text()
    line_counts = read_table(spark, data_dir, "export_lines").groupBy("file_id").count()
    n_blocks = column_filters.compute_block_count(
        line_counts.selectExpr("coalesce(max(count), 0)").first()[0]
    )
    workspace = Workspace(spark, "approx_discover_inds", output_dir)
    filters = _write_column_summaries(
        workspace,
        "column_filters",
        cells,
        column_filters.build_filters(cells, n_blocks),
    )
    return column_filters.find_candidate_inclusions(cells.names, filters)


def approx_similar_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Write a bounded sample of each column to ``column_sketches`` and return column pairs with similar value sets."""
    cells = unpivot_cells(read_exports(spark, data_dir)).without_nulls()
    workspace = Workspace(spark, "approx_similar_columns", output_dir)
    sketches = _write_column_summaries(
        workspace, "column_sketches", cells, column_sketches.sketch_columns(cells).rows
    )
    pairs = column_sketches.find_similar_columns(
        Cells(cells.names, sketches), min_similarity
    )
    return cells.named(pairs, "left_column", "right_column")


def _write_column_summaries(
    workspace: Workspace, output_name: str, cells: Cells, summaries: DataFrame
) -> DataFrame:
    """Write the summaries with column names added, since ``column_id`` is only meaningful within this run."""
    return workspace.write(
        output_name,
        cells.named(
            summaries.selectExpr("column_id AS column_name", "*"), "column_name"
        ),
    )
