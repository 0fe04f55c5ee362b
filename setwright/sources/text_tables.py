"""Represent a database as one DataFrame of text rows, so a multi-table job runs as a single query plan."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, expr

from setwright.literals import array_literal


@dataclass(frozen=True)
class TextTables:
    """A collection of named tables whose cells are all strings.

    ``headers`` maps each table name to its column names. ``rows`` contains ``table_id``, the table's index in
    ``headers``, and ``cells``, an array in header order; a source may add extra columns. Missing cells are treated
    as null, and cells beyond the header length are ignored.
    """

    headers: Mapping[str, tuple[str, ...]]
    rows: DataFrame

    def table_name(self) -> Column:
        """Return a column that maps ``table_id`` to its table name."""
        return array_literal(list(self.headers), "string")[col("table_id")].alias(
            "table_name"
        )

    def fitted_cells(self) -> Column:
        """Return ``cells``, padded with nulls or truncated to the header length of the row's table."""
        width = array_literal([len(header) for header in self.headers.values()], "int")[
            col("table_id")
        ]
        return F.slice(
            concat("cells", array_repeat(expr("string(NULL)"), width)), 1, width
        ).alias("cells")

    def table(self, name: str) -> DataFrame:
        """Return one table as a DataFrame with the column names from its header."""
        header = self.headers[name]
        table_df = self.rows.filter(f"table_id = {list(self.headers).index(name)}")
        return table_df.selectExpr(
            *(f"get(cells, {col_idx})" for col_idx in range(len(header)))
        ).toDF(*header)
