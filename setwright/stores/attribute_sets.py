"""Incrementally maintained attribute sets for a growing database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.operators import inclusions
from setwright.operators.cells import (
    Cells,
    merge_value_indexes,
    build_table_value_index,
)
from setwright.sources.exports import ExportedTable, parse_lines
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable, near, hash_bucket_expr

_COLUMN_SET = "array<struct<word_idx: int, word: bigint>>"
_TRANSITION_SCHEMA = f"value string, old {_COLUMN_SET}, new {_COLUMN_SET}"
_COUNT_SCHEMA = f"column_set {_COLUMN_SET}, n_values bigint"
_INDEX_SCHEMA = "table_name string, cell_value string, columns array<string>, n_cells bigint, first_landed timestamp_ntz"


class ValueIndex:
    """Maintains ``value_index``: the containing columns, occurrence count and first arrival time per table and value.

    ``indexed_lines`` tracks processed line IDs, so a line redelivered in another file is not counted twice.
    """

    def __init__(self, workspace: Workspace, catalog: list[ExportedTable]):
        self._catalog = catalog
        self.table = IncrementalTable(
            workspace, "value_index", _INDEX_SCHEMA, merge_value_indexes
        )
        self.lines = IncrementalTable(
            workspace, "indexed_lines", "line_id bigint", locality=near("line_id")
        )

    def load(self, label: str, lines: DataFrame) -> None:
        new_lines = self.lines.unseen(lines, ["line_id"])
        self.table.merge(
            label, build_table_value_index(parse_lines(self._catalog, new_lines))
        )
        self.lines.merge(label, new_lines)


def _get_latest_transitions(moves: DataFrame) -> DataFrame:
    n_columns = "aggregate(new, 0, (_sum, _entry) -> _sum + bit_count(_entry.word))"
    return (
        moves.groupBy("value")
        .agg(expr(f"max_by(struct(*), {n_columns}) AS latest"))
        .select("latest.*")
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("column_set")
        .agg(expr("sum(n_values) AS n_values"))
        .filter("n_values != 0")
    )


class AttributeSetStore:
    """Maintains inclusion dependencies by re-aggregating only the values in each increment.

    ``value_moves`` logs a transition whenever a value's column set grows, and ``set_counts`` stores the number of
    values per set. A transition decrements the old set's count and increments the new set's count. Inclusion
    dependencies are derived from these counts.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._moves = IncrementalTable(
            workspace,
            "value_moves",
            _TRANSITION_SCHEMA,
            _get_latest_transitions,
            hash_bucket_expr("value"),
        )
        self._counts = IncrementalTable(
            workspace, "set_counts", _COUNT_SCHEMA, _sum_counts
        )

    def add(self, label: str, cells: Cells) -> DataFrame:
        """Add an increment of cells and return all current inclusion dependencies. The columns must not change."""
        self._workspace.pin("columns", cells.names)
        incoming = inclusions.with_bitmask_words(cells).selectExpr(
            "value", "word_idx", "word", "false AS is_known"
        )
        existing = self._moves.unfolded(incoming.select("value").distinct()).selectExpr(
            "value", "inline(new)", "true AS is_known"
        )
        column_sets = inclusions.aggregate_column_sets(
            incoming.union(existing),
            ["value"],
            len(cells.names),
            old="IF(is_known, word, 0L)",
            new="word",
        )
        transitions = self._moves.merge(label, column_sets.filter("old != new"))
        count_deltas = transitions.selectExpr(
            "stack(2, old, -1L, new, 1L) AS (column_set, n_values)"
        )
        self._counts.merge(
            label, _sum_counts(count_deltas.filter("size(column_set) > 0"))
        )
        inclusion_lists = inclusions.intersect_inclusion_lists(
            inclusions.build_inclusion_lists(self._counts.read())
        )
        return cells.named(
            inclusions.explode_inclusion_pairs(inclusion_lists),
            "dependent",
            "referenced",
        )
