"""Validate and enforce declared foreign key constraints."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, struct, transform

from setwright.concurrency import run_concurrently
from setwright.literals import array_literal, create_local_dataframe
from setwright.operators.cells import qualified_names, unpivot_cells
from setwright.skew import skew_join
from setwright.sources.text_tables import TextTables
from setwright.storage.scratch import materialize, new_scratch_path
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable, hash_bucket_expr

# `target` is the id of a referenced column.
_VALUE_KEY = ["target", "value"]


class ForeignKey(NamedTuple):
    """Every non-null cell of ``dependent`` should occur in ``referenced``. Both are named ``table.column``."""

    dependent: str
    referenced: str


def get_known_keys(tables: TextTables, keys: Iterable[ForeignKey]) -> list[ForeignKey]:
    """Return the sorted, distinct foreign keys whose columns both exist. A ``key_id`` is an index into this list."""
    columns = set(qualified_names(tables.headers).values())
    return sorted({key for key in keys if columns.issuperset(key)})


def _extract_key_cells(tables: TextTables, keys: list[ForeignKey]) -> DataFrame:
    """Return the non-null cells of key columns, once per ``key_id`` and side (``is_dependent``) they belong to."""
    cells = unpivot_cells(
        tables, only={name for key in keys for name in key}
    ).without_nulls()
    column_ids = {name: column_id for column_id, name in enumerate(cells.names)}
    roles = [
        (column_ids[name], key_id, side == 0)
        for key_id, key in enumerate(keys)
        for side, name in enumerate(key)
    ]
    role_table = create_local_dataframe(
        tables.rows.sparkSession,
        roles,
        "column_id int, key_id int, is_dependent boolean",
    )
    return skew_join(cells.rows, role_table, ["column_id"])


def _aggregate_dependent_values(key_cells: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``is_orphan`` per key and dependent value in a single aggregation over both sides."""
    return (
        key_cells.groupBy("key_id", "value")
        .agg(
            expr("count_if(is_dependent) AS n_rows"),
            expr("bool_and(is_dependent) AS is_orphan"),
        )
        .filter("n_rows > 0")
    )


def _build_key_table(
    tables: TextTables, keys: Iterable[ForeignKey], known_keys: list[ForeignKey]
) -> DataFrame:
    key_ids = {key: key_id for key_id, key in enumerate(known_keys)}
    rows = [(*key, key_ids.get(key)) for key in sorted(set(keys))]
    return create_local_dataframe(
        tables.rows.sparkSession,
        rows,
        "dependent string, referenced string, key_id int",
    )


def check_foreign_keys(tables: TextTables, keys: list[ForeignKey]) -> DataFrame:
    """Return each distinct key's ``status`` (``holds``, ``violated`` or ``unknown_column``) and orphan statistics."""
    known_keys = get_known_keys(tables, keys)
    orphan_stats = (
        _aggregate_dependent_values(_extract_key_cells(tables, known_keys))
        .groupBy("key_id", expr("IF(is_orphan, value, NULL) AS orphan"))
        .agg(expr("sum(n_rows) AS n_rows"))
        .groupBy("key_id")
        .agg(
            expr("sum(n_rows) AS n_checked"),
            expr("sum(n_rows) FILTER (WHERE orphan IS NOT NULL) AS n_orphans"),
            expr("count(orphan) AS n_orphan_values"),
            expr("min(orphan) AS first_orphan"),
        )
    )
    count_columns = ("n_checked", "n_orphans", "n_orphan_values")
    return (
        _build_key_table(tables, keys, known_keys)
        .join(orphan_stats, "key_id", "left")
        .selectExpr(
            "dependent",
            "referenced",
            "IF(key_id IS NULL, 'unknown_column', IF(n_orphans > 0, 'violated', 'holds')) AS status",
            *(
                f"IF(key_id IS NULL, NULL, coalesce({column}, 0)) AS {column}"
                for column in count_columns
            ),
            "first_orphan",
        )
    )


def find_orphan_cells(tables: TextTables, keys: list[ForeignKey]) -> DataFrame:
    """Return one row per line and violated key: ``line_id``, ``dependent``, ``referenced`` and ``cell_value``."""
    known_keys = get_known_keys(tables, keys)
    key_cells = _extract_key_cells(tables, known_keys)
    orphan_values = materialize(
        _aggregate_dependent_values(key_cells)
        .filter("is_orphan")
        .select("key_id", "value")
    )
    orphans = skew_join(
        key_cells.filter("is_dependent"),
        orphan_values,
        ["key_id", "value"],
        "left_semi",
    )
    return skew_join(
        orphans, _build_key_table(tables, known_keys, known_keys), ["key_id"]
    ).selectExpr("line_id", "dependent", "referenced", "value AS cell_value")


def dangling_lines(tables: TextTables, keys: list[ForeignKey]) -> DataFrame:
    """Return the lines to remove to restore referential integrity: ``line_id``, ``table_id`` and removal ``round_no``.

    Removing a line can delete the last occurrence of a referenced value, so removals cascade. The data is parsed
    once, and references, occurrence counts and removals are all bucketed by value. Each round then reads only the
    values from the lines removed in the previous round.
    """
    spark = tables.rows.sparkSession
    known_keys = get_known_keys(tables, keys)
    # `needs` holds a line's foreign key values; `offers` holds its values in referenced columns.
    target_ids = {
        name: target
        for target, name in enumerate(sorted({key.referenced for key in known_keys}))
    }
    dependent_values = _tag_cells(
        tables, [(key.dependent, target_ids[key.referenced]) for key in known_keys]
    )
    referenced_values = _tag_cells(tables, list(target_ids.items()))
    lines = materialize(
        tables.rows.select(
            "line_id",
            "table_id",
            dependent_values.alias("needs"),
            referenced_values.alias("offers"),
        )
    )
    reference_rows = lines.selectExpr("line_id", "table_id", "offers", "inline(needs)")
    count_rows = (
        lines.selectExpr("inline(offers)", "1 AS n_holders")
        .union(reference_rows.selectExpr(*_VALUE_KEY, "0 AS n_holders"))
        .groupBy(*_VALUE_KEY)
        .agg(expr("sum(n_holders) AS n_holders"))
    )
    workspace = Workspace(spark, "dangling_lines", new_scratch_path(spark))
    references, value_counts = run_concurrently(
        spark,
        lambda: _store_by_value(workspace, "references", reference_rows),
        # Most values occur exactly once in their referenced column, so only counts other than 1 are stored.
        lambda: _store_by_value(
            workspace, "holders", count_rows.filter("n_holders != 1")
        ),
    )

    def build_removals(missing_values: DataFrame, round_no: int) -> DataFrame:
        orphan_lines = references.read(missing_values.select(*_VALUE_KEY))
        return orphan_lines.selectExpr(
            "line_id", "table_id", f"{round_no} AS round_no", "inline_outer(offers)"
        )

    removals = _store_by_value(
        workspace,
        "removals",
        build_removals(value_counts.read().filter("n_holders = 0"), 1),
    )
    latest_removals, round_no = removals.read(), 1
    while not latest_removals.isEmpty():
        removed_values = _find_removed_values(
            latest_removals, removals, value_counts, round_no
        )
        round_no += 1
        latest_removals = removals.merge(
            f"round-{round_no}", build_removals(removed_values, round_no)
        )
    return materialize(
        removals.read()
        .groupBy("line_id", "table_id")
        .agg(expr("min(round_no) AS round_no"))
    )


def _store_by_value(
    workspace: Workspace, name: str, rows: DataFrame
) -> IncrementalTable:
    schema = rows.schema.toNullable().toDDL()
    table = IncrementalTable(
        workspace, name, schema, locality=hash_bucket_expr(*_VALUE_KEY)
    )
    table.merge("start", rows)
    return table


def _find_removed_values(
    latest_removals: DataFrame,
    removals: IncrementalTable,
    value_counts: IncrementalTable,
    round_no: int,
) -> DataFrame:
    """Return the values whose last occurrence was removed in this round.

    A line that violates another key in a later round is recorded again, so only its earliest removal counts.
    """
    frontier = latest_removals.select(*_VALUE_KEY).distinct()
    return (
        removals.read(frontier)
        .groupBy(*_VALUE_KEY, "line_id")
        .agg(expr("min(round_no) AS round_no"))
        .groupBy(*_VALUE_KEY)
        .agg(expr("count(*) AS n_removed"), expr("max(round_no) AS round_no"))
        .join(value_counts.read(frontier), _VALUE_KEY, "left")
        .filter(f"round_no = {round_no} AND n_removed = coalesce(n_holders, 1)")
    )


def _tag_cells(tables: TextTables, tags: list[tuple[str, int]]) -> Column:
    """Build an array of (``target``, ``value``) from a row's non-null cells in the tagged columns (tag as target)."""
    targets_by_name: dict[str, list[int]] = {}
    for name, target in tags:
        targets_by_name.setdefault(name, []).append(target)
    names = qualified_names(tables.headers)
    layouts = [
        [
            {"place": position, "target": target}
            for position, column in enumerate(header)
            for target in targets_by_name.get(names[table, column], [])
        ]
        for table, header in tables.headers.items()
    ]
    table_layout = get(
        array_literal(layouts, "array<struct<place: int, target: int>>"), "table_id"
    )
    tagged_cells = transform(
        table_layout,
        lambda entry: struct(
            entry["target"].alias("target"), get("cells", entry["place"]).alias("value")
        ),
    )
    return F.filter(tagged_cells, lambda cell: cell["value"].isNotNull())
