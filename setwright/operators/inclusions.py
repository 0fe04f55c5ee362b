"""Unary inclusion dependencies: column A is included in column B if every value of A occurs in B.

A single shuffle by value computes each value's *attribute set*, the columns that contain it. The columns that
include A are the intersection of all attribute sets containing A, so every later stage operates on the distinct
sets rather than the raw data.

A ``column_set`` is a bitmask over column ids, stored as a sorted array of non-zero (``word_idx``, ``word``) pairs.
Mask words have a fixed size, so they are aggregated map-side before the shuffle. Even a heavily skewed value
produces only one row per task.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr

from setwright.functions import bits
from setwright.operators.bitmaps import explode_positions, aggregate_positions
from setwright.operators.cells import Cells
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

# Schemas with up to this many columns use dense masks (all words, one shuffle). Wider schemas use sparse masks
# (only the populated words, two shuffles).
DENSE_MASK_COLUMNS = 1024


def column_ids_expr(column_set: str = "column_set") -> str:
    """Return a SQL expression for the column ids of a column set, in ascending order."""
    return f"flatten(transform({column_set}, _entry -> {bits.set_bit_positions('_entry.word', '_entry.word_idx')}))"


def with_bitmask_words(cells: Cells) -> DataFrame:
    """Add the ``word_idx`` and ``word`` that encode each cell's column id as a bit."""
    return cells.rows.selectExpr(
        "*",
        f"{bits.word_index('column_id')} AS word_idx",
        f"{bits.bit_mask('column_id')} AS word",
    )


def _aggregate_bitmasks(
    words: DataFrame, keys: Sequence[str], n_columns: int, **column_sets: str
) -> DataFrame:
    """Like :func:`aggregate_column_sets`, but leave each set in the form that is cheapest to compute and compare."""
    if n_columns <= DENSE_MASK_COLUMNS:
        word_indices = range(max(n_columns - 1, 0) // bits.WORD_BITS + 1)
        mask_exprs = {
            name: "array({})".format(
                ", ".join(
                    f"bit_or(IF(word_idx = {word_idx}, {word}, 0L))"
                    for word_idx in word_indices
                )
            )
            for name, word in column_sets.items()
        }
    else:
        word_aggs = (
            expr(f"bit_or({word}) AS {name}") for name, word in column_sets.items()
        )
        words = words.groupBy(*keys, "word_idx").agg(*word_aggs)
        mask_exprs = {
            name: f"sort_array(collect_list(struct(word_idx, {name} AS word)))"
            for name in column_sets
        }
    return words.groupBy(*keys).agg(
        *(expr(f"{mask_expr} AS {name}") for name, mask_expr in mask_exprs.items())
    )


def _as_column_set(mask_expr: str, n_columns: int) -> Column:
    if n_columns <= DENSE_MASK_COLUMNS:
        mask_expr = f"transform({mask_expr}, (_word, _i) -> struct(_i AS word_idx, _word AS word))"
    return expr(f"filter({mask_expr}, _entry -> _entry.word != 0)")


def aggregate_column_sets(
    words: DataFrame, keys: Sequence[str], n_columns: int, **column_sets: str
) -> DataFrame:
    """Bitwise-OR words into column sets by ``keys``. Each keyword maps an output column to its word expression."""
    bitmasks = _aggregate_bitmasks(words, keys, n_columns, **column_sets)
    return bitmasks.withColumns(
        {name: _as_column_set(name, n_columns) for name in column_sets}
    )


def build_attribute_sets(cells: Cells, within: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``value`` with the ``column_set`` that contains it, optionally grouped by ``within``."""
    return aggregate_column_sets(
        with_bitmask_words(cells),
        [*within, "value"],
        len(cells.names),
        column_set="word",
    )


def count_attribute_sets(cells: Cells, within: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``column_set`` with ``n_values``, the number of values that have exactly that set."""
    return (
        _aggregate_bitmasks(
            with_bitmask_words(cells),
            [*within, "value"],
            len(cells.names),
            column_set="word",
        )
        .groupBy("column_set")
        .agg(expr("count(*) AS n_values"))
        .withColumn("column_set", _as_column_set("column_set", len(cells.names)))
    )


def build_inclusion_lists(attribute_sets: DataFrame) -> DataFrame:
    """Explode attribute sets into one row per member, ``dependent``. Only columns in the set can include it."""
    return attribute_sets.selectExpr(f"explode({column_ids_expr()}) AS dependent", "*")


def intersect_inclusion_lists(inclusion_lists: DataFrame) -> DataFrame:
    """Per ``dependent``, its ``n_values`` and the array of the other columns that include it, ``referenced``.

    The intersection is a bitwise AND, so the members of a set are never paired up. A word survives only if every
    list has it, which shows in its number of values: it must match that of the dependent's own word.
    """
    words = (
        inclusion_lists.selectExpr("dependent", "n_values", "inline(column_set)")
        .groupBy("dependent", "word_idx")
        .agg(expr("bit_and(word) AS word"), expr("sum(n_values) AS n_values"))
        .filter("word != 0")
    )
    common_ids_expr = column_ids_expr(
        "filter(words, _word -> _word.n_values = n_values)"
    )
    return (
        words.groupBy("dependent")
        .agg(
            expr("max(n_values) AS n_values"),
            expr("sort_array(collect_list(struct(word_idx, word, n_values))) AS words"),
        )
        .selectExpr(
            "dependent",
            "n_values",
            f"array_remove({common_ids_expr}, dependent) AS referenced",
        )
    )


def find_referenced_columns(cells: Cells) -> DataFrame:
    """Find the columns that include each non-empty column; see :func:`intersect_inclusion_lists`."""
    return intersect_inclusion_lists(build_inclusion_lists(count_attribute_sets(cells)))


def filter_included_columns(inclusions: DataFrame) -> DataFrame:
    """Keep the columns that are included in at least one other."""
    return inclusions.filter("size(referenced) > 0")


def explode_inclusion_pairs(inclusions: DataFrame) -> DataFrame:
    """Return one row per inclusion, with ``dependent``, ``referenced`` and their distinct value counts."""
    return (
        inclusions.selectExpr(
            "dependent",
            "explode(array_append(referenced, dependent)) AS referenced",
            "n_values",
        )
        .selectExpr(
            "dependent",
            "referenced",
            "n_values AS n_dependent",
            "max(n_values) OVER (PARTITION BY referenced) AS n_referenced",
        )
        .filter("dependent != referenced")
    )


def discover_inclusions(cells: Cells) -> DataFrame:
    """Return all inclusions by column name, even mutual and transitive ones; see :func:`explode_inclusion_pairs`."""
    return cells.named(
        explode_inclusion_pairs(find_referenced_columns(cells)),
        "dependent",
        "referenced",
    )


def get_sorted_inclusions(cells: Cells) -> DataFrame:
    """Return each included ``dependent`` with its 1-based ``line_no`` in name order and sorted ``referenced_list``.

    Row numbering runs in a single task, but processes only one row per column regardless of data size.
    """
    numbered = filter_included_columns(find_referenced_columns(cells)).select(
        "dependent",
        expr("row_number() OVER (ORDER BY dependent) AS line_no"),
        array_join(cells.names_of("referenced"), ", ").alias("referenced_list"),
    )
    return cells.named(numbered, "dependent")


def build_inclusion_report(cells: Cells) -> DataFrame:
    """Format the sorted inclusions as report lines such as ``A < B, C``."""
    return get_sorted_inclusions(cells).selectExpr(
        "dependent",
        "line_no",
        "concat(dependent, ' < ', referenced_list) AS report_line",
    )


def find_equivalence_groups(inclusions: DataFrame) -> DataFrame:
    """Group columns with identical value sets, returning sorted ``columns``, ``n_values`` and proper ``supersets``.

    Two columns include each other if and only if they have the same closure: the column plus all that include it.
    """
    return (
        inclusions.groupBy(
            expr("sort_array(array_append(referenced, dependent)) AS closure"),
            "n_values",
        )
        .agg(expr("sort_array(collect_list(dependent)) AS columns"))
        .selectExpr(
            "columns", "n_values", "array_except(closure, columns) AS supersets"
        )
    )


def compute_minimal_cover(groups: DataFrame) -> DataFrame:
    """Compute the transitive reduction of inclusions between equivalence groups, keyed by each group's first column."""
    nodes = materialize(groups.selectExpr("columns[0] AS dependent", "supersets"))
    edges = nodes.selectExpr("dependent", "explode(supersets) AS referenced").join(
        nodes.selectExpr("dependent AS referenced"), "referenced", "left_semi"
    )
    reachable = aggregate_positions(edges, ["dependent"], "referenced")
    two_hop_reachable = edges.join(
        reachable.withColumnRenamed("dependent", "referenced"), "referenced"
    )
    cover_bitmaps = (
        reachable.selectExpr("dependent", "word_idx", "word AS direct", "0L AS implied")
        .union(
            two_hop_reachable.selectExpr(
                "dependent", "word_idx", "0L AS direct", "word AS implied"
            )
        )
        .groupBy("dependent", "word_idx")
        .agg(expr("bit_or(direct) & ~bit_or(implied) AS word"))
    )
    return explode_positions(cover_bitmaps, ["dependent"], "referenced")


def find_partial_inclusions(
    attribute_sets: DataFrame, min_coverage: Fraction
) -> DataFrame:
    """Return the pairs whose overlap, ``n_shared``, is at least ``min_coverage`` of the dependent's ``n_values``.

    Uses prefix filtering: if ``referenced`` may miss at most k values, it must contain one of any k + 1. Checking the
    values shared by the fewest columns prunes most candidates before pairs are counted, with no false negatives.
    """
    inclusion_lists = build_inclusion_lists(
        attribute_sets.selectExpr("*", f"size({column_ids_expr()}) AS n_columns")
    )
    words = inclusion_lists.selectExpr(
        "dependent", "n_columns", "n_values", "inline(column_set)"
    )
    numerator = min_coverage.numerator
    denominator = min_coverage.denominator
    candidates = (
        words.groupBy("dependent", "n_columns", "word_idx")
        .agg(
            expr("bit_or(word) AS word"),
            expr(
                f"sum(IF(word_idx = {bits.word_index('dependent')}, n_values, 0)) AS n_values"
            ),
        )
        .selectExpr(
            "*",
            "sum(n_values) OVER (PARTITION BY dependent) AS n_total",
            "sum(n_values) OVER (PARTITION BY dependent ORDER BY n_columns "
            "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_rarer",
        )
        .filter(
            f"coalesce(n_rarer, 0) * {denominator} <= n_total * {denominator - numerator}"
        )
        .groupBy("dependent", "word_idx", "n_total")
        .agg(expr("bit_or(word) AS candidates"))
    )
    pruned_words = skew_join(words, candidates, ["dependent", "word_idx"]).withColumn(
        "word", expr("word & candidates")
    )
    return (
        explode_positions(
            pruned_words, ["dependent", "n_total", "n_values"], "referenced"
        )
        .filter("dependent != referenced")
        .groupBy("dependent", "referenced", "n_total")
        .agg(expr("sum(n_values) AS n_shared"))
        .filter(f"n_shared * {denominator} >= n_total * {numerator}")
        .withColumnRenamed("n_total", "n_values")
    )


def compute_inclusion_changes(cells: Cells, day_expr: str) -> DataFrame:
    """Return the days on which column pairs ``gained`` or ``lost`` an inclusion, with cells dated by ``day_expr``.

    A pair's missing-value count increases when a value first appears in the dependent and decreases once it is also
    in the referenced column. The inclusion holds while the running count is zero, so cost scales with the number of
    values rather than values times days. A referenced column must eventually contain every value from the dependent's
    first day, so candidates are limited to the columns that contain the rarest of those values.
    """
    histories = materialize(
        cells.rows.groupBy("value", "column_id")
        .agg(expr(f"min({day_expr}) AS day"))
        .groupBy("value")
        .agg(expr("sort_array(collect_list(struct(column_id, day))) AS history"))
        .groupBy("history")
        .agg(expr("count(*) AS n_values"))
    )
    arrivals = histories.selectExpr("*", "inline(history) AS (dependent, day)")
    candidates = arrivals.groupBy("dependent").agg(
        expr(
            "min(struct(day, size(history), history.column_id AS columns)).columns AS candidates"
        )
    )
    missing_count_deltas = (
        skew_join(arrivals, materialize(candidates), ["dependent"])
        .selectExpr("*", "map_from_entries(history) AS first_days")
        .selectExpr("*", "explode(array_remove(candidates, dependent)) AS referenced")
        .selectExpr("*", "try_element_at(first_days, referenced) AS supplied")
        .selectExpr(
            "dependent",
            "referenced",
            "stack(2, day, n_values, IF(supplied < day, day, supplied), -n_values) AS (day, change)",
        )
        .filter("day IS NOT NULL")
        .groupBy("dependent", "referenced", "day")
        .agg(expr("sum(change) AS change"))
    )
    pair_window = "OVER (PARTITION BY dependent, referenced ORDER BY day)"
    return (
        missing_count_deltas.selectExpr("*", f"sum(change) {pair_window} = 0 AS holds")
        .selectExpr("*", f"lag(holds, 1, false) {pair_window} AS held")
        .filter("holds != held")
        .selectExpr(
            "day",
            "dependent",
            "referenced",
            "IF(holds, 'gained', 'lost') AS change_kind",
        )
    )


def find_foreign_key_candidates(cells: Cells) -> DataFrame:
    """Return the inclusions whose referenced column is unique, ignoring nulls; see :func:`explode_inclusion_pairs`."""
    non_null_cells = cells.without_nulls()
    row_counts = non_null_cells.rows.groupBy(expr("column_id AS referenced")).agg(
        expr("count(*) AS n_referenced")
    )
    return explode_inclusion_pairs(find_referenced_columns(non_null_cells)).join(
        row_counts, ["referenced", "n_referenced"], "left_semi"
    )
