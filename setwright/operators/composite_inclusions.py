"""Discover multi-column inclusion dependencies, the candidates for composite foreign keys.

A *match* pairs columns of a dependent table with columns of a referenced table, which may be the same. It holds if
every dependent value tuple occurs in a referenced row. A match can hold only if all its subsets do, so the search is
level-wise (De Marchi, Lopes and Petit, 2002). Each level takes one pass over the data: every required column list is
treated as a single column of value tuples and is shuffled once, regardless of how many matches use it.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, inline

from setwright.literals import array_literal, create_local_dataframe, union_all
from setwright.operators import inclusions
from setwright.operators.cells import NULL_TEXT, Cells, qualified_names, unpivot_cells
from setwright.skew import skew_join
from setwright.sources.text_tables import TextTables
from setwright.storage.scratch import materialize

# Pairs of (dependent, referenced) column names, in ascending order.
Match = tuple[tuple[str, str], ...]

_RESULT_SCHEMA = "dependent array<string>, referenced array<string>, n_combinations bigint, n_missing bigint"


def find_composite_inclusions(tables: TextTables) -> DataFrame:
    """Evaluate each match of two or more column pairs whose subsets all hold, treating nulls as the string ``null``.

    Returns the ``dependent`` and ``referenced`` column lists, the number of distinct dependent tuples
    (``n_combinations``), and how many of those are unmatched (``n_missing``).
    """
    table_by_column = {
        name: table for (table, _), name in qualified_names(tables.headers).items()
    }
    unary_inclusions = inclusions.discover_inclusions(
        unpivot_cells(tables).nulls_as_text()
    )
    valid_matches = {
        ((row.dependent, row.referenced),) for row in unary_inclusions.collect()
    }
    levels = [create_local_dataframe(tables.rows.sparkSession, [], _RESULT_SCHEMA)]
    while candidates := list(_generate_next_candidates(valid_matches, table_by_column)):
        levels.append(materialize(_count_missing_combinations(tables, candidates)))
        valid_matches = {
            tuple(zip(row.dependent, row.referenced))
            for row in levels[-1].filter("n_missing = 0").collect()
        }
    return union_all(levels)


def _generate_next_candidates(
    valid_matches: set[Match], table_by_column: dict[str, str]
) -> Iterator[Match]:
    """Yield the matches of k + 1 pairs that repeat no column and whose k-pair subsets are all valid."""
    suffixes_by_prefix = defaultdict(list)
    for *prefix, last_pair in sorted(valid_matches):
        suffixes_by_prefix[
            tuple(prefix), table_by_column[last_pair[0]], table_by_column[last_pair[1]]
        ].append(last_pair)
    for (prefix, *_), last_pairs in suffixes_by_prefix.items():
        for suffix in combinations(last_pairs, 2):
            match = prefix + suffix
            has_distinct_columns = len(
                {column for pair in match for column in pair}
            ) == 2 * len(match)
            if has_distinct_columns and valid_matches.issuperset(
                combinations(match, len(match) - 1)
            ):
                yield match


def _count_missing_combinations(tables: TextTables, matches: list[Match]) -> DataFrame:
    column_list_pairs = [tuple(zip(*match)) for match in matches]
    list_ids = {
        columns: list_id
        for list_id, columns in enumerate(
            sorted({side for pair in column_list_pairs for side in pair})
        )
    }
    candidates = create_local_dataframe(
        tables.rows.sparkSession,
        [
            (list_ids[dependent], list_ids[referenced], dependent, referenced)
            for dependent, referenced in column_list_pairs
        ],
        "list_id int, other_id int, dependent array<string>, referenced array<string>",
    )
    attribute_sets = inclusions.count_attribute_sets(
        _unpivot_combinations(tables, list(list_ids))
    )
    members = attribute_sets.selectExpr(
        "n_values", f"{inclusions.column_ids_expr()} AS ids"
    ).selectExpr("*", "explode(ids) AS list_id")
    return (
        skew_join(members, candidates, ["list_id"])
        .groupBy("dependent", "referenced")
        .agg(
            expr("sum(n_values) AS n_combinations"),
            expr("sum(IF(array_contains(ids, other_id), 0, n_values)) AS n_missing"),
        )
    )


def _unpivot_combinations(
    tables: TextTables, column_lists: list[tuple[str, ...]]
) -> Cells:
    """Unpivot each row into one cell per column list of its table, with the value tuple encoded as JSON."""
    names = qualified_names(tables.headers)
    column_locations = {
        names[table, column]: (table_id, position)
        for table_id, (table, header) in enumerate(tables.headers.items())
        for position, column in enumerate(header)
    }
    layouts: list[list[dict]] = [[] for _ in tables.headers]
    for list_id, columns in enumerate(column_lists):
        table_ids, positions = zip(*map(column_locations.get, columns))
        layouts[table_ids[0]].append({"column_id": list_id, "places": positions})
    table_layout = get(
        array_literal(layouts, "array<struct<column_id: int, places: array<int>>>"),
        "table_id",
    )
    rows = tables.rows.select("cells", inline(table_layout)).selectExpr(
        "column_id",
        f"to_json(transform(places, _place -> coalesce(get(cells, _place), '{NULL_TEXT}'))) AS value",
    )
    return Cells(tuple(map(", ".join, column_lists)), rows)
