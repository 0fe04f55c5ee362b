"""Test composite inclusion dependency (IND) discovery against a brute-force comparison of tuple sets."""

import random
from itertools import combinations, permutations

from setwright.plans.profiling import discover_composite_inds
from tests.support import at, to_row_multiset, write_tables


def write_exports(data_dir, tables):
    """Write tables, each given as a header followed by data rows, to ``export_files`` and ``export_lines``."""
    file_rows = [
        (file_id, f"{name}.csv", ";".join(rows[0]), None)
        for file_id, (name, rows) in enumerate(tables.items())
    ]
    raw_lines = [
        (file_id, ";".join(row))
        for file_id, rows in enumerate(tables.values())
        for row in rows[1:]
    ]
    line_rows = [(line_id, *line, at()) for line_id, line in enumerate(raw_lines)]
    return write_tables(
        data_dir, {"export_files": file_rows, "export_lines": line_rows}
    )


def brute_force_composite_inds(tables):
    def get_distinct_values(table, indices):
        return {
            tuple(row[idx] or "null" for idx in indices) for row in tables[table][1:]
        }

    def format_columns(table, indices):
        return ", ".join(f"{table}.{tables[table][0][idx]}" for idx in indices)

    def list_column_groups(combinator, arity):
        return [
            (table, indices)
            for table, rows in tables.items()
            for indices in combinator(range(len(rows[0])), arity)
        ]

    for arity in (2, 3, 4):
        for dependent, dep_indices in list_column_groups(combinations, arity):
            for referenced, ref_indices in list_column_groups(permutations, arity):
                projections = zip(
                    combinations(dep_indices, arity - 1),
                    combinations(ref_indices, arity - 1),
                )
                dep_values = get_distinct_values(dependent, dep_indices)
                if dep_values and not (
                    dependent == referenced and set(dep_indices) & set(ref_indices)
                ):
                    if all(
                        get_distinct_values(dependent, a)
                        <= get_distinct_values(referenced, b)
                        for a, b in projections
                    ):
                        missing = dep_values - get_distinct_values(
                            referenced, ref_indices
                        )
                        yield format_columns(dependent, dep_indices), format_columns(
                            referenced, ref_indices
                        ), len(dep_values), len(missing), not missing


def test_unary_inds_do_not_imply_composite_ind(spark, tmp_path):
    tables = {
        "rooms": [["floor", "wing"], ["1", "east"], ["2", "west"]],
        "good": [["a", "b"], ["west", "2"], ["west", "2"]],
        "bad": [["a", "b"], ["1", "west"]],
    }
    assert sorted(
        to_row_multiset(
            discover_composite_inds(
                spark, write_exports(tmp_path, tables), str(tmp_path)
            )
        )
    ) == [
        ("bad.a, bad.b", "rooms.floor, rooms.wing", 1, 1, False),
        ("good.a, good.b", "rooms.wing, rooms.floor", 1, 0, True),
    ]
    output_df = spark.read.parquet(str(tmp_path / "inclusions")).select(
        "dependent", "referenced"
    )
    assert list(map(tuple, output_df.collect())) == [
        (["good.a", "good.b"], ["rooms.wing", "rooms.floor"])
    ]


def test_all_arities_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    wide_rows = [rng.choices(["0", "1", "", "null"], k=4) for _ in range(30)]
    tables = {
        "wide": [list("abcd"), *wide_rows],
        "copy": [list("abcd"), *(row[::-1] for row in wide_rows[:8])],
        "narrow": [list("xy"), ["0", ""], ["1", "1"]],
        "empty": [list("xy")],
    }
    expected = sorted(brute_force_composite_inds(tables))
    assert {row[0].count(",") for row in expected if row[-1]} == {1, 2, 3}
    assert (
        sorted(
            to_row_multiset(
                discover_composite_inds(spark, write_exports(tmp_path, tables))
            ).elements()
        )
        == expected
    )
