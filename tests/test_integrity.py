"""Tests for foreign key job outputs and graph algorithms."""

import random

import pytest

from setwright.errors import VerificationError
from setwright.literals import create_local_dataframe
from setwright.operators import graphs
from setwright.operators import integrity as integrity_operators
from setwright.plans import integrity
from tests.support import at, read_report, to_row_multiset, write_tables


@pytest.fixture
def chain_dir(spark, tmp_path):
    """Write a table with a dangling chain (lines 3 -> 2 -> 1 -> missing), a self-reference (4) and a cycle (5, 6)."""
    lines = ["a;missing", "b;a", "c;b", "d;d", "e;f", "f;e", "g;"]
    export_files = [
        (
            1,
            "nodes.csv",
            "id;parent",
            [{"column_name": "parent", "referenced": "nodes.id"}],
        )
    ]
    export_lines = [(line_id, 1, line, at()) for line_id, line in enumerate(lines, 1)]
    return write_tables(
        tmp_path / "data", {"export_files": export_files, "export_lines": export_lines}
    )


def test_pruning_cascades_deletes_and_preserves_cycles(spark, chain_dir, tmp_path):
    removed_df = integrity.prune_dangling_rows(spark, chain_dir, str(tmp_path))
    assert sorted(to_row_multiset(removed_df)) == [
        (1, "nodes", 1),
        (2, "nodes", 2),
        (3, "nodes", 3),
    ]
    remaining_df = spark.read.parquet(
        str(tmp_path / "remaining" / "folder=nodes")
    ).orderBy("line_id")
    assert [row.cells for row in remaining_df.collect()] == [
        ["d", "d"],
        ["e", "f"],
        ["f", "e"],
        ["g", None],
    ]


def test_pruning_fails_if_output_violates_foreign_key(spark, chain_dir, monkeypatch):
    original_fn = integrity_operators.dangling_lines
    monkeypatch.setattr(
        integrity_operators,
        "dangling_lines",
        lambda *args: original_fn(*args).filter("round_no = 1"),
    )
    with pytest.raises(VerificationError, match="nodes.parent"):
        integrity.prune_dangling_rows(spark, chain_dir)


def test_line_violating_two_foreign_keys_is_quarantined_once(spark, odd_dir, tmp_path):
    orphans = integrity.quarantine_orphan_lines(spark, odd_dir, str(tmp_path)).collect()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    accepted = spark.read.parquet(str(tmp_path / "accepted")).collect()
    assert sorted(row.line_id for row in quarantined) == sorted(
        {row.line_id for row in orphans}
    )
    assert (
        sum(len(row.broken_keys) for row in quarantined)
        == len(orphans)
        > len(quarantined)
    )
    assert not {row.line_id for row in accepted} & {row.line_id for row in quarantined}
    assert read_report(tmp_path, "load")["n_rows"] == len(accepted) + len(quarantined)


def compute_shortest_distances(start, edges):
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_shortest_hops_match_breadth_first_search(spark):
    edges = [(i, i + 1) for i in range(20)] + [
        (20, 3),
        (5, 9),
        (7, 7),
        (30, 31),
        (30, 31),
    ]
    hops_df = graphs.shortest_hops(
        create_local_dataframe(spark, edges, "source int, target int")
    )
    starts = {source for source, _ in edges}
    assert sorted(to_row_multiset(hops_df).elements()) == sorted(
        (start, end, hops)
        for start in starts
        for end, hops in compute_shortest_distances(start, edges).items()
        if hops
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 200), 100)
    edges = (
        [(i, i + 1) for i in range(70)]
        + list(zip(shuffled, shuffled[1:]))
        + [(299, i) for i in range(200, 300)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(compute_shortest_distances(node, undirected_edges))
        for node in {node for node, _ in undirected_edges}
    }
    components_df = graphs.connected_components(
        create_local_dataframe(spark, edges, "node bigint, other bigint")
    )
    assert sorted(to_row_multiset(components_df).elements()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
