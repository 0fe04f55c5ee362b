"""Similarity linking within buckets that avoids all-pairs comparison for large groups of near duplicates.

Rows within half the distance threshold of a common centre are pairwise similar, so they form a *clique*. A single
comparison with the centre therefore proves that a row links to every other member, and those links are counted rather
than enumerated. Each skewed bucket has one candidate centre: the median of a few *pivots* sampled from its build-side
rows. A poor centre simply yields no members; any pair not in the same clique is still compared in a tile.

The ``is_host`` and ``is_guest`` columns mark the build side and probe side of a comparison.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, xxhash64

from setwright.llm.links import LINK_SUMMARY_SCHEMA
from setwright.operators.tiles import (
    assign_tiles,
    compare_in_tiles,
    deduplicate_self_join_pairs,
    get_host_and_guest_indices,
)
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

_NUM_PIVOTS = 15


class Similarity(Protocol):
    """Interface for comparing the rows in a tile."""

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify the candidate pairs selected by :func:`pending_pair_mask` and return the link summary."""

    def are_central(
        self, tile: pa.Table, pivot_indices: np.ndarray, probe_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the probe rows close enough to the pivots' median that any two must be linked."""


def summarize_bucket_links(
    bucket_members_df: DataFrame,
    keys: Sequence[str],
    load_payloads: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    similarity: Similarity,
    max_load: int,
) -> DataFrame:
    """Summarize the links between each bucket's build-side rows and all rows in that bucket.

    ``bucket_members_df`` contains the bucket ``keys``, ``id``, ``load`` and ``is_host``. ``rows`` is unique by ``id``.
    ``load_payloads`` takes a subset of those rows and returns ``id``, ``n_copies``, ``clique`` and the columns that
    ``similarity`` compares.
    """
    singletons_df = rows.withColumn("clique", col("id"))
    skewed_buckets_df = find_skewed_buckets(bucket_members_df, keys, max_load)
    if skewed_buckets_df.isEmpty():
        tiles = assign_tiles(
            bucket_members_df.withColumn("is_guest", lit(True)), keys, max_load
        )
        return compare_in_tiles(
            tiles, load_payloads(singletons_df), similarity.verify, LINK_SUMMARY_SCHEMA
        )

    pivot_assignments_df = materialize(
        _assign_to_pivots(
            skew_join(bucket_members_df, skewed_buckets_df, keys),
            keys,
            min(_NUM_PIVOTS, max_load),
        )
    )
    central_df = compare_in_tiles(
        assign_tiles(pivot_assignments_df, ["centre"], max_load),
        load_payloads(singletons_df.join(pivot_assignments_df, "id", "left_semi")),
        partial(_find_central_probes, similarity=similarity),
        "id bigint, n_copies bigint, centre bigint",
    )
    clique_members_df = materialize(_summarize_clique_members(materialize(central_df)))
    cliques_df = clique_members_df.selectExpr("id", "root AS clique")
    labelled_df = rows.join(cliques_df, "id", "left").withColumn(
        "clique", coalesce("clique", "id")
    )
    tiles = assign_tiles(
        materialize(_split_buckets_by_clique(bucket_members_df, keys, cliques_df)),
        [*keys, "hosts_clique"],
        max_load,
    )
    return compare_in_tiles(
        tiles, load_payloads(labelled_df), similarity.verify, LINK_SUMMARY_SCHEMA
    ).unionByName(clique_members_df)


def find_skewed_buckets(
    bucket_members_df: DataFrame, keys: Sequence[str], max_load: int
) -> DataFrame:
    """Find buckets whose build side exceeds both ``_NUM_PIVOTS`` rows and ``max_load``. ``crowd`` is its row count."""
    bucket_sizes_df = (
        bucket_members_df.filter("is_host")
        .groupBy(*keys)
        .agg(expr("count(*) AS crowd"), expr("sum(load) AS load"))
    )
    return materialize(
        bucket_sizes_df.filter(f"crowd > {_NUM_PIVOTS} AND load > {max_load}").drop(
            "load"
        )
    )


def pending_pair_mask(
    tile: pa.Table, build_indices: np.ndarray, probe_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the deduplicated pairs that still need verification, excluding pairs in the same clique."""
    clique_ids = tile["clique"].to_numpy()
    return deduplicate_self_join_pairs(tile, build_indices, probe_indices) & (
        clique_ids[build_indices, None] != clique_ids[probe_indices]
    )


def _assign_to_pivots(
    skewed_df: DataFrame, keys: Sequence[str], num_pivots: int
) -> DataFrame:
    """Assign each row to the pivots of its largest bucket. The pivots fit in one block, so every tile has them all."""
    skewed_df = skewed_df.withColumn("centre", xxhash64(*keys))
    sample_rank = row_number().over(
        Window.partitionBy("centre").orderBy(xxhash64("id"), "id")
    )
    pivots_df = (
        skewed_df.filter("is_host")
        .withColumn("place", sample_rank)
        .filter(f"place <= {num_pivots}")
    )
    candidates_df = skewed_df.groupBy("id", "load").agg(
        expr("max(struct(crowd, centre)).centre AS centre")
    )
    return candidates_df.selectExpr(
        "centre", "id", "load", "false AS is_host", "true AS is_guest"
    ).union(pivots_df.selectExpr("centre", "id", "1", "true", "false"))


def _find_central_probes(tile: pa.Table, similarity: Similarity) -> pa.Table:
    pivot_indices, probe_indices = get_host_and_guest_indices(tile)
    central_probes = tile.select(["id", "n_copies"]).take(
        probe_indices[similarity.are_central(tile, pivot_indices, probe_indices)]
    )
    return central_probes.append_column(
        "centre", pa.repeat(tile["tile"][0]["centre"], len(central_probes))
    )


def _summarize_clique_members(central_df: DataFrame) -> DataFrame:
    """Return each member's intra-clique link count as ``n_links`` and the clique's minimum id as ``root``."""
    totals_df = central_df.groupBy("centre").agg(
        expr("sum(n_copies) AS total"), expr("min(id) AS root")
    )
    return skew_join(central_df, totals_df, ["centre"]).selectExpr(
        "id", "total - n_copies AS n_links", "root"
    )


def _split_buckets_by_clique(
    bucket_members_df: DataFrame, keys: Sequence[str], cliques_df: DataFrame
) -> DataFrame:
    """Split each bucket in two so that members of its largest clique are never compared with each other.

    Build rows in that clique are paired with probe-only rows outside it. Other build rows are paired with all rows.
    """
    labelled_df = bucket_members_df.join(cliques_df, "id", "left")
    clique_sizes_df = (
        labelled_df.filter("is_host AND clique IS NOT NULL")
        .groupBy(*keys, "clique")
        .count()
    )
    largest_cliques_df = clique_sizes_df.groupBy(*keys).agg(
        expr("max(struct(count, clique)).clique AS largest")
    )
    role_flags = "false, is_host AND NOT inside, true, true, is_host AND inside, NOT is_host AND NOT inside"
    return (
        skew_join(labelled_df, largest_cliques_df, keys, "left")
        .withColumn("inside", expr("coalesce(clique = largest, false)"))
        .selectExpr(
            *keys,
            "id",
            "load",
            "largest",
            f"stack(2, {role_flags}) AS (hosts_clique, is_host, is_guest)",
        )
        .filter("(is_host OR is_guest) AND (largest IS NOT NULL OR NOT hosts_clique)")
        .drop("largest")
    )
