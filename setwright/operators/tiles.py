"""Pairwise comparison of rows that share a key, with bounded task size regardless of key skew.

Each key has a left side (``is_host``) and a right side (``is_guest``); a row can be on both. Each side is hashed into
buckets (``lot`` on the left, ``shift`` on the right), and each pair of a left and a right bucket is a *tile*. Every
left row is compared with every right row in exactly one tile.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.deployment import ship_package
from setwright.skew import skew_join, repartition_by


def assign_tiles(rows: DataFrame, keys: Sequence[str], max_load: int) -> DataFrame:
    """Replicate rows (``keys``, ``id``, ``load``, ``is_host``, ``is_guest``) to their tiles, keyed by ``tile``.

    The total load on each side of a tile is at most roughly ``max_load``. Keys with an empty side are dropped.
    ``is_resident`` marks rows on the left side of their key, regardless of their side in the tile.
    """
    bucket_counts = rows.groupBy(*keys).agg(
        expr(
            f"ceil(sum(IF(is_host, least(load, {max_load}), 0)) / {max_load}) AS n_lots"
        ),
        expr(
            f"ceil(sum(IF(is_guest, least(load, {max_load}), 0)) / {max_load}) AS n_shifts"
        ),
    )
    left_tiles = (
        "transform(sequence(0, n_shifts - 1), other -> struct(lot, other AS shift))"
    )
    right_tiles = (
        "transform(sequence(0, n_lots - 1), other -> struct(other AS lot, shift))"
    )
    assigned_tiles = f"array_union(IF(is_host, {left_tiles}, array()), IF(is_guest, {right_tiles}, array()))"
    return (
        skew_join(rows, bucket_counts.filter("n_lots > 0 AND n_shifts > 0"), keys)
        .selectExpr(
            "*",
            "pmod(xxhash64(id), n_lots) AS lot",
            "pmod(xxhash64(id), n_shifts) AS shift",
        )
        .selectExpr("*", f"explode({assigned_tiles}) AS place")
        .selectExpr(
            f"struct({', '.join(keys)}, place.lot, place.shift) AS tile",
            "id",
            "is_host AS is_resident",
            "is_host AND place.lot = lot AS is_host",
            "is_guest AND place.shift = shift AS is_guest",
        )
    )


def compare_in_tiles(
    tiles: DataFrame,
    contents: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join ``tiles`` to ``contents`` on ``id`` and apply ``compare`` to each tile, sorted by id."""
    ship_package(tiles.sparkSession)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(tile.sort_by("id"))

    return (
        repartition_by(skew_join(tiles, contents, ["id"]), "tile")
        .groupBy("tile")
        .applyInArrow(compare_tile, schema)
    )


def get_host_and_guest_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left (``is_host``) and right (``is_guest``) sides."""
    return np.flatnonzero(tile["is_host"].to_numpy()), np.flatnonzero(
        tile["is_guest"].to_numpy()
    )


def deduplicate_self_join_pairs(
    tile: pa.Table, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return a mask that keeps each self-join pair once, since rows on both sides are paired in both orders."""
    return ~tile["is_resident"].to_numpy()[right_indices] | (
        left_indices[:, None] < right_indices
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))
