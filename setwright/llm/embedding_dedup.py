"""Exact all-pairs cosine similarity search using a subspace pigeonhole join.

Two unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``. If their
coordinates are split into blocks and that bound is divided in proportion to block width, at least one block must
satisfy its share of the bound. It is therefore enough to run a low-dimensional, small-radius range join on each block.
A random rotation is applied first to spread each vector's magnitude evenly across the blocks.

The range join uses a grid index on each block's leading coordinates. A vector is assigned to its own cell as a host and
replicated to cells within the search radius as a guest. Each candidate pair is verified on the original vectors, only
in the first block that matches it. In skewed cells, vectors are first compared with the cell's median, which resolves
dense clusters without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, struct, when

from setwright.deployment import ship_package
from setwright.errors import InputError
from setwright.llm.cliques import summarize_bucket_links, pending_pair_mask
from setwright.llm.columns import is_finite_vector
from setwright.llm.links import assign_clusters, summarize_links
from setwright.operators.tiles import get_host_and_guest_indices, to_matrix
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

_ASSIGNMENT_SCHEMA = (
    "scope bigint, block bigint, cell bigint, id bigint, is_host boolean"
)
_ROWS_PER_BATCH = 1024
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)

# Ensures that rounding errors can only add candidates or exclude a vector from a clique, never the reverse.
_TOLERANCE = 1e-9


def cluster_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    block_width: int = 8,
    tile_vectors: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns one row per vector with its id, ``n_links``, ``component_id`` (the smallest id in its connected component)
    and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``, they have the same
    length and, if ``within`` is set, they have the same non-null value in that column. There are no false negatives.
    Null, empty and zero vectors, and vectors with a null or non-finite component, are never linked. Ids must be
    integers. Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest valid vector.
    Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or block_width < 1:
        raise InputError(
            "the threshold must be a cosine, and blocks need at least one coordinate"
        )
    label = col(within) if within else lit(0)
    is_valid = (
        label.isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda component: component != 0)
    )
    content = when(is_valid, struct(col(vector).alias("vector"), label.alias("label")))
    members = materialize(
        vectors.select(
            col(id_column).cast("bigint").alias("id"), content.alias("content")
        )
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("content").alias("content"))
        .selectExpr(
            "*",
            "IF(content IS NULL, NULL, array(xxhash64(content), xxhash64(1, content))) AS digest",
        )
    )
    representatives = materialize(
        members.filter("digest IS NOT NULL")
        .groupBy("digest", "content")
        .agg(expr("min(id) AS id"), expr("count(*) AS n_copies"))
        .selectExpr(
            "digest",
            "id",
            "n_copies",
            "content.*",
            "size(content.vector) AS dimensions",
        )
    )
    join = _PigeonholeJoin(threshold, block_width)
    scoped = _with_scopes(representatives, block_width, tile_vectors)
    ship_package(vectors.sparkSession)
    assignments = materialize(
        scoped.mapInArrow(join.seats, _ASSIGNMENT_SCHEMA)
    ).selectExpr("*", "1 AS load")
    summaries = summarize_bucket_links(
        assignments,
        ["scope", "block", "cell"],
        _select_payload,
        representatives,
        join,
        tile_vectors,
    )
    return assign_clusters(members, representatives, summaries).select(
        col("id").alias(id_column),
        "n_links",
        expr("class_id AS component_id"),
        expr("id = class_id AS kept"),
    )


def _select_payload(representatives: DataFrame) -> DataFrame:
    return representatives.select("id", "n_copies", "clique", "vector")


def _with_scopes(
    representatives: DataFrame, block_width: int, tile_vectors: int
) -> DataFrame:
    """Assign each group of comparable vectors a ``scope`` id and a grid axis count (``n_axes``) based on its size.

    Each axis roughly doubles the cell assignments per vector and triples the number of cells. This affects only
    performance, not the result.
    """
    scopes = representatives.groupBy("label", "dimensions").agg(
        expr("min(id) AS scope"),
        expr(
            f"int(least({block_width}, greatest(1, ceil(log(3, count(*) / {tile_vectors}))))) AS n_axes"
        ),
    )
    return skew_join(representatives, scopes, ["label", "dimensions"]).select(
        "scope", "n_axes", "dimensions", "id", "vector"
    )


@lru_cache(maxsize=4)
def _rotation_matrix(dimensions: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.RandomState(0).standard_normal((dimensions, dimensions))
    ).Q


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and losslessly scale each row by a power of two so that squares do not overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


@dataclass(frozen=True)
class _PigeonholeJoin:
    threshold: float
    block_width: int

    def _blocks(self, vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Normalize and rotate the vectors, then return each coordinate block with its squared search radius."""
        dimensions = vectors.shape[1]
        rotated = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ) @ _rotation_matrix(dimensions)
        blocks = np.array_split(
            rotated, math.ceil(dimensions / self.block_width), axis=1
        )
        return [
            (block, (2 - 2 * self.threshold) * block.shape[1] / dimensions + _TOLERANCE)
            for block in blocks
        ]

    def seats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_shape(batches):
            blocks = self._blocks(_rescale_vectors(to_matrix(batch["vector"])))
            for block_idx, (block, squared_radius) in enumerate(blocks):
                row_idx, cells, is_host = _find_cells_within_radius(
                    block[:, : batch["n_axes"][0].as_py()], squared_radius + _TOLERANCE
                )
                yield pa.record_batch(
                    [
                        batch["scope"].take(row_idx),
                        np.full(len(row_idx), block_idx),
                        cells,
                        batch["id"].take(row_idx),
                        is_host,
                    ],
                    ["scope", "block", "cell", "id", "is_host"],
                )

    def verify(self, tile: pa.Table) -> pa.Table:
        hosts, guests = get_host_and_guest_indices(tile)
        vectors = _rescale_vectors(to_matrix(tile["vector"]))
        *previous_blocks, (block, squared_radius) = self._blocks(vectors)[
            : tile["tile"][0]["block"].as_py() + 1
        ]
        pair_mask = pending_pair_mask(tile, hosts, guests) & _are_within_radius(
            block[hosts], block[guests], squared_radius
        )
        for block, squared_radius in previous_blocks:
            hosts, guests, pair_mask = _prune_unmatched_rows(hosts, guests, pair_mask)
            pair_mask &= ~_are_within_radius(
                block[hosts], block[guests], squared_radius
            )
        hosts, guests, pair_mask = _prune_unmatched_rows(hosts, guests, pair_mask)
        norms = np.linalg.norm(vectors, axis=1)
        pair_mask &= (
            vectors[hosts] @ vectors[guests].T / np.outer(norms[hosts], norms[guests])
            >= self.threshold
        )
        host_idx, guest_idx = np.nonzero(pair_mask)
        return summarize_links(tile, hosts[host_idx], guests[guest_idx])

    def are_central(
        self, tile: pa.Table, sample_idx: np.ndarray, guests: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the guests within half the threshold angle of the sample's median direction."""
        vectors = _rescale_vectors(to_matrix(tile["vector"]))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        center = np.median(unit_vectors[sample_idx], axis=0)
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2)
        return (
            unit_vectors[guests] @ center
            > half_angle_cosine * np.linalg.norm(center) + _TOLERANCE
        )


def _split_batches_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield small batches in which all rows have the same ``dimensions`` and ``n_axes``."""
    for batch in batches:
        for dimensions, n_axes in np.unique(
            [batch["dimensions"], batch["n_axes"]], axis=1
        ).T:
            rows = batch.filter(
                (pc.field("dimensions") == dimensions) & (pc.field("n_axes") == n_axes)
            )
            yield from (
                rows.slice(offset, _ROWS_PER_BATCH)
                for offset in range(0, len(rows), _ROWS_PER_BATCH)
            )


def _find_cells_within_radius(
    points: np.ndarray, squared_radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the grid cells within the radius of each point, as (row index, cell hash, is host cell) arrays.

    The cell width is twice the radius, so only one neighbor per axis is in range. A point is replicated only to
    neighboring cells with a greater hash than its own, since a close pair only needs to be co-located once.
    """
    positions = points / (2 * math.sqrt(squared_radius))
    row_idx = np.arange(len(points))
    cells = np.zeros(len(points), np.int64)
    sq_distances = np.zeros(len(points))
    for position in positions.T:
        host_coords, fraction = np.divmod(position[row_idx], 1)
        neighbor_sq_distances = sq_distances + np.minimum(fraction, 1 - fraction) ** 2
        in_range = neighbor_sq_distances <= 0.5**2
        coords = np.concatenate(
            [host_coords, (host_coords + np.where(fraction < 0.5, -1, 1))[in_range]]
        ).astype(np.int64)
        cells = (np.concatenate([cells, cells[in_range]]) + coords) * _HASH_MULTIPLIER
        row_idx = np.concatenate([row_idx, row_idx[in_range]])
        sq_distances = np.concatenate([sq_distances, neighbor_sq_distances[in_range]])
    host_cells = cells[row_idx]
    keep_mask = cells >= host_cells
    return row_idx[keep_mask], cells[keep_mask], (cells == host_cells)[keep_mask]


def _are_within_radius(
    left: np.ndarray, right: np.ndarray, squared_radius: float
) -> np.ndarray:
    products = left @ right.T
    products -= (right**2).sum(axis=1) / 2
    return products >= ((left**2).sum(axis=1, keepdims=True) - squared_radius) / 2


def _prune_unmatched_rows(
    hosts: np.ndarray, guests: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the hosts and guests that are not part of any candidate pair."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return hosts[row_mask], guests[column_mask], pair_mask[row_mask][:, column_mask]
