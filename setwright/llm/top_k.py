"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates are partitioned into shards, and each shard keeps one sorted list per dimension. The lists are scanned in
descending order for a query's positive weights and in ascending order for its negative ones. An unread entry lies
between the last values read from each end, which gives lower and upper bounds on every candidate's score. A query
terminates as soon as no candidate outside its top k has an upper bound that can beat the k-th best lower bound, and only
then are the exact top-k scores computed. All queries in a block share one scan of the lists. The per-shard results are
merged at the end.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    transform,
)

from setwright.errors import InputError
from setwright.llm.columns import is_finite_vector
from setwright.operators.tiles import (
    assign_tiles,
    compare_in_tiles,
    get_host_and_guest_indices,
    to_matrix,
)
from setwright.storage.scratch import materialize

_BOUNDS_PER_BLOCK = 1 << 21

# Fractions of the scan after which bounds are checked: early for well-separated scores, and late for close ones.
_CHECK_FRACTIONS = (1 / 16, 1 / 4, 3 / 4, 15 / 16, 63 / 64, 255 / 256, 1)


def top_k_search(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    exclude_own_id: bool = True,
    shard_vectors: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if fewer) as ``query_id``, ``rank``, candidate id and ``score``.

    Each component x is quantized to ``floor(scale * x)``, and the score is the exact integer inner product. Ties are
    broken by ascending id. Only vectors of the same dimension are compared. A row is dropped if its id or vector is
    null, if a component is null or not finite, or if the vector's squared norm would overflow 63 bits. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise InputError("a search needs k of at least 1")
    vectors_df = materialize(
        _quantize_vectors(candidates, id_column, vector, scale, "candidate")
        .unionByName(
            _quantize_vectors(queries, id_column, vector, scale, "query"),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(F.max("candidate").alias("candidate"), F.max("query").alias("query"))
    )
    roles_df = vectors_df.selectExpr(
        "id",
        "stack(2, array_size(candidate), true, array_size(query), false) AS (dimensions, is_host)",
        "1 AS load",
    )
    roles_df = roles_df.filter("dimensions IS NOT NULL").selectExpr(
        "*", "NOT is_host AS is_guest"
    )
    # Fetch one extra result when self-matches will be filtered out.
    search = partial(_search_tile, k=k + exclude_own_id)
    tiles = assign_tiles(roles_df, ["dimensions"], shard_vectors)
    top_df = compare_in_tiles(
        tiles, vectors_df, search, "query_id bigint, id bigint, score bigint"
    )
    if exclude_own_id:
        top_df = top_df.filter("id != query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return top_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    ).filter(f"rank <= {k}")


def _quantize_vectors(
    df: DataFrame, id_column: str, vector: str, scale: float, output_column: str
) -> DataFrame:
    def apply_scale(component: Column) -> Column:
        return component.cast("double") * scale

    score_bound = aggregate(
        vector, lit(0.0), lambda acc, x: acc + (F.abs(apply_scale(x)) + 1) ** 2
    )
    valid_df = df.filter(
        col(id_column).isNotNull() & is_finite_vector(vector) & (score_bound < 2.0**63)
    )
    quantized = transform(vector, lambda component: floor(apply_scale(component)))
    return valid_df.select(
        col(id_column).cast("bigint").alias("id"), quantized.alias(output_column)
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    candidate_indices, query_indices = get_host_and_guest_indices(tile)
    ids = tile["id"].to_numpy()
    candidates = to_matrix(tile["candidate"].take(candidate_indices))
    queries = to_matrix(tile["query"].take(query_indices))
    sorted_lists = SortedLists(candidates)
    blocks = np.array_split(
        queries, 1 + len(queries) * len(candidates) // _BOUNDS_PER_BLOCK
    )
    top_indices = np.concatenate([sorted_lists.top_k(block, k)[0] for block in blocks])
    scores = np.stack(
        [
            np.einsum("qd,qd->q", queries, candidates[column])
            for column in top_indices.T
        ],
        axis=1,
    )
    query_ids = np.repeat(ids[query_indices], top_indices.shape[1])
    return pa.table(
        {
            "query_id": query_ids,
            "id": ids[candidate_indices[top_indices.ravel()]],
            "score": scores.ravel(),
        }
    )


class SortedLists:
    """Per-dimension lists of the row indices and component values of integer vectors, sorted by ascending value."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def top_k(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k row indices (unordered) and the scan depth at which it terminated."""
        n_rows, dimensions = self._values.shape
        k = min(k, n_rows)
        # Bounds are encoded as score * n_rows - row index, so ties go to the earlier row. float64 represents them
        # exactly below 2^53; beyond that, fall back to Python's arbitrary-precision integers.
        score_bound = (
            int(np.abs(queries).max(initial=0))
            * int(np.abs(self._values).max(initial=0))
            * dimensions
        )
        dtype = np.float64 if (score_bound + 1) * n_rows < 1 << 53 else object
        weights = queries.astype(dtype) * n_rows
        split_weights = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])

        top_indices = np.empty((len(queries), k), np.int64)
        depths = np.empty(len(queries), np.int64)
        pending = np.arange(len(queries))
        candidates = np.arange(n_rows)
        for depth, min_values, max_values in self._read(dtype):
            lower = (
                split_weights[pending]
                @ np.hstack([min_values[candidates], max_values[candidates]]).T
                - candidates
            )
            upper = (
                split_weights[pending]
                @ np.hstack([max_values[candidates], min_values[candidates]]).T
                - candidates
            )
            lower.partition(-k, axis=1)
            can_qualify = upper >= lower[:, [-k]]
            is_resolved = can_qualify.sum(axis=1) == k
            top_indices[pending[is_resolved]] = candidates[
                np.nonzero(can_qualify[is_resolved])[1]
            ].reshape(-1, k)
            depths[pending[is_resolved]] = depth
            pending = pending[~is_resolved]
            candidates = candidates[can_qualify[~is_resolved].any(axis=0)]
            if not len(pending):
                break
        return top_indices, depths

    def _read(self, dtype: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan all lists from both ends, yielding the depth and per-component lower and upper bounds at each step."""
        n_rows = len(self._values)
        max_depth = (n_rows + 1) // 2
        seen = np.zeros_like(self._values)
        is_read = np.zeros(self._values.shape, bool)
        previous_depth = 0
        for depth in sorted(
            {max(1, int(max_depth * fraction)) for fraction in _CHECK_FRACTIONS}
        ):
            for scan_range in (
                slice(previous_depth, depth),
                slice(n_rows - depth, n_rows - previous_depth),
            ):
                np.put_along_axis(
                    seen, self._rows[scan_range], self._values[scan_range], axis=0
                )
                np.put_along_axis(is_read, self._rows[scan_range], True, axis=0)
            previous_depth = depth
            min_values, max_values = (
                np.where(is_read, seen, self._values[i])
                for i in (depth - 1, n_rows - depth)
            )
            yield depth, min_values.astype(dtype), max_values.astype(dtype)
