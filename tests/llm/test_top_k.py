import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from setwright.literals import create_local_dataframe
from setwright.llm.top_k import SortedLists, top_k_search
from tests.llm.support import VECTOR_SCHEMA, with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        candidates = [
            (vec_id, v)
            for vec_id, v in quantized.items()
            if vec_id != query_id and len(v) == len(quantized[query_id])
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], v)), vec_id)
            for vec_id, v in candidates
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(0, 5),
    st.sampled_from([1, 3, 100, 10**9]),
)
def test_sorted_lists_return_exact_top_k_and_break_ties_by_lowest_index(
    seed, n_rows, dimensions, max_value
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_value, max_value + 1, (n, dimensions)) for n in (n_rows, 4)
    )
    top_indices, _ = SortedLists(vectors).top_k(queries, 3)
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :3]
    assert np.array_equal(top_indices, np.sort(expected, axis=1))


def test_scan_stops_early_when_unseen_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-10, 11, (1600, 4))
    vectors[[7, 900]] = [500, -500, 500, -500]
    top_indices, depths = SortedLists(vectors).top_k(np.array([[1, -2, 3, -4]]), 2)
    assert top_indices.tolist() == [[7, 900]]
    assert depths[0] <= 50


def test_sharded_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {vec_id: rng.normal(0, 0.01, 6).tolist() for vec_id in range(300)}
    vectors |= {vec_id: vectors[0] for vec_id in range(200, 300)}
    df = create_local_dataframe(
        spark,
        [(vec_id, vector, None) for vec_id, vector in vectors.items()],
        VECTOR_SCHEMA,
    )
    result = top_k_search(df, df.filter("vec_id % 3 = 0"), k=5, shard_vectors=40)
    assert collect_sorted(result) == brute_force_top_k(vectors, range(0, 300, 3), 5)


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        0: [1.0, -0.001],
        1: [0.5, 0.5],
        2: [0.0, 0.0],
        3: [1e6, 1e6],
        4: [1.0],
        5: [2.0],
        6: [],
        7: [],
    }
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [0.5, 0.5]),
        (1, [0.1, 7.0]),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, [(*row, None) for row in rows], VECTOR_SCHEMA),
        "id",
        "score",
        "rank",
        "tile",
    )
    assert collect_sorted(top_k_search(df, df, k=5)) == brute_force_top_k(
        valid_vectors, valid_vectors, 5
    )


@pytest.mark.parametrize(
    ("candidates", "queries"), [("false", "true"), ("true", "false")]
)
def test_empty_candidates_or_queries_return_no_rows(spark, candidates, queries):
    df = create_local_dataframe(spark, [(0, [1.0], 0), (1, [1.0], 0)], VECTOR_SCHEMA)
    assert (
        collect_sorted(top_k_search(df.filter(candidates), df.filter(queries), k=1))
        == []
    )
