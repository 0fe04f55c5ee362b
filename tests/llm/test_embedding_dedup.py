import math

import numpy as np
import pytest

from setwright.literals import create_local_dataframe
from setwright.llm.embedding_dedup import cluster_near_duplicates
from tests.llm.support import (
    VECTOR_SCHEMA,
    expected_components,
    with_conflicting_columns,
)


def collect_components(df):
    rows = df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tile_vectors"),
    [(64, 0.98, 2048), (21, 0.9, 16), (3, 0.999, 8)],
)
def test_clusters_match_brute_force_cosine_similarity(
    spark, dimensions, threshold, tile_vectors
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))
    # A third of the rows cluster around one centroid, with similarities on both sides of the threshold.
    row_centroids = centroids[
        np.where(np.arange(300) % 3, rng.integers(60, size=300), 0)
    ]
    vectors = row_centroids + rng.normal(
        0, math.sqrt(1 - threshold), row_centroids.shape
    )
    vectors[280:] = vectors[3]
    vectors[:280] *= rng.uniform(0.01, 100, (280, 1))
    labels = (rng.random(300) < 0.2).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (normalized @ normalized.T >= threshold) & (labels[:, None] == labels), 1
        )
    ).tolist()
    df = create_local_dataframe(
        spark, zip(range(300), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    result = cluster_near_duplicates(
        df, threshold, within="label", tile_vectors=tile_vectors
    )
    assert len(edges) > 300
    assert collect_components(result) == expected_components(range(300), edges)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (23, [1.0, 1.0, 0.0], 0),
    ]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (30, None, 0),
        (None, [1.0, 1.0], 0),
    ]
    rows += [(31, [1e300, 1e300], 0), (32, [1e-300, 1e-300], 0)]
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA),
        "id",
        "digest",
        "n_links",
        "kept",
        "vector",
    )
    ids = {row[0] for row in rows} - {None}
    assert collect_components(
        cluster_near_duplicates(df, within="label")
    ) == expected_components(ids, [(30, 31), (30, 32), (31, 32)])


def test_cosine_threshold_is_inclusive(spark):
    df = create_local_dataframe(
        spark,
        [(1, [1.0, 0.0], None), (2, [4.0, 3.0], None), (3, [-3.0, -4.0], None)],
        VECTOR_SCHEMA,
    )
    assert collect_components(cluster_near_duplicates(df, 0.8)) == {
        1: (1, 1),
        2: (1, 1),
        3: (0, 3),
    }


def test_handles_empty_input(spark):
    assert (
        collect_components(
            cluster_near_duplicates(
                create_local_dataframe(spark, [], VECTOR_SCHEMA), within="label"
            )
        )
        == {}
    )
