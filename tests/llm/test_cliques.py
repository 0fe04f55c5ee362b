import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from setwright.literals import create_local_dataframe
from setwright.llm import cliques
from setwright.llm.embedding_dedup import cluster_near_duplicates
from setwright.llm.ngram_join import BandingConfig, cluster_by_jaccard
from tests.llm.support import (
    VECTOR_SCHEMA,
    documents,
    expected_components,
    generate_text,
)


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of candidate pairs in each call to ``compare_in_tiles``."""
    pair_counts = []
    compare_in_tiles = cliques.compare_in_tiles

    def count_and_compare(tiles, *args):
        per_tile = tiles.groupBy("tile").agg(
            expr("count_if(is_host) * count_if(is_guest) AS n_meetings")
        )
        pair_counts.append(sum(row.n_meetings for row in per_tile.collect()))
        return compare_in_tiles(tiles, *args)

    monkeypatch.setattr(cliques, "compare_in_tiles", count_and_compare)
    return pair_counts


def test_dense_text_cluster_needs_few_comparisons_per_document(spark, meetings):
    page = generate_text("page", 150)
    texts = [f"{page} visitor {i}" for i in range(3000)]
    texts += [
        texts[7],
        f"{page} {generate_text('rim', 25)}",
        f"{page} {generate_text('outside', 60)}",
    ]
    rows = cluster_by_jaccard(documents(spark, texts), tile_documents=64).collect()
    assert {row.doc_id: (row.n_links, row.class_id) for row in rows} == {
        **dict.fromkeys(range(3002), (3001, 0)),
        3002: (0, 3002),
    }
    assert sum(meetings) < 30 * len(texts)


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, meetings):
    passage = generate_text("passage", 140)
    texts = [f"{passage} {generate_text(seed, 60)}" for seed in range(2000)]
    texts += [
        f"{texts[5]} again",
        passage,
        f"{passage} {generate_text('just enough', 34)}",
    ]
    rows = cluster_by_jaccard(documents(spark, texts), tile_documents=16).collect()
    expected = expected_components(range(2003), [(5, 2000), (2001, 2002)])
    assert {row.doc_id: (row.n_links, row.class_id) for row in rows} == expected
    assert sum(meetings) < 5 * len(texts)


def test_dense_vector_clusters_avoid_all_pairs_comparison(spark, meetings):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(2, 32))[np.arange(2000) % 2]
    noise_scale = np.where(np.arange(2000) < 10, 0.2, 0.002)
    vectors = centroids + noise_scale[:, None] * rng.normal(size=centroids.shape)
    vectors[-5:] = vectors[20]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(normalized @ normalized.T >= 0.98, 1)).tolist()
    df = create_local_dataframe(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    rows = cluster_near_duplicates(df, tile_vectors=64).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in rows
    } == expected_components(range(2000), edges)
    assert sum(meetings) < 60 * len(vectors)


@given(
    st.lists(st.frozensets(st.integers(0, 29), max_size=6), min_size=3, max_size=8),
    st.sampled_from([0.5, 0.8, 1]),
)
def test_central_sets_meet_pairwise_jaccard_threshold(edits, threshold):
    sets = [set(range(20)) ^ edit for edit in edits]
    tile = pa.table({"text": [" ".join(map(str, words)) for words in sets]})
    is_central = BandingConfig(ngram_words=1, threshold=threshold).are_central(
        tile, np.arange(3), np.arange(len(sets))
    )
    central_sets = [
        words for words, is_selected in zip(sets, is_central) if is_selected
    ]
    assert all(
        len(left & right) / len(left | right) >= threshold
        for left in central_sets
        for right in central_sets
    )
