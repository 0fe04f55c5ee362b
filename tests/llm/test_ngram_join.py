import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from setwright.errors import InputError
from setwright.literals import create_local_dataframe
from setwright.llm.ngram_join import (
    BandingConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    expected_components,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)


def edited(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force_components(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    return expected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ],
    )


def collect_components(df):
    return {row.doc_id: (row.n_links, row.class_id) for row in df.collect()}


@pytest.mark.parametrize("tile_documents", [512, 7])
def test_link_counts_and_clusters_match_brute_force(spark, tile_documents):
    texts = [edited(generate_text("crowd", 200), seed, seed % 5) for seed in range(100)]
    texts += [
        edited(generate_text(seed // 3, 100), seed, seed % 3) for seed in range(120)
    ]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(seed, seed % 20)}"
        for seed in range(1000, 1080)
    ]
    random.Random(0).shuffle(texts)
    assert collect_components(
        cluster_by_jaccard(documents(spark, texts), tile_documents=tile_documents)
    ) == brute_force_components(texts)


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    texts = [
        None,
        "",
        " \n",
        "one two",
        "One  TWO",
        "one two three",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    texts += [
        "a b c d e f g",
        generate_long_text(),
        f"{generate_long_text()} more",
        f"{generate_long_text()} {generate_text(1, 6000)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "digest", "bands", "size", "n_links"
    )
    result = collect_components(cluster_by_jaccard(docs))
    assert result == brute_force_components(texts)
    assert (result[7], result[8], result[10], result[11]) == (
        (1, 6),
        (0, 8),
        (1, 9),
        (0, 11),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text, "a"),
        (3, text, "a"),
        (4, edited(text, 1, 1), "b"),
        (5, other_text, None),
        (None, text, "c"),
    ]
    rows += [(6, "same id", "d"), (6, "other text", "d")]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "id",
        "text_hash",
        "class_id",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id or 0, row.source) for row in deduplicated.collect()) == [
        (0, "c"),
        (3, "a"),
        (5, None),
        (6, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_components(cluster_by_jaccard(documents(spark, []))) == {}


def test_banding_meets_target_recall_at_threshold():
    banding = BandingConfig(recall=0.95, max_hashes=100)
    n_bands, n_rows = banding.shape
    assert (
        1 - (1 - 0.8**n_rows) ** n_bands
        >= 0.95
        > 1 - (1 - 0.8**n_rows) ** (n_bands - 1)
    )
    originals = [generate_text(seed, 104) for seed in range(2000)]
    truncated = [" ".join(text.split()[:84]) for text in originals]
    left, right = (
        np.array(banding.signatures(pa.array(texts))[2])
        for texts in (originals, truncated)
    )
    assert (left == right).any(axis=1).mean() > 0.935
    with pytest.raises(InputError):
        BandingConfig(threshold=0.01, max_hashes=20)
