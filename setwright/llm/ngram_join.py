"""Join documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH banding.

Documents with identical sets are deduplicated first. The rest are shuffled as band hashes, and those that share a
bucket are candidates. Near-duplicates share many buckets, so each candidate uses its largest as its primary bucket
(``home``). All candidates in a primary bucket are replicated to the larger primary buckets whose candidates share any
bucket with them. Every candidate pair is therefore compared exactly once, and each text is shuffled to a few tiles
instead of one per band. Within a tile, pairs are verified on their full n-gram sets.

Two lossless optimizations reduce the work in skewed buckets. Texts that collide only on a common passage are pruned,
because too many of their n-grams are unique. The rest are verified against the bucket's median set, which identifies a
clique of near-duplicates without pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from setwright.errors import InputError
from setwright.llm.batches import with_computed_columns
from setwright.llm.cliques import (
    find_skewed_buckets,
    summarize_bucket_links,
    pending_pair_mask,
)
from setwright.llm.columns import sanitize_text, wrap_original_columns
from setwright.llm.links import assign_clusters, summarize_links
from setwright.llm.words import WHITESPACE, split_words
from setwright.operators import bloom
from setwright.operators.tiles import get_host_and_guest_indices, to_matrix
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

# A document's load in a tile is 1, plus 1 per this many n-grams.
_NGRAMS_PER_LOAD_UNIT = 1000
_CHUNK_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Prevents floating-point error from wrongly adding a set to a clique.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BandingConfig:
    """MinHash LSH settings under which a pair at the ``threshold`` becomes a candidate with probability ``recall``."""

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.ngram_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise InputError(
                f"banding needs words, a threshold in (0, 1] and a recall in (0, 1), not {self}"
            )
        if self._bands_needed(1) > self.max_hashes:
            raise InputError(
                f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
            )

    @cached_property
    def shape(self) -> tuple[int, int]:
        """The band count and rows per band. Rows are maximized within ``max_hashes`` to reduce false positives."""
        n_rows = 1
        while (n_rows + 1) * self._bands_needed(n_rows + 1) <= self.max_hashes:
            n_rows += 1
        return self._bands_needed(n_rows), n_rows

    def _bands_needed(self, n_rows: int) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(self.threshold**n_rows))
        )

    def ngram_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct n-grams as sorted 64-bit hashes. A too-short or empty text is one n-gram."""
        words = split_words(pc.utf8_lower(texts), WHITESPACE)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.spellings()), np.uint64
        )[words.codes]
        return [
            self._ngram_set(hashes[start:end]) for start, end in pairwise(words.bounds)
        ]

    def _ngram_set(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.ngram_words, len(word_hashes))
        ngrams = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            ngrams *= _HASH_MULTIPLIER
            ngrams += word_hashes[offset : offset + len(ngrams)]
        ngrams.sort()
        return ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]

    def set_column(self, texts: pa.Array) -> list:
        """Return the n-gram sets as signed 64-bit integers for Spark."""
        return [[ngrams.view(np.int64) for ngrams in self.ngram_sets(texts)]]

    def signatures(self, texts: pa.Array) -> list:
        """Compute each text's n-gram set digest, set size and band hashes."""
        n_bands, n_rows = self.shape
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=n_bands * n_rows, dtype=np.uint32
            )
            | 1
        )
        sets = self.ngram_sets(texts)
        minhashes = np.full(
            (len(sets), n_bands * n_rows), np.iinfo(np.uint32).max, np.uint32
        )
        for minhash, ngrams in zip(minhashes, sets):
            hashes = (ngrams >> 32).astype(np.uint32)
            for start in range(0, len(hashes), _CHUNK_SIZE):
                np.minimum(
                    minhash,
                    (hashes[start : start + _CHUNK_SIZE, None] * multipliers).min(
                        axis=0
                    ),
                    out=minhash,
                )
        bands = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(sets), 1))
        for row in range(n_rows):
            bands = bands * _HASH_MULTIPLIER + minhashes[:, row::n_rows]
        digests = [xxhash.xxh3_128_digest(ngrams) for ngrams in sets]
        return [digests, [len(ngrams) for ngrams in sets], list(bands.view(np.int64))]

    def verify(self, tile: pa.Table) -> pa.Table:
        """Summarize the links between a tile's host and guest rows that share a band and meet the threshold."""
        hosts, guests = get_host_and_guest_indices(tile)
        bands = to_matrix(tile["bands"])
        is_candidate = (bands[hosts, None] == bands[guests]).any(
            axis=2
        ) & pending_pair_mask(tile, hosts, guests)
        host_positions, guest_positions = np.nonzero(is_candidate)
        left = hosts[host_positions]
        right = guests[guest_positions]
        if len(left):
            candidate_rows, (left_indices, right_indices) = np.unique(
                [left, right], return_inverse=True
            )
            sets = self.ngram_sets(tile["text"].take(candidate_rows).combine_chunks())
            sizes = np.array([len(ngrams) for ngrams in sets])
            overlap = _intersection_sizes(sets)[left_indices, right_indices]
            is_link = (
                overlap / (sizes[left_indices] + sizes[right_indices] - overlap)
                >= self.threshold
            )
            left, right = left[is_link], right[is_link]
        return summarize_links(tile, left, right)

    def are_central(
        self, tile: pa.Table, sample_rows: np.ndarray, guests: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the guest rows close enough to the center that any two of them meet the threshold.

        The center is the ``c`` n-grams found in a majority of ``sample_rows``. Two sets have a similarity of at least
        ``(c - missing) / (c + extra)``, summing the missing and extra n-grams of both. Each gets half of that budget.
        """
        sets = self.ngram_sets(tile["text"].combine_chunks())
        ngrams, doc_freqs = np.unique(
            np.concatenate([sets[row] for row in sample_rows]), return_counts=True
        )
        center = ngrams[2 * doc_freqs > len(sample_rows)]
        overlap = np.array(
            [
                len(np.intersect1d(sets[row], center, assume_unique=True))
                for row in guests
            ],
            np.int64,
        )
        missing = len(center) - overlap
        extra = np.array([len(sets[row]) for row in guests]) - overlap
        return (
            missing + self.threshold * extra + _TOLERANCE
            <= (1 - self.threshold) * len(center) / 2
        )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of different sets, as a matrix product over shared elements only."""
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    is_duplicate = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)))
    chunk_starts = np.flatnonzero(np.diff(columns // _CHUNK_SIZE, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros((len(sets), _CHUNK_SIZE), np.float32)
        incidence[set_ids[start:end], columns[start:end] % _CHUNK_SIZE] = 1
        sizes += incidence @ incidence.T
    return sizes


def cluster_by_jaccard(
    docs: DataFrame,
    banding: BandingConfig = BandingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    tile_documents: int = 512,
) -> DataFrame:
    """Return each document's id, ``n_links`` (similar documents), ``class_id`` (cluster's smallest id) and ``kept``.

    Words are split on ASCII whitespace and lowercased. Only pairs at or above the threshold are linked. Texts too short
    for one n-gram link only to their exact duplicates; null and empty texts are duplicates of each other. Ids must be
    integers. Rows with a null id are dropped, and rows with the same id are treated as one document, using the text
    with the smallest hash. Other columns are ignored.
    """
    clusters, _ = _cluster_documents(docs, banding, id_column, text, tile_documents)
    return clusters.select(
        col("id").alias(id_column), "n_links", "class_id", expr("id = class_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    banding: BandingConfig = BandingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    tile_documents: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_jaccard` cluster, preserving all columns.

    Rows with a null id cannot be compared and are all kept.
    """
    clusters, members = _cluster_documents(
        docs, banding, id_column, text, tile_documents
    )
    duplicates = materialize(
        clusters.join(members, "id")
        .filter("id != class_id OR n_rows > 1")
        .drop("digest", "n_links")
    )
    wrapped = wrap_original_columns(
        docs, id=col(id_column).cast("bigint"), text_hash=xxhash64(sanitize_text(text))
    )
    # Materialize each lookup separately to get its size statistics. The second is usually tiny, avoiding a shuffle.
    unique_rows = skew_join(
        wrapped, materialize(duplicates.select("id")), ["id"], "left_anti"
    ).select("original")
    duplicate_rows = skew_join(
        wrapped,
        materialize(duplicates.filter("id = class_id")),
        ["id", "text_hash"],
        "left_semi",
    )
    return unique_rows.union(
        duplicate_rows.dropDuplicates(["id"]).select("original")
    ).select("original.*")


def _cluster_documents(
    docs: DataFrame,
    banding: BandingConfig,
    id_column: str,
    text: str,
    tile_documents: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster assignments, and each document's ``id``, ``digest``, ``text_hash`` and ``n_rows``."""
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.filter("id IS NOT NULL").withColumn("text_hash", xxhash64("text"))
    signatures = with_computed_columns(
        texts,
        col("text"),
        banding.signatures,
        "digest binary, size bigint, bands array<bigint>",
    )
    members = materialize(
        signatures.groupBy("id")
        .agg(
            expr("min(struct(text_hash, digest, size, bands)) AS chosen"),
            expr("count(*) AS n_rows"),
        )
        .select("id", "n_rows", "chosen.*")
    )
    representatives = materialize(
        members.groupBy("digest", "size", "bands").agg(
            expr("min(id) AS id"), expr("count(*) AS n_copies")
        )
    )
    candidates = _find_candidates(representatives, members)
    assignments = _prune_isolated_texts(
        _assign_to_buckets(candidates), candidates, texts, banding, tile_documents
    )
    summaries = summarize_bucket_links(
        assignments,
        ["bucket"],
        partial(_select_payload, texts=texts),
        candidates,
        banding,
        tile_documents,
    )
    return assign_clusters(members, representatives, summaries), members.drop(
        "size", "bands"
    )


def _find_candidates(representatives: DataFrame, members: DataFrame) -> DataFrame:
    """Return representatives with a bucket collision, with their ``shared`` buckets and primary bucket (``home``)."""
    entries = representatives.selectExpr("id", "explode(bands) AS bucket")
    shared_buckets = (
        entries.groupBy("bucket").agg(expr("count(*) AS crowd")).filter("crowd > 1")
    )
    primary_buckets = (
        skew_join(entries, shared_buckets, ["bucket"])
        .groupBy("id")
        .agg(
            expr("collect_list(bucket) AS shared"),
            expr("max(struct(crowd, bucket AS home)) AS fullest"),
        )
        .select("id", "shared", "fullest.*")
    )
    return materialize(
        primary_buckets.join(representatives.drop("digest"), "id").join(
            members.select("id", "text_hash"), "id"
        )
    )


def _assign_to_buckets(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to its primary bucket as host and guest, and to larger adjacent ones as a guest."""
    bucket_edges = candidates.selectExpr(
        "explode(shared) AS via", "struct(crowd, home) AS place"
    ).distinct()
    target_buckets = (
        skew_join(
            bucket_edges, bucket_edges.withColumnRenamed("place", "fuller"), ["via"]
        )
        .filter("place <= fuller")
        .selectExpr("place.home", "fuller.home AS bucket")
        .distinct()
    )
    candidate_loads = candidates.selectExpr(
        "id", "home", f"1 + size div {_NGRAMS_PER_LOAD_UNIT} AS load"
    )
    assignments = skew_join(candidate_loads, target_buckets, ["home"])
    return materialize(
        assignments.selectExpr("bucket", "id", "load", "bucket = home AS is_host")
    )


def _prune_isolated_texts(
    assignments: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    banding: BandingConfig,
    tile_documents: int,
) -> DataFrame:
    """Remove texts from skewed buckets if they share too few n-grams with all other texts there to match any."""
    skewed_buckets = find_skewed_buckets(assignments, ["bucket"], tile_documents)
    if skewed_buckets.isEmpty():
        return assignments
    flagged = skew_join(assignments, skewed_buckets, ["bucket"], "left")
    skewed_docs = materialize(
        candidates.select("id", "text_hash", "size").join(
            flagged.filter("crowd > 0"), "id", "semi"
        )
    )
    sets = with_computed_columns(
        _with_texts(skewed_docs, texts),
        col("text"),
        banding.set_column,
        "ngrams array<bigint>",
    )
    isolated_docs = (
        sets.selectExpr("id", "explode(ngrams) AS ngram")
        .groupBy("ngram")
        .agg(expr("min(id) AS id"), expr("count(*) AS n_holders"))
        .filter("n_holders = 1")
        .groupBy("id")
        .agg(expr("count(*) AS n_own"))
        .join(skewed_docs, "id")
        .filter(expr("(size - n_own) / size") < banding.threshold)
    )
    return materialize(
        flagged.join(isolated_docs, "id", "left")
        .filter("crowd IS NULL OR n_own IS NULL")
        .select(*assignments.columns)
    )


def _select_payload(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    return _with_texts(candidates, texts).select(
        "id", "n_copies", "clique", "bands", "text"
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their texts. A Bloom filter drops nearly all other texts before the shuffle."""
    return (
        bloom.prefilter(texts, "id", candidates)
        .distinct()
        .join(candidates, ["id", "text_hash"])
    )
