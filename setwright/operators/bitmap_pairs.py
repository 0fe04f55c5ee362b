"""Pairwise relations between comparable bitmaps: those with the same non-null ``family_id`` and the same span.

Bitmaps are never joined on family alone. The join key is a *slot* (family, span and word index) in which both have
set bits. A word has only 64 bits, so the comparisons per slot stay within a constant factor of the number of pairs
that actually overlap there.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from setwright.functions import bits
from setwright.operators.bitmaps import (
    Bitmaps,
    explode_positions,
    aggregate_positions,
    signatures,
)
from setwright.operators.graphs import connected_components
from setwright.operators.tiles import (
    assign_tiles,
    compare_in_tiles,
    get_host_and_guest_indices,
)
from setwright.skew import skew_join, repartition_by
from setwright.storage.scratch import materialize

# A slot or position is considered skewed when it occurs in more than this many bitmaps.
SKEW_THRESHOLD = 512

# Each side of a tile holds up to _TILE_SIZE_FACTOR times the skew threshold in load units.
# A bitmap costs one unit, plus one for every _WORDS_PER_LOAD_UNIT words.
_TILE_SIZE_FACTOR = 4
_WORDS_PER_LOAD_UNIT = 256

_TOP_K_SCHEMA = "id bigint, other_id bigint, similarity double"
_COHORT_KEY = ["family_id", "n_words"]
_SLOT_KEY = [*_COHORT_KEY, "word_idx"]
_POSITION_KEY = [*_SLOT_KEY, "pos"]


def _get_comparable_words(bitmaps: Bitmaps) -> DataFrame:
    return materialize(
        bitmaps.words.filter("family_id IS NOT NULL").select(
            "bitmap_id", *_SLOT_KEY, "word"
        )
    )


def _count_set_bits(words: DataFrame) -> DataFrame:
    return words.groupBy("bitmap_id").agg(expr("sum(bit_count(word)) AS n_set"))


def _count_bitmaps_by_key(
    words: DataFrame, keys: Sequence[str] = _SLOT_KEY
) -> DataFrame:
    return words.groupBy(*keys).agg(expr("count(*) AS n_holders"))


def _join_overlapping_words(
    left: DataFrame, right: DataFrame, crowd: int, keys: Sequence[str] = _SLOT_KEY
) -> DataFrame:
    """Join ``left`` and ``right`` on ``keys``, keeping the pairs of words that share a set bit.

    Right-side columns are returned as ``other_id``, ``other_word`` and so on. Keys with more than ``crowd`` rows on
    the right are salted: the right side is split into tiles across tasks, and the left side is replicated to each tile.
    """
    skewed_keys = _count_bitmaps_by_key(right, keys).filter(f"n_holders > {crowd}")
    n_tiles = f"coalesce(ceil(n_holders / {crowd}), 1)"
    replicated_left = skew_join(left, skewed_keys, keys, "left").selectExpr(
        *left.columns, f"explode(sequence(0, {n_tiles} - 1)) AS tile"
    )
    right_aliases = [
        f"{column} AS other_{column.removeprefix('bitmap_')}"
        for column in right.columns
        if column not in keys
    ]
    salted_right = skew_join(right, skewed_keys, keys, "left").selectExpr(
        *keys, f"pmod(xxhash64(bitmap_id), {n_tiles}) AS tile", *right_aliases
    )
    join_keys = [*keys, "tile"]
    return (
        repartition_by(replicated_left, *join_keys)
        .join(repartition_by(salted_right, *join_keys).hint("merge"), join_keys)
        .filter("word & other_word != 0")
    )


def _count_shared_bits_for_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``n_shared`` to distinct (``bitmap_id``, ``other_id``) pairs, dropping those that share no slot."""
    left_words = skew_join(
        pairs, words.select("bitmap_id", "word_idx", "word"), ["bitmap_id"]
    )
    right_words = words.selectExpr(
        "bitmap_id AS other_id", "word_idx", "word AS other_word"
    )
    joined = skew_join(left_words, right_words, ["other_id", "word_idx"])
    return joined.groupBy(*pairs.columns).agg(
        expr("sum(bit_count(word & other_word)) AS n_shared")
    )


def _count_shared_bits(words: DataFrame, condition: str, crowd: int) -> DataFrame:
    overlaps = _join_overlapping_words(words, words, crowd).filter(condition)
    return overlaps.groupBy("bitmap_id", "other_id").agg(
        expr("sum(bit_count(word & other_word)) AS n_shared")
    )


def _lookup_both_sides(
    pairs: DataFrame, lookup: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Look up ``column`` for both bitmaps of each pair, returning the value for ``other_id`` as ``other_<column>``."""
    joined = skew_join(pairs, lookup.select("bitmap_id", column), ["bitmap_id"], how)
    return skew_join(
        joined,
        lookup.selectExpr("bitmap_id AS other_id", f"{column} AS other_{column}"),
        ["other_id"],
        how,
    )


def find_overlaps(bitmaps: Bitmaps, crowd: int = SKEW_THRESHOLD) -> DataFrame:
    """Return the pairs ``left_id`` < ``right_id`` that have ``n_shared`` > 0 positions in common."""
    pairs = _count_shared_bits(
        _get_comparable_words(bitmaps), "bitmap_id < other_id", crowd
    )
    return pairs.toDF("left_id", "right_id", "n_shared")


def find_containments(bitmaps: Bitmaps, crowd: int = SKEW_THRESHOLD) -> DataFrame:
    """Return pairs where the non-empty ``inner_id`` is a subset of ``outer_id``, which has ``n_extra`` more positions.

    A superset must contain every position of the subset, so candidates are generated from the subset's rarest position
    only. They are pruned by cardinality and by containment of that position's word before the word-by-word check.
    """
    words = _get_comparable_words(bitmaps)
    words_with_counts = skew_join(words, _count_set_bits(words), ["bitmap_id"])
    positions = words_with_counts.selectExpr(
        "*", f"explode({bits.set_bit_positions('word', 'word_idx')}) AS pos"
    )
    rarest_positions = materialize(
        skew_join(
            positions, _count_bitmaps_by_key(positions, _POSITION_KEY), _POSITION_KEY
        )
        .groupBy("bitmap_id", "n_set", *_COHORT_KEY)
        .agg(
            expr(
                "min(struct(n_holders, -bit_count(word) AS sparseness, pos, word_idx, word)) AS rarest"
            )
        )
        .filter("rarest.n_holders > 1")
        .select(
            "bitmap_id",
            "n_set",
            *_COHORT_KEY,
            "rarest.word_idx",
            "rarest.pos",
            "rarest.word",
        )
    )
    probe_keys = rarest_positions.select(*_POSITION_KEY).distinct()
    matching_words = materialize(
        skew_join(words_with_counts, probe_keys, _SLOT_KEY).filter(
            bits.has_bit("word", "pos")
        )
    )
    candidates = _join_overlapping_words(
        rarest_positions, matching_words, crowd, _POSITION_KEY
    ).filter(
        "bitmap_id != other_id AND n_set <= other_n_set AND word & ~other_word = 0"
    )
    return (
        _count_shared_bits_for_pairs(
            candidates.select("bitmap_id", "other_id", "n_set", "other_n_set"), words
        )
        .filter("n_shared = n_set")
        .selectExpr(
            "bitmap_id AS inner_id",
            "other_id AS outer_id",
            "other_n_set - n_set AS n_extra",
        )
    )


def find_most_similar(
    bitmaps: Bitmaps, count: int, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return each bitmap's top ``count`` overlapping bitmaps by Jaccard ``similarity``; ties go to the smaller id."""
    words = _get_comparable_words(bitmaps)
    skewed_slots = _count_bitmaps_by_key(words).filter(f"n_holders > {crowd}")
    if skewed_slots.isEmpty():
        pairs = _count_shared_bits(words, "bitmap_id != other_id", crowd)
    else:
        pairs = _find_candidate_pairs(words, skewed_slots, count, crowd)
    return (
        _lookup_both_sides(pairs, _count_set_bits(words), "n_set")
        .selectExpr(
            "bitmap_id",
            "other_id",
            "n_shared / (n_set + other_n_set - n_shared) AS similarity",
        )
        .selectExpr(
            "bitmap_id",
            "row_number() OVER (PARTITION BY bitmap_id ORDER BY similarity DESC, other_id) AS match_rank",
            "other_id",
            "similarity",
        )
        .filter(f"match_rank <= {count}")
    )


def _find_candidate_pairs(
    words: DataFrame, skewed_slots: DataFrame, count: int, crowd: int
) -> DataFrame:
    """Return all top-k candidate pairs with ``n_shared``, avoiding a full self-join on skewed positions.

    A candidate either shares a non-skewed position with the bitmap, which few bitmaps do, or shares only skewed
    positions, in which case it must also be in the top k by skewed positions alone.
    """
    skewed_positions = (
        explode_positions(
            skew_join(words, skewed_slots, _SLOT_KEY, "left_semi"), _COHORT_KEY, "pos"
        )
        .groupBy(*_COHORT_KEY, "pos")
        .count()
        .filter(f"count > {crowd}")
    )
    masks = aggregate_positions(skewed_positions, _COHORT_KEY, "pos").withColumnRenamed(
        "word", "mask"
    )
    words_with_masks = materialize(
        skew_join(words, masks, _SLOT_KEY, "left").fillna(0, ["mask"])
    )
    common_words = words_with_masks.selectExpr(
        "bitmap_id", *_SLOT_KEY, "word & mask AS word"
    ).filter("word != 0")
    rare_words = words_with_masks.selectExpr(
        "bitmap_id", *_SLOT_KEY, "word & ~mask AS word"
    ).filter("word != 0")

    pairs = materialize(
        _join_overlapping_words(rare_words, rare_words, crowd)
        .selectExpr("bitmap_id", "other_id", "bit_count(word & other_word) AS n_rare")
        .union(
            _top_k_by_common_words(
                common_words, _count_set_bits(words), count + 1, crowd
            ).selectExpr("*", "0 AS n_rare")
        )
        .filter("bitmap_id != other_id")
        .groupBy("bitmap_id", "other_id")
        .agg(expr("sum(n_rare) AS n_rare"))
    )
    return pairs.join(
        _count_shared_bits_for_pairs(pairs, common_words), pairs.columns, "left"
    ).selectExpr("bitmap_id", "other_id", "n_rare + coalesce(n_shared, 0) AS n_shared")


def _top_k_by_common_words(
    common_words: DataFrame, cardinalities: DataFrame, count: int, crowd: int
) -> DataFrame:
    """Return each bitmap's top ``count`` matches, allowing self-matches, counting only overlap in ``common_words``.

    Bitmaps with identical common words form a group. Its members rank by cardinality and id, so only the first
    ``count`` can appear in any top-k result, and members of equal cardinality have the same matches and need only one
    representative. Representatives are compared with candidates in tiles, each of which emits only its local top k.
    """
    bitmap_signatures = materialize(
        signatures(common_words, ["bitmap_id", *_COHORT_KEY])
        .join(cardinalities, "bitmap_id")
        .selectExpr("bitmap_id AS id", *_COHORT_KEY, "content", "n_set")
    )
    group_key = [*_COHORT_KEY, "content"]
    rank_in_group = row_number().over(
        Window.partitionBy(*group_key).orderBy("n_set", "id")
    )
    candidates = (
        bitmap_signatures.withColumn("place", rank_in_group)
        .filter(f"place <= {count}")
        .select("id", *_COHORT_KEY, "n_set")
    )
    representatives = materialize(
        bitmap_signatures.groupBy(*group_key, "n_set").agg(expr("min(id) AS id"))
    )
    roles = candidates.selectExpr("*", "true AS is_host").union(
        representatives.selectExpr(*candidates.columns, "false")
    )
    words = common_words.selectExpr("bitmap_id AS id", "word_idx", "word")
    loads = words.groupBy("id").agg(
        expr(f"1 + count(*) div {_WORDS_PER_LOAD_UNIT} AS load")
    )
    tile_inputs = materialize(
        roles.join(loads, "id").selectExpr("*", "NOT is_host AS is_guest")
    )
    tiles = assign_tiles(tile_inputs, _COHORT_KEY, _TILE_SIZE_FACTOR * crowd).join(
        bitmap_signatures.select("id", "n_set"), "id"
    )
    tile_matches = compare_in_tiles(
        tiles, words, partial(_top_k_in_tile, count=count), _TOP_K_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "other_id")
    )
    top_matches = (
        tile_matches.withColumn("rank", rank)
        .filter(f"rank <= {count}")
        .join(representatives, "id")
        .drop("id")
    )
    return skew_join(bitmap_signatures, top_matches, [*group_key, "n_set"]).selectExpr(
        "id AS bitmap_id", "other_id"
    )


def _top_k_in_tile(tile: pa.Table, count: int) -> pa.Table:
    """Return each guest's top ``count`` hosts with non-zero similarity. ``tile`` has one row per word."""
    ids, cardinalities, slots, words = (
        tile[column].to_numpy() for column in ("id", "n_set", "word_idx", "word")
    )
    host_rows, guest_rows = get_host_and_guest_indices(tile)
    matrix_idx = np.empty(len(tile), np.int64)
    is_host = tile["is_host"].to_numpy()
    _, first_indices, matrix_idx[host_rows] = np.unique(
        ids[host_rows], return_index=True, return_inverse=True
    )
    hosts = host_rows[first_indices]
    _, first_indices, matrix_idx[guest_rows] = np.unique(
        ids[guest_rows], return_index=True, return_inverse=True
    )
    guests = guest_rows[first_indices]

    shared_counts = np.zeros((len(guests), len(hosts)), np.int64)
    slot_order = np.argsort(slots, kind="stable")
    for rows in np.split(slot_order, np.flatnonzero(np.diff(slots[slot_order])) + 1):
        guest_idx = rows[~is_host[rows], None]
        host_idx = rows[is_host[rows]]
        shared_counts[matrix_idx[guest_idx], matrix_idx[host_idx]] += np.bitwise_count(
            (words[guest_idx] & words[host_idx]).view(np.uint64)
        )
    similarity = shared_counts / (
        cardinalities[guests, None] + cardinalities[hosts] - shared_counts
    )
    is_top_k = np.zeros(similarity.shape, bool)
    for _ in range(min(count, len(hosts))):
        is_top_k[
            np.arange(len(guests)), np.where(is_top_k, -1, similarity).argmax(axis=1)
        ] = True
    guest_idx, host_idx = np.nonzero(is_top_k & (shared_counts > 0))
    return pa.table(
        {
            "id": ids[guests[guest_idx]],
            "other_id": ids[hosts[host_idx]],
            "similarity": similarity[guest_idx, host_idx],
        }
    )


def find_overlap_components(bitmaps: Bitmaps) -> DataFrame:
    """Return each bitmap's connected component in the overlap graph: its smallest id, size and position count.

    Each position is owned by the smallest bitmap id that has it set. Linking the other bitmaps to that owner gives the
    same components as linking all pairs, and the owned positions sum to each component's distinct position count.
    """
    all_words = materialize(bitmaps.words.select("bitmap_id", *_SLOT_KEY, "word"))
    words = all_words.filter("family_id IS NOT NULL")
    positions = explode_positions(words, ["bitmap_id", *_COHORT_KEY], "pos")
    owners = positions.groupBy(*_COHORT_KEY, "pos").agg(expr("min(bitmap_id) AS owner"))
    owned_words = materialize(
        aggregate_positions(owners, [*_COHORT_KEY, "owner"], "pos").withColumnRenamed(
            "word", "owned"
        )
    )
    edges = (
        skew_join(words, owned_words, _SLOT_KEY)
        .filter("word & owned != 0")
        .selectExpr("bitmap_id AS node", "owner AS other")
    )
    without_family = all_words.filter("family_id IS NULL").select("bitmap_id", "word")
    owned_counts = _count_set_bits(
        without_family.union(owned_words.select("owner", "owned"))
    )
    members = (
        bitmaps.catalog.join(
            connected_components(edges).withColumnRenamed("node", "bitmap_id"),
            "bitmap_id",
            "left",
        )
        .join(owned_counts, "bitmap_id", "left")
        .selectExpr(
            "bitmap_id",
            "coalesce(root, bitmap_id) AS component_id",
            "coalesce(n_set, 0) AS n_owned",
        )
    )
    component_stats = members.groupBy("component_id").agg(
        expr("count(*) AS component_size"), expr("sum(n_owned) AS n_positions")
    )
    return skew_join(members, component_stats, ["component_id"]).select(
        "bitmap_id", *component_stats.columns
    )
