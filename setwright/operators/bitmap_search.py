"""Positional queries on bitmaps: single-bit lookups, nearest set and clear bits, and gaps.

All queries operate on the stored words, without expanding them to individual positions or scanning a whole span.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.functions import bits
from setwright.operators.bitmaps import BLOCK_OF_WORD, WORD_COLUMNS, WORD_KEY, Bitmaps
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

IN_SPAN = "pos >= 0 AND pos < 64 * n_words"


def with_spans(probes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``n_words`` of each probe's bitmap (null for unknown bitmaps) and the ``word_idx`` of its ``pos``."""
    spans = catalog.select("bitmap_id", "n_words")
    return skew_join(probes, spans, ["bitmap_id"], "left").withColumn(
        "word_idx", expr(bits.word_index("pos"))
    )


def look_up_bits(bitmaps: Bitmaps, probes: DataFrame) -> DataFrame:
    """Add ``is_set`` to probes (``bitmap_id``, ``pos``). It is null for unknown bitmaps and outside the span."""
    joined = skew_join(
        with_spans(probes, bitmaps.catalog),
        bitmaps.words.select(*WORD_COLUMNS),
        WORD_KEY,
        "left",
    )
    return joined.selectExpr(
        *probes.columns,
        f"IF({IN_SPAN}, {bits.has_bit('coalesce(word, 0)', 'pos')}, NULL) AS is_set",
    )


def find_nearest_set_bits(bitmaps: Bitmaps, probes: DataFrame) -> DataFrame:
    """Add ``next_set`` and ``previous_set``, the nearest set positions at or after and at or before ``pos``, or -1.

    Both are null for a null position or an unknown bitmap. ``next_set`` is also null for a negative position.
    """
    probes_with_spans = with_spans(probes, bitmaps.catalog)
    return _with_nearest_set_bits(
        probes_with_spans, _with_probed_words(bitmaps.words, probes_with_spans)
    ).selectExpr(
        *probes.columns,
        "IF(pos >= 0 AND n_words IS NOT NULL, coalesce(next, -1), NULL) AS next_set",
        "IF(pos IS NOT NULL AND n_words IS NOT NULL, coalesce(previous, -1), NULL) AS previous_set",
    )


def find_nearest_clear_bits(bitmaps: Bitmaps, probes: DataFrame) -> DataFrame:
    """Add ``next_clear`` and ``previous_clear``, as :func:`find_nearest_set_bits` does for set positions.

    Beyond the span there is no next clear position, and the previous one is ``pos`` itself.

    The complement of a sparse bitmap is dense, but a run of set bits is always bounded by a clear bit in a stored or
    adjacent word. Only the stored words, those adjacent words and the probed words therefore need to be inverted.
    """
    probes_with_spans = with_spans(probes, bitmaps.catalog)
    previous_word_idx = f"IF({bits.has_bit('word', '0')}, word_idx - 1, word_idx)"
    next_word_idx = f"IF({bits.has_bit('word', '63')}, word_idx + 1, word_idx)"
    padded = bitmaps.words.selectExpr(
        "bitmap_id",
        f"stack(3, word_idx, word, {previous_word_idx}, 0L, {next_word_idx}, 0L) AS (word_idx, word)",
    )
    inverted = _with_probed_words(padded, probes_with_spans).withColumn(
        "word", expr("~word")
    )
    return _with_nearest_set_bits(probes_with_spans, inverted).selectExpr(
        *probes.columns,
        "IF(pos >= 0 AND n_words IS NOT NULL, IF(next < 64 * n_words, next, -1), NULL) AS next_clear",
        "IF(pos IS NOT NULL AND n_words IS NOT NULL, greatest(previous, -1), NULL) AS previous_clear",
    )


def _with_probed_words(words: DataFrame, probes_with_spans: DataFrame) -> DataFrame:
    probed_words = probes_with_spans.filter(
        "pos IS NOT NULL AND n_words IS NOT NULL"
    ).selectExpr(*WORD_KEY, "0L AS word")
    return (
        words.select(*WORD_COLUMNS)
        .union(probed_words)
        .groupBy(*WORD_KEY)
        .agg(expr("bit_or(word) AS word"))
    )


def _with_neighbours(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``before`` and ``after``: the nearest set positions in the preceding and following words of the same key.

    Words are sorted per block, so a large bitmap is never sorted in a single task. A second window, over one
    summary row per block, finds the nearest positions in other blocks.
    """

    def build_neighbour_exprs(
        partition_cols: Sequence[str], order_col: str, prefix: str
    ) -> list[str]:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return [
            f"max(highest) OVER ({window} {frame}) AS {prefix}_before",
            f"min(lowest) OVER ({window} DESC {frame}) AS {prefix}_after",
        ]

    block_key = [*keys, "block"]
    words_with_blocks = materialize(words).selectExpr(
        "*",
        f"{BLOCK_OF_WORD} AS block",
        f"{bits.highest_position('word', 'word_idx')} AS highest",
        f"{bits.lowest_position('word', 'word_idx')} AS lowest",
    )
    block_neighbours = (
        words_with_blocks.groupBy(*block_key)
        .agg(expr("max(highest) AS highest"), expr("min(lowest) AS lowest"))
        .selectExpr(*block_key, *build_neighbour_exprs(keys, "block", "far"))
        .filter("far_before IS NOT NULL OR far_after IS NOT NULL")
    )
    return (
        words_with_blocks.selectExpr(
            "*", *build_neighbour_exprs(block_key, "word_idx", "near")
        )
        .join(block_neighbours, block_key, "left")
        .selectExpr(
            *words.columns,
            "coalesce(near_before, far_before) AS before",
            "coalesce(near_after, far_after) AS after",
        )
    )


def _with_nearest_set_bits(probes_with_spans: DataFrame, words: DataFrame) -> DataFrame:
    """Add the ``next`` and ``previous`` set positions from the probed word, falling back to the surrounding words."""
    next_in_word = bits.lowest_position(f"word & {bits.mask_from('pos')}", "word_idx")
    previous_in_word = bits.highest_position(
        f"word & {bits.mask_through('pos')}", "word_idx"
    )
    return skew_join(
        probes_with_spans, _with_neighbours(words, ["bitmap_id"]), WORD_KEY, "left"
    ).selectExpr(
        "*",
        f"coalesce({next_in_word}, after) AS next",
        f"coalesce({previous_in_word}, before) AS previous",
    )


def find_gaps(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximal runs of clear bits from 0 up to its highest set bit, as ``[from_pos, to_pos)``.

    A gap ends where a run of set bits starts, and begins just after the previous set position.
    """
    run_starts = bits.set_bit_positions("word & ~shiftleft(word, 1)", "word_idx")
    previous_in_word = bits.highest_position(
        f"word & ~{bits.mask_from('to_pos')}", "word_idx"
    )
    return (
        _with_neighbours(words, keys)
        .selectExpr("*", f"explode({run_starts}) AS to_pos")
        .selectExpr(
            *keys, f"coalesce({previous_in_word}, before, -1) + 1 AS from_pos", "to_pos"
        )
        .filter("from_pos < to_pos")
    )


def find_free_ranges(bitmaps: Bitmaps) -> DataFrame:
    """Return the maximal runs of clear bits in each bitmap's span. A sentinel bit just past it ends the last run."""
    sentinels = bitmaps.catalog.selectExpr(
        "bitmap_id", "n_words AS word_idx", "1L AS word"
    )
    return find_gaps(
        bitmaps.words.select(*WORD_COLUMNS).union(sentinels), ["bitmap_id"]
    )
