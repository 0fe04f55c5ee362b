"""Fixed-capacity bitmaps stored as sparse tables of 64-bit words.

Each bitmap is stored as multiple rows, so even a very large one is distributed across the cluster. Its *span*, the
range of positions it can hold, is its capacity rounded up to whole words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.errors import InputError
from setwright.functions import bits, symbols
from setwright.skew import skew_join, repartition_by
from setwright.storage.scratch import materialize

WORD_KEY = ["bitmap_id", "word_idx"]
WORD_COLUMNS = [*WORD_KEY, "word"]
WORD_SCHEMA = "bitmap_id bigint, word_idx bigint, word bigint"

# Operations that need sorted words process them one block at a time. A bitmap of 2^31 bits has 8,192 blocks.
BLOCK_WORDS = 4096
BLOCK_OF_WORD = f"word_idx div {BLOCK_WORDS}"


@dataclass(frozen=True)
class Bitmaps:
    """A collection of sparse bitmaps.

    ``catalog`` has one row per ``bitmap_id`` with its ``n_words``, including empty bitmaps.
    ``words`` has ``word_idx`` and ``word`` for each non-zero word, along with the catalog's columns.
    """

    catalog: DataFrame
    words: DataFrame


def with_word_count(catalog: DataFrame) -> DataFrame:
    """Add ``n_words`` to the catalog, derived from each bitmap's ``capacity`` in bits."""
    return catalog.withColumn("n_words", expr(bits.word_count("capacity")))


def aggregate_positions(
    df: DataFrame, keys: Sequence[str], pos_col: str, *aggregates: str
) -> DataFrame:
    """Pack the non-null positions in ``pos_col`` into words per ``keys``, with any extra ``aggregates`` per word."""
    return (
        df.filter(f"{pos_col} IS NOT NULL")
        .groupBy(*keys, expr(f"bigint({bits.word_index(pos_col)}) AS word_idx"))
        .agg(expr(f"bit_or({bits.bit_mask(pos_col)}) AS word"), *map(expr, aggregates))
    )


def explode_positions(words: DataFrame, keys: Sequence[str], pos_col: str) -> DataFrame:
    """Return ``keys`` and ``pos_col`` for each set bit in ``word``; the inverse of :func:`aggregate_positions`."""
    return (
        words.selectExpr(
            *keys, "word", f"explode({bits.stretch('word', 'word_idx')}) AS {pos_col}"
        )
        .filter(bits.has_bit("word", pos_col))
        .drop("word")
    )


def build_from_marks(
    catalog: DataFrame,
    marks: DataFrame,
    per: Sequence[str] = (),
    aggregates: Sequence[str] = (),
) -> Bitmaps:
    """Build bitmaps by setting each mark's ``pos``, optionally sliced by the ``per`` columns. Ignore invalid marks.

    Spans are word-aligned, so marks are packed into words first and only the words are validated against the catalog.
    """
    words = aggregate_positions(marks, ["bitmap_id", *per], "pos", *aggregates)
    return Bitmaps(
        catalog,
        skew_join(words, catalog, ["bitmap_id"]).filter(
            "word_idx >= 0 AND word_idx < n_words"
        ),
    )


def get_rejected_marks(catalog: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the marks that :func:`build_from_marks` ignores, each with its rejection ``reason``."""
    reason_expr = """CASE WHEN n_words IS NULL THEN 'unknown_bitmap' WHEN pos IS NULL THEN 'missing_position'
                     WHEN pos < 0 OR pos >= 64 * n_words THEN 'outside_span' END AS reason"""
    validated = skew_join(marks, catalog, ["bitmap_id"], "left").selectExpr(
        *marks.columns, reason_expr
    )
    return validated.filter("reason IS NOT NULL")


def words_from_ranges(ranges: DataFrame) -> DataFrame:
    """Build the words for each ``bitmap_id`` with all positions in ``[pos, end_pos)`` set.

    Ranges are split into blocks, and overlaps are removed within each block before any word is generated. Overlapping
    ranges therefore generate their shared positions only once, and a long range is spread across many tasks.
    """
    block_bits = BLOCK_WORDS * bits.WORD_BITS
    block_ranges = (
        ranges.filter("pos < end_pos")
        .selectExpr(
            "bitmap_id",
            "pos",
            "end_pos",
            f"explode(sequence(pos div {block_bits}, (end_pos - 1) div {block_bits})) AS block",
        )
        .groupBy(
            "bitmap_id", "block", expr(f"greatest(pos, block * {block_bits}) AS start")
        )
        .agg(expr(f"least(max(end_pos), (block + 1) * {block_bits}) AS stop"))
    )
    previous_max_stop = """max(stop) OVER (PARTITION BY bitmap_id, block ORDER BY start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        repartition_by(block_ranges, "bitmap_id", "block")
        .selectExpr(
            "bitmap_id",
            "block",
            f"greatest(start, {previous_max_stop}) AS start",
            "stop",
        )
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence({bits.word_index('start')}, {bits.word_index('stop - 1')})) AS word_idx",
        )
        .groupBy("bitmap_id", "block", "word_idx")
        .agg(expr(f"bit_or({bits.range_mask('start', 'stop', 'word_idx')}) AS word"))
        .drop("block")
    )


def xor_words(words: DataFrame) -> DataFrame:
    """XOR all rows with the same word key and drop zero results."""
    return (
        words.groupBy(*WORD_KEY).agg(expr("bit_xor(word) AS word")).filter("word != 0")
    )


def diff_words(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the XOR delta of two word tables. XORing it into either table gives the other."""
    return xor_words(left.select(*WORD_COLUMNS).union(right.select(*WORD_COLUMNS)))


def combine_bitmaps(left: Bitmaps, right: Bitmaps) -> DataFrame:
    """Compute AND, OR, XOR and AND-NOT of bitmaps with the same id, for every word present on either side."""
    word_counts = left.catalog.join(
        right.catalog.selectExpr("bitmap_id", "n_words AS other_n_words"), "bitmap_id"
    )
    if mismatch := word_counts.filter("n_words != other_n_words").first():
        raise InputError(
            f"bitmap {mismatch.bitmap_id} has {mismatch.n_words} words on the left "
            f"and {mismatch.other_n_words} on the right"
        )
    return (
        left.words.selectExpr(*WORD_KEY, "word AS a", "0L AS b")
        .union(right.words.selectExpr(*WORD_KEY, "0L AS a", "word AS b"))
        .groupBy(*WORD_KEY)
        .agg(expr("bit_or(a) AS a"), expr("bit_or(b) AS b"))
        .selectExpr(
            *WORD_KEY,
            "a & b AS and_word",
            "a | b AS or_word",
            "a ^ b AS xor_word",
            "a & ~b AS and_not_word",
        )
    )


def compute_statistics(bitmaps: Bitmaps) -> DataFrame:
    """Return each bitmap's ``n_set``, ``is_empty``, ``logical_length`` (highest set position + 1) and ``n_words``."""
    stats = bitmaps.words.groupBy("bitmap_id").agg(
        expr("sum(bit_count(word)) AS n_set"),
        expr(f"max({bits.highest_position('word', 'word_idx')}) AS highest"),
    )
    return bitmaps.catalog.join(stats, "bitmap_id", "left").selectExpr(
        "bitmap_id",
        "coalesce(n_set, 0) AS n_set",
        "highest IS NULL AS is_empty",
        "coalesce(highest + 1, 0) AS logical_length",
        "n_words",
    )


def signatures(words: DataFrame, keys: Sequence[str] = ("bitmap_id",)) -> DataFrame:
    """Return each non-empty bitmap's 32-bit ``fingerprint`` and a ``content`` digest of its set positions.

    The digest is a SHA-256 over the SHA-256s of the blocks, so no task holds more than a block of words at a time.
    """

    def build_ordered_digest_expr(order_col: str, value_col: str) -> str:
        return (
            symbols.digest(
                f"string(sort_array(collect_list(struct({order_col}, {value_col}))))"
            )
            + " AS content"
        )

    return (
        words.groupBy(*keys, expr(f"{BLOCK_OF_WORD} AS block"))
        .agg(
            expr(f"bit_xor({bits.fingerprint_term('word', 'word_idx')}) AS terms"),
            expr(build_ordered_digest_expr("word_idx", "word")),
        )
        .groupBy(*keys)
        .agg(
            expr(f"{bits.fingerprint('bit_xor(terms)')} AS fingerprint"),
            expr(build_ordered_digest_expr("block", "content")),
        )
    )


def group_equal_bitmaps(bitmaps: Bitmaps) -> DataFrame:
    """Group bitmaps that have the same span and set positions.

    Return each bitmap's ``fingerprint``, ``group_id`` (the smallest id in its group) and ``group_size``.
    """
    bitmap_signatures = bitmaps.catalog.join(
        signatures(bitmaps.words), "bitmap_id", "left"
    ).selectExpr(
        "bitmap_id",
        "n_words",
        f"coalesce(fingerprint, {bits.fingerprint('0L')}) AS fingerprint",
        "coalesce(content, '') AS content",
    )
    bitmap_signatures = materialize(bitmap_signatures)
    groups = bitmap_signatures.groupBy("n_words", "content").agg(
        expr("min(bitmap_id) AS group_id"), expr("count(*) AS group_size")
    )
    return skew_join(bitmap_signatures, groups, ["n_words", "content"]).select(
        "bitmap_id", "fingerprint", "group_id", "group_size"
    )


def summarize_families(catalog: DataFrame) -> DataFrame:
    """Return the bitmap count and the minimum and maximum ``n_words`` for each non-null ``family_id``."""
    return (
        catalog.filter("family_id IS NOT NULL")
        .groupBy("family_id")
        .agg(
            expr("count(*) AS n_bitmaps"),
            expr("min(n_words) AS fewest_words"),
            expr("max(n_words) AS most_words"),
        )
    )


def aggregate_families(bitmaps: Bitmaps) -> DataFrame:
    """Compute OR, AND and XOR across each family with equal spans, for every word present in any of its bitmaps."""
    aggregated = bitmaps.words.groupBy("family_id", "word_idx").agg(
        expr("bit_or(word) AS or_word"),
        expr("bit_and(word) AS and_word"),
        expr("bit_xor(word) AS xor_word"),
        expr("count(*) AS n_holders"),
    )
    return skew_join(
        aggregated,
        summarize_families(bitmaps.catalog).filter("fewest_words = most_words"),
        ["family_id"],
    ).selectExpr(
        "family_id",
        "most_words AS n_words",
        "word_idx",
        "or_word",
        "IF(n_holders = n_bitmaps, and_word, 0) AS and_word",
        "xor_word",
    )


def compute_daily_turnover(
    slices: DataFrame, keys: Sequence[str], date_col: str, *aggregates: str
) -> DataFrame:
    """Compare the daily slices of each key's bitmap, given as words per ``date_col``.

    For each slice, return ``n_set``, ``n_kept`` (also set the previous day), ``n_new`` (never set before), ``n_total``
    (cumulative distinct positions) and any extra ``aggregates``. Windows are partitioned by word, so each partition
    holds one row per day.
    """
    key_list = ", ".join(keys)
    history_window = f"PARTITION BY {key_list}, word_idx ORDER BY {date_col}"
    return (
        slices.selectExpr(
            "*",
            f"IF(datediff({date_col}, lag({date_col}) OVER ({history_window})) = 1, lag(word) OVER ({history_window}), 0) AS yesterday",
            f"bit_or(word) OVER ({history_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier",
        )
        .groupBy(*keys, date_col)
        .agg(
            expr("sum(bit_count(word)) AS n_set"),
            expr("sum(bit_count(word & yesterday)) AS n_kept"),
            expr("sum(bit_count(word & ~coalesce(earlier, 0))) AS n_new"),
            *map(expr, aggregates),
        )
        .selectExpr(
            "*",
            f"sum(n_new) OVER (PARTITION BY {key_list} ORDER BY {date_col}) AS n_total",
        )
    )
