"""Bitmap change logs: ``set``, ``clear`` and ``flip`` at ``pos``, ``set_range`` up to ``end_pos``, and ``clear_all``.

Changes apply once per ``change_id``, ordered by ``changed_at`` and then ``change_id``. The log is never replayed:
a bit's value is its last assigned value, toggled by any later flips, and both are computed by aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.functions import bits
from setwright.operators.bitmap_search import IN_SPAN
from setwright.operators.bitmaps import (
    BLOCK_WORDS,
    WORD_COLUMNS,
    WORD_KEY,
    words_from_ranges,
)
from setwright.operators.range_tree import (
    NODE_KEY,
    NODE_OF_POSITION,
    POSITION_KEY,
    TOP_LEVEL,
    decompose_ranges,
)
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

CHANGE_VERSION = "struct(changed_at AS at, change_id AS id)"

# Sentinel block index for ``clear_all``, which affects every block of its bitmap.
WHOLE_BITMAP = -1


def _with_rejection_reason(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    reason = f"""CASE WHEN op IS NULL OR op NOT IN ('set', 'clear', 'flip', 'set_range', 'clear_all') THEN 'unknown_op'
                      WHEN n_words IS NULL THEN 'unknown_bitmap'
                      WHEN op = 'clear_all' THEN NULL
                      WHEN pos IS NULL OR op = 'set_range' AND end_pos IS NULL THEN 'missing_position'
                      WHEN op = 'set_range' AND end_pos <= pos THEN NULL
                      WHEN NOT ({IN_SPAN}) OR op = 'set_range' AND end_pos > 64 * n_words THEN 'outside_span' END"""
    return skew_join(changes, catalog, ["bitmap_id"], "left").selectExpr(
        *changes.columns, f"{reason} AS reason"
    )


def get_rejected_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return invalid changes with their rejection ``reason``. These are never partially applied."""
    return _with_rejection_reason(catalog, changes).filter("reason IS NOT NULL")


def get_effective_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter out rejected changes and empty ranges. The other functions in this module expect this filtered input."""
    accepted = (
        _with_rejection_reason(catalog, changes).filter("reason IS NULL").drop("reason")
    )
    return accepted.filter("op != 'set_range' OR pos < end_pos")


def split_into_blocks(changes: DataFrame) -> DataFrame:
    """Add the ``block`` that each change affects, splitting multi-block ranges into one range per block."""
    block_bits = BLOCK_WORDS * bits.WORD_BITS
    blocks = f"""CASE op WHEN 'clear_all' THEN array({WHOLE_BITMAP}L)
                         WHEN 'set_range' THEN sequence(pos div {block_bits}, (end_pos - 1) div {block_bits})
                         ELSE array(pos div {block_bits}) END"""
    return changes.selectExpr("*", f"explode({blocks}) AS block").withColumns(
        {
            "pos": expr(
                f"IF(op = 'set_range', greatest(pos, block * {block_bits}), pos)"
            ),
            "end_pos": expr(
                f"IF(op = 'set_range', least(end_pos, (block + 1) * {block_bits}), end_pos)"
            ),
        }
    )


def _get_changes_since_last_clear(changes: DataFrame) -> DataFrame:
    """Return deduplicated changes from each bitmap's last ``clear_all`` onward, with the ``top_level`` of its ranges."""
    bulk_op_stats = (
        changes.filter("op IN ('clear_all', 'set_range')")
        .groupBy("bitmap_id")
        .agg(
            expr(f"max(IF(op = 'clear_all', {CHANGE_VERSION}, NULL)) AS cleared"),
            expr(f"max({TOP_LEVEL}) AS top_level"),
        )
    )
    active = skew_join(changes, bulk_op_stats, ["bitmap_id"], "left").filter(
        f"cleared IS NULL OR {CHANGE_VERSION} >= cleared"
    )
    return active.select(*changes.columns, "top_level").distinct()


def trim_log(changes: DataFrame) -> DataFrame:
    """Compact the log by dropping duplicates and changes superseded by a later ``clear_all``, ``set`` or ``clear``.

    Late-arriving changes cannot make the dropped rows relevant again.
    """
    active = _get_changes_since_last_clear(changes)
    last_assignments = (
        changes.filter("op IN ('set', 'clear')")
        .groupBy(*POSITION_KEY)
        .agg(expr(f"max({CHANGE_VERSION}) AS assigned"))
    )
    return (
        skew_join(active, last_assignments, POSITION_KEY, "left")
        .filter(
            f"op IN ('set_range', 'clear_all') OR assigned IS NULL OR {CHANGE_VERSION} >= assigned"
        )
        .select(*changes.columns)
    )


def apply_changes(initial_words: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply changes to ``initial_words``, or to empty bitmaps if it is ``None``, and return the non-zero words."""
    active = materialize(_get_changes_since_last_clear(changes))
    base_words = words_from_ranges(active.filter("op = 'set_range'"))
    if initial_words is not None:
        uncleared_words = initial_words.join(
            active.filter("op = 'clear_all'"), "bitmap_id", "left_anti"
        )
        base_words = base_words.union(uncleared_words.select(*WORD_COLUMNS))

    # Ranges only ever set bits, so their order matters only where a bit is also cleared or flipped.
    conflict_candidates = (
        active.filter("op IN ('clear', 'flip') AND top_level IS NOT NULL")
        .select(*POSITION_KEY, "top_level")
        .distinct()
        .selectExpr(*POSITION_KEY, "explode(sequence(0, top_level)) AS level")
        .selectExpr("*", NODE_OF_POSITION)
    )
    last_ranges = (
        decompose_ranges(active)
        .groupBy(*NODE_KEY)
        .agg(expr(f"max({CHANGE_VERSION}) AS stamp"))
    )
    assignments = materialize(
        skew_join(conflict_candidates, last_ranges, NODE_KEY)
        .selectExpr(*POSITION_KEY, "stamp", "true AS is_set")
        .union(
            active.filter("op IN ('set', 'clear')").selectExpr(
                *POSITION_KEY, f"{CHANGE_VERSION} AS stamp", "op = 'set' AS is_set"
            )
        )
        .groupBy(*POSITION_KEY)
        .agg(expr("max(struct(stamp, is_set)) AS last"))
    )
    flips = skew_join(
        active.filter("op = 'flip'"), assignments, POSITION_KEY, "left"
    ).filter(f"last IS NULL OR {CHANGE_VERSION} > last.stamp")

    word_idx = bits.word_index("pos")
    mask = bits.bit_mask("pos")
    return (
        base_words.selectExpr(
            *WORD_KEY, "word AS background", "0L AS assigned", "0L AS toggled"
        )
        .union(
            assignments.selectExpr(
                "bitmap_id", word_idx, "0L", mask, f"IF(last.is_set, {mask}, 0L)"
            )
        )
        .union(flips.selectExpr("bitmap_id", word_idx, "0L", "0L", mask))
        .groupBy(*WORD_KEY)
        .agg(
            expr("(bit_or(background) & ~bit_or(assigned)) ^ bit_xor(toggled) AS word")
        )
        .filter("word != 0")
    )
