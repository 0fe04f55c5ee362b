"""Prefilter inclusion candidates with one Bloom filter per column.

Each filter uses a single hash function and consists of 65,536-bit blocks, stored as the ``offsets`` of their set bits.
A distinct value takes two bytes regardless of its length, and same-size filters are merged by unioning their offsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from setwright.operators import inclusions
from setwright.operators.cells import Cells

# Caps the false positive rate at 1 in 64 for a column pair with a single missing value.
VALUES_PER_BLOCK = 1024
_MIN_BLOCKS = 16


def compute_block_count(n_values: int) -> int:
    """Return the block count for up to ``n_values`` per column, as a power of two so similar inputs can be merged."""
    return max(_MIN_BLOCKS, 1 << (n_values // VALUES_PER_BLOCK).bit_length())


def build_filters(cells: Cells, n_blocks: int) -> DataFrame:
    """Collect the ``offsets`` for each ``column_id`` and non-empty ``block``, packing them before the shuffle."""
    return (
        cells.rows.selectExpr("column_id", "xxhash64(value) AS code")
        .groupBy("column_id", expr(f"int(code & {n_blocks - 1}) AS block"))
        .agg(
            expr("collect_set(smallint(shiftright(code, 48))) AS offsets"),
            lit(n_blocks).alias("n_blocks"),
        )
    )


def find_candidate_inclusions(
    column_names: tuple[str, ...], filters: DataFrame
) -> DataFrame:
    """Return the column pairs where every bit set for ``dependent`` is also set for ``referenced``.

    The packed blocks are shuffled once to co-locate all filters of a block, so finding the sets of columns that share
    a bit needs no further shuffle. Pairs are derived from these sets in the same way as from value attribute sets.
    """
    bits = Cells(
        column_names,
        filters.repartition("block").selectExpr(
            "column_id", "block", "explode(offsets) AS value"
        ),
    )
    attribute_sets = inclusions.count_attribute_sets(bits, within=["block"])
    pairs = inclusions.explode_inclusion_pairs(
        inclusions.intersect_inclusion_lists(
            inclusions.build_inclusion_lists(attribute_sets)
        )
    )
    return bits.named(pairs, "dependent", "referenced").select(
        "dependent", "referenced"
    )
