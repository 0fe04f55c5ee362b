"""Find the ranges that contain a position using equi-joins, without exploding ranges into positions.

Positions are the leaves (level 0) of a segment tree with a fan-out of eight. A range decomposes into a few nodes per
level, and a position belongs to exactly one node per level.
"""

from pyspark.sql import DataFrame

_LEVEL_BITS = 3

POSITION_KEY = ["bitmap_id", "pos"]
NODE_KEY = ["bitmap_id", "level", "node"]

# At this level, node 0 covers every position.
ROOT_LEVEL = 20

# The highest level at which a change's range can fully cover a node; null for non-range changes.
TOP_LEVEL = f"IF(op = 'set_range', int((length(bin(end_pos - pos)) - 1) div {_LEVEL_BITS}), NULL)"

NODE_OF_POSITION = f"shiftright(pos, level * {_LEVEL_BITS}) AS node"


def decompose_ranges(changes: DataFrame) -> DataFrame:
    """Decompose each range into the fully covered nodes whose parent is not fully covered: at most 14 per level."""

    def ceil_shift_right(value: str, shift: str) -> str:
        return f"-shiftright(-{value}, {shift})"

    return (
        changes.filter("op = 'set_range'")
        .selectExpr("*", f"explode(sequence(0, {TOP_LEVEL})) AS level")
        .selectExpr(
            "*",
            f"{ceil_shift_right('pos', f'level * {_LEVEL_BITS}')} AS start",
            f"shiftright(end_pos, level * {_LEVEL_BITS}) AS stop",
        )
        .selectExpr(
            "*",
            f"least(shiftleft({ceil_shift_right('start', str(_LEVEL_BITS))}, {_LEVEL_BITS}), stop) AS inner_start",
        )
        .selectExpr(
            "*",
            f"greatest(shiftleft(shiftright(stop, {_LEVEL_BITS}), {_LEVEL_BITS}), inner_start) AS inner_stop",
        )
        .selectExpr(
            "*",
            "stack(2, start, inner_start, inner_stop, stop) AS (edge_start, edge_stop)",
        )
        .filter("edge_start < edge_stop")
        .selectExpr(
            *changes.columns,
            "level",
            "explode(sequence(edge_start, edge_stop - 1)) AS node",
        )
    )
