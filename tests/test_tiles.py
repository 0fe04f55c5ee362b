"""Tests for partitioning the host and guest sides of a join into tiles."""

from setwright.operators.tiles import assign_tiles


def test_skewed_key_is_split_into_small_tiles_covering_each_pair_once(spark):
    input_df = spark.range(300).selectExpr(
        "id % 3 = 0 AS key", "id", "1 AS load", "id < 200 is_host", "id > 50 is_guest"
    )
    tiles = (
        assign_tiles(input_df, ["key"], 20)
        .toPandas()
        .assign(tile=lambda pdf: pdf.tile.map(str))
    )
    assert tiles.groupby("tile").size().max() < 70
    pairs = tiles[tiles.is_host].merge(tiles[tiles.is_guest], on="tile")
    expected = [
        (a, b)
        for a in range(200)
        for b in range(51, 300)
        if (a % 3 == 0) == (b % 3 == 0)
    ]
    assert sorted(zip(pairs.id_x, pairs.id_y)) == expected
