"""Join and repartitioning helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-intensive rows to spread the work across tasks.

    The partition count is explicit because adaptive query execution (AQE) would coalesce them into one by byte size.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df`` so that a hot join key can be split across tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. An aggregation before or after a plain join silently breaks these conditions; adding a
    hash of the keys as an extra join key restores them. A lookup table found to be small is still broadcast.
    """
    key_hash_expr = f"xxhash64({', '.join(keys)}) AS _route"
    joined_df = skewed_df.selectExpr("*", key_hash_expr).join(
        lookup_df.selectExpr("*", key_hash_expr), [*keys, "_route"], how
    )
    return joined_df.drop("_route")
