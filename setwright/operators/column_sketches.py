"""Estimate column similarity from bottom-k sketches: the k smallest hashes of each column's distinct values."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.operators.cells import Cells
from setwright.operators.inclusions import count_attribute_sets, find_partial_inclusions

# Gives a standard error of about 0.016. This is also Spark's default threshold for pushing a ranking window's
# limit down to each task before the shuffle.
SKETCH_SIZE = 1000


def sketch_columns(cells: Cells) -> Cells:
    """Build a bottom-k sketch of each column's values."""
    hashes = cells.rows.selectExpr(
        "column_id", "shiftrightunsigned(xxhash64(value), 1) AS value"
    )
    return select_bottom_k_hashes(replace(cells, rows=hashes))


def select_bottom_k_hashes(hashes: Cells) -> Cells:
    """Keep the k smallest distinct hashes per column. Apply to the union of two sketches to merge them."""
    bottom_k = (
        hashes.rows.distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY column_id ORDER BY value) AS place"
        )
        .filter(f"place <= {SKETCH_SIZE}")
        .drop("place")
    )
    return replace(hashes, rows=bottom_k)


def find_similar_columns(sketches: Cells, min_similarity: Fraction) -> DataFrame:
    """Return the column pairs whose estimated Jaccard ``similarity`` is at least ``min_similarity``.

    Each sketch samples its column at a known rate, and two sketches share the common values sampled at the
    lower rate. The result is exact for sketches that are not full. Only pairs whose sketch overlap reaches two
    thirds of the threshold are estimated; the margin allows for sampling error.
    """
    sampling_rates = sketches.rows.groupBy("column_id").agg(
        expr(f"IF(count(*) < {SKETCH_SIZE}, 1.0D, max(value) / pow(2, 63)) AS rate"),
        expr("count(*) AS n_kept"),
    )

    def get_column_stats(role: str) -> DataFrame:
        return sampling_rates.selectExpr(
            f"column_id AS {role}", f"rate AS {role}_rate", f"n_kept / rate AS n_{role}"
        )

    return (
        find_partial_inclusions(
            count_attribute_sets(sketches), min_similarity * Fraction(2, 3)
        )
        .filter("dependent < referenced")
        .join(get_column_stats("dependent"), "dependent")
        .join(get_column_stats("referenced"), "referenced")
        .selectExpr(
            "*",
            "least(n_shared / least(dependent_rate, referenced_rate), n_dependent, n_referenced) AS n_both",
        )
        .selectExpr(
            "dependent AS left_column",
            "referenced AS right_column",
            "n_both / (n_dependent + n_referenced - n_both) AS similarity",
        )
        .filter(f"similarity >= {float(min_similarity)}")
    )
