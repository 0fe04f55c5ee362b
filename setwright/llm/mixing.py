"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, the mix uses those closest in relative entropy to
sampling every document once. They have the form ``min(max_copies, exp(tilt * size))``, with one ``tilt`` per source, so
long documents, which affect the word count most, deviate furthest from 1. The tilts minimize a convex dual whose
gradient and curvature are sums over the documents; each Newton iteration is one aggregation. The rates are then rounded
to integer copy counts.

Texts are read twice and never shuffled, unless there are too many sources to broadcast one row for each.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, regexp_count
from pyspark.sql.types import ArrayType, IntegerType

from setwright.deployment import ship_package
from setwright.errors import InputError, VerificationError
from setwright.llm.columns import (
    uniform_hash,
    unwrap_original_columns,
    wrap_original_columns,
)
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200
_PRIORITY_BINS = 4096


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    source: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``total_share`` times the corpus word count.

    Words are allocated to sources by ``weights`` (``source``, ``weight``). Each source is capped at ``max_copies``
    times its own word count; the excess is redistributed by weight. Adds ``size`` (word count, split on ASCII
    whitespace), the source's ``source_size`` and ``target``, the document's sampling ``rate``, and ``copies`` (the
    rate rounded up or down).

    All rows are kept, and existing columns with these names are overwritten. Null is a valid source, and a source
    without a positive weight gets no copies. A null or empty text has size 0 and no copies. Results are deterministic,
    and identical for rows with the same id, source and text.
    """
    if total_share < 0 or max_copies < 1:
        raise InputError(
            "a mix needs a share of at least 0 and at least one copy per document"
        )
    wrapped = wrap_original_columns(
        docs,
        # Arrays containing null compare equal, so wrapping the source makes the join key null-safe.
        source=array(source),
        size=coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint"),
        draw=uniform_hash(lit(seed), id_column, text),
    )
    sizes = materialize(wrapped.drop("original"))
    histogram = materialize(sizes.groupBy("source", "size").count())
    tilts = _solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, total_share, max_copies),
        max_copies,
    )
    cutoffs = _compute_priority_cutoffs(_with_sampling_rates(sizes, tilts, max_copies))
    plan = materialize(tilts.join(cutoffs, "source", "left"))

    round_up_condition = (
        "coalesce(rate > floor(rate) AND priority < get(cutoffs, size_class), false)"
    )
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "rate")
    }
    copies = expr(f"int(floor(rate)) + int({round_up_condition})")
    return unwrap_original_columns(
        _with_sampling_rates(wrapped, plan, max_copies),
        output_columns | {"copies": copies},
    )


def repeat_documents(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a zero-based ``copy`` index."""
    return mix_plan.withColumn(
        "copy", expr("explode(slice(sequence(0, copies), 1, copies))")
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling. The windows run over only one row per source.

    Sources reach their cap in order of size-to-weight ratio. For each prefix of capped sources, the rest split the
    remaining words at some level per unit of weight; the highest of these levels is the one that uses the full budget.
    """
    source_weights = weights.groupBy(array("source").alias("source")).agg(
        expr("double(sum(weight)) AS weight")
    )
    prefix_window = "ORDER BY try_divide(source_size, weight), source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    suffix_window = "ORDER BY try_divide(source_size, weight) DESC, source DESC ROWS UNBOUNDED PRECEDING"
    capped_size = f"sum(IF(weight > 0, source_size, 0)) OVER ({prefix_window})"
    remaining_words = f"{total_share}D * sum(source_size) OVER () - {max_copies} * coalesce({capped_size}, 0)"
    return (
        histogram.groupBy("source")
        .agg(expr("sum(size * count) AS source_size"))
        .join(source_weights, "source", "left")
        .withColumn("weight", expr("greatest(weight, 0D)"))
        .selectExpr(
            "*",
            f"coalesce(try_divide({remaining_words}, sum(weight) OVER ({suffix_window})), 0D) AS level",
        )
        .selectExpr(
            "source",
            "source_size",
            f"least({max_copies}D * source_size, weight * max(level) OVER ()) AS target",
        )
    )


def _rate(max_copies: int) -> Column:
    return expr(f"IF(size = 0, 0D, least({max_copies}D, exp(tilt * size)))")


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for all tilts at once by Newton's method, falling back to bisection when a step leaves the bracket.

    The initial bracket runs from 0 to the tilt for one-word documents, which bounds the solution's magnitude.
    """
    state = targets.selectExpr(
        "*",
        f"CASE WHEN target <= 0 THEN double('-inf') WHEN target >= {max_copies}D * source_size THEN double('inf') "
        "ELSE 0D END AS tilt",
        "least(0D, ln(try_divide(target, source_size))) AS low",
        "greatest(0D, ln(try_divide(target, source_size))) AS high",
    )
    state_columns = state.columns
    state = materialize(state)
    for _ in range(_MAX_ITERATIONS):
        state = materialize(
            skew_join(histogram, state, ["source"])
            .withColumn("rate", _rate(max_copies))
            .groupBy(*state_columns)
            .agg(
                expr("sum(count * size * rate) - target AS gradient"),
                expr(
                    f"sum(IF(rate < {max_copies}, rate * count * size * size, 0)) AS curvature"
                ),
            )
            .withColumns(
                {
                    "is_solved": expr(f"abs(gradient) <= {_TOLERANCE} * target"),
                    "low": expr("IF(gradient < 0, tilt, low)"),
                    "high": expr("IF(gradient > 0, tilt, high)"),
                    "step": expr("tilt - try_divide(gradient, curvature)"),
                }
            )
            .withColumn(
                "tilt",
                expr(
                    "IF(is_solved, tilt, IF(step BETWEEN low AND high, step, (low + high) / 2))"
                ),
            )
        )
        if state.where("NOT is_solved").isEmpty():
            # Floating-point sums depend on order. Round to single precision so that reruns give the same rates.
            return state.selectExpr(
                "source", "source_size", "target", "double(float(tilt)) AS tilt"
            )
    raise VerificationError(
        f"the mixing rates did not converge in {_MAX_ITERATIONS} iterations"
    )


def _with_sampling_rates(
    docs: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Add each document's sampling ``rate`` and its ``priority`` for being rounded up within its ``size_class``.

    Selecting by priority gives an inclusion probability close to the rate's fractional part (Rosén's Pareto sampling).
    """
    odds_against = "draw * (1 - rate % 1)"
    odds_for = "(1 - draw) * (rate % 1)"
    return (
        skew_join(docs, tilts, ["source"], "left")
        .withColumn("rate", _rate(max_copies))
        .withColumn("size_class", expr("length(bin(size))"))
        .withColumn(
            "priority",
            expr(
                f"int({_PRIORITY_BINS} * {odds_against} / ({odds_against} + {odds_for}))"
            ),
        )
    )


def _compute_priority_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Compute the priority below which documents are rounded up, for each source and size class."""
    ship_package(doc_rates.sparkSession)
    bins = (
        doc_rates.where("rate > floor(rate)")
        .groupBy("source", "size_class", "priority")
        .agg(
            expr("sum(size) AS words"),
            expr("sum(bigint(round(1000 * size * (rate % 1)))) / 1000 AS due"),
        )
    )
    schema = bins.select("source").schema.add("cutoffs", ArrayType(IntegerType()))
    return bins.groupBy("source").applyInPandas(_round_source, schema)


def _round_source(bins: pd.DataFrame) -> pd.DataFrame:
    """Choose one source's cutoffs from the largest size class to the smallest, carrying the rounding error forward.

    A source has at most one row per priority bin and power-of-two size class, regardless of its document count.
    """
    cutoffs = np.zeros(bins.size_class.max() + 1, np.int32)
    residual = 0.0
    sorted_bins = bins.sort_values(["size_class", "priority"], ascending=[False, True])
    for size_class, class_bins in sorted_bins.groupby("size_class", sort=False):
        residual += class_bins.due.sum()
        cumulative_words = np.concatenate([[0], class_bins.words.cumsum()])
        n_bins = np.abs(cumulative_words - residual).argmin()
        cutoffs[size_class] = class_bins.priority.iloc[n_bins - 1] + 1 if n_bins else 0
        residual -= cumulative_words[n_bins]
    return pd.DataFrame({"source": bins.source.iloc[:1], "cutoffs": [cutoffs]})
