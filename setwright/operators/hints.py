"""Resolve hashed hints. A hint is the digest of a permutation of all symbols but one, and excludes the omitted one."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.functions import symbols
from setwright.operators.keyspace import (
    candidate_digest,
    expand_permutations,
    permutation_rejection_reason,
    prefilter_candidates,
    build_target_keyspaces,
    with_symbol_set,
)
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

HINT_KEY = ["symbol_set", "hint_digest"]

# Number of hints in a record, ignoring null and empty entries.
HINT_COUNT = "coalesce(array_size(filter(hints, _hint -> _hint != '')), 0)"

SUPPORTS_HINTS = (
    f"length(alphabet) > 1 AND {symbols.alphabet_validation_error('alphabet')} IS NULL"
)
_IS_ENUMERABLE = (
    f"length(alphabet) > 1 AND {permutation_rejection_reason('alphabet')} IS NULL"
)

# Takes rows with the HINT_KEY columns and returns one row per resolved key, with its `omitted` symbol. The result
# may also include possible hints that were not requested.
HintMatcher = Callable[[DataFrame], DataFrame]


def explode_hints(records: DataFrame) -> DataFrame:
    """Return one row per non-null, non-empty hint, with ``hint_digest`` and its 1-based position, ``hint_no``."""
    return (
        records.selectExpr(
            "* EXCEPT (hints)", "posexplode_outer(hints) AS (hint_no, hint_digest)"
        )
        .filter("hint_digest != ''")
        .withColumn("hint_no", expr("hint_no + 1"))
    )


def get_enumerable_alphabets(df: DataFrame) -> DataFrame:
    """Return the distinct ``alphabet`` values whose hints can be enumerated."""
    return df.select("alphabet").filter(_IS_ENUMERABLE).distinct()


def expand_leave_one_out(alphabets: DataFrame) -> DataFrame:
    """Explode each ``alphabet`` into one row per ``omitted`` symbol, with the rest, in order, as ``kept_symbols``."""
    return alphabets.selectExpr(
        "*", f"explode({symbols.split_symbols('alphabet')}) AS omitted"
    ).selectExpr("*", "replace(alphabet, omitted, '') AS kept_symbols")


def possible_hints(alphabets: DataFrame) -> DataFrame:
    """Generate all hints per ``alphabet``: the ``omitted`` symbol, permutation (``hint_text``) and ``hint_digest``."""
    return expand_permutations(
        expand_leave_one_out(alphabets), "kept_symbols"
    ).selectExpr(
        *alphabets.columns,
        "omitted",
        "candidate AS hint_text",
        f"{candidate_digest('candidate')} AS hint_digest",
    )


def enumerate_hints(wanted: DataFrame) -> DataFrame:
    """Match hints by enumerating the candidates once per symbol set. Also returns ``hint_text``."""
    alphabets = build_target_keyspaces(
        wanted, ["symbol_set"], "hint_digest"
    ).withColumnRenamed("symbol_set", "alphabet")
    return prefilter_candidates(
        possible_hints(alphabets), wanted, "hint_digest"
    ).withColumnRenamed("alphabet", "symbol_set")


def resolve_hints(
    records: DataFrame, matcher: HintMatcher = enumerate_hints
) -> DataFrame:
    """Left join the rows of :func:`explode_hints` to the matcher's results, leaving nulls for unresolved hints."""
    exploded_hints = explode_hints(with_symbol_set(records, "alphabet"))
    matches = materialize(
        matcher(exploded_hints.filter(_IS_ENUMERABLE).select(*HINT_KEY))
    )
    return skew_join(exploded_hints, matches, HINT_KEY, "left").drop("symbol_set")


def narrow_alphabets(
    records: DataFrame, keys: Sequence[str], matcher: HintMatcher = enumerate_hints
) -> DataFrame:
    """Deduplicate by ``keys`` and replace ``hints`` with a summary. Rows with equal keys must be exact duplicates.

    Adds ``n_hints``, ``n_unresolved``, and the ``excluded`` and ``residual`` symbols in alphabet order.
    """
    hint_summaries = (
        resolve_hints(records.selectExpr("*", f"{HINT_COUNT} AS n_hints"), matcher)
        .groupBy(*keys)
        .agg(
            expr("bit_or(shiftleft(1, instr(alphabet, omitted) - 1)) AS ruled_out"),
            expr("max(n_hints) AS n_hints"),
            # Use the fraction of unresolved rows because duplicate records would inflate a plain count.
            expr(
                "int(max(n_hints) * count_if(omitted IS NULL) div count(*)) AS n_unresolved"
            ),
        )
    )
    return (
        records.drop("hints")
        .dropDuplicates(list(keys))
        .join(hint_summaries, list(keys), "left")
        .fillna(0, ["n_hints", "n_unresolved"])
        .selectExpr(
            "* EXCEPT (ruled_out)",
            f"IF(ruled_out IS NULL, '', {symbols.select_symbols_by_mask('alphabet', 'ruled_out')}) AS excluded",
            f"IF(ruled_out IS NULL, alphabet, {symbols.select_symbols_by_mask('alphabet', '~ruled_out')}) AS residual",
        )
    )
