"""Solve puzzle records: use hints to exclude symbols, then search the remaining keyspace for each record's digest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, transform
from pyspark.sql.types import ArrayType, StringType

from setwright.errors import InputError
from setwright.operators import keyspace
from setwright.operators.hints import HintMatcher, enumerate_hints, narrow_alphabets
from setwright.skew import skew_join

RECORD_KEY = ("record_id", "issued_at")

_TOO_MANY_WORDS = keyspace.has_too_many_words("symbols", "word_length")


def _validate_and_narrow(
    records: DataFrame, keys: Sequence[str], matcher: HintMatcher
) -> DataFrame:
    """Set ``refusal`` on records that fail validation, and narrow the alphabets of the rest to ``symbols``."""
    rejection_reason = f"""CASE WHEN {keyspace.is_invalid_request("alphabet")} THEN 'invalid'
                       WHEN length(alphabet) > {keyspace.MAX_PERMUTED_SYMBOLS} THEN 'too_large' END"""
    validated = records.withColumn("refusal", expr(rejection_reason))
    validated = validated.withColumn("hints", expr("IF(refusal IS NULL, hints, NULL)"))
    return (
        narrow_alphabets(validated, keys, matcher)
        .drop("excluded")
        .withColumnRenamed("residual", "symbols")
    )


def solve(
    records: DataFrame,
    keys: Sequence[str] = RECORD_KEY,
    matcher: HintMatcher = enumerate_hints,
    finder: keyspace.WordFinder = keyspace.find_words,
) -> DataFrame:
    """Return one row per ``keys`` with the remaining ``symbols``, a ``status`` and, if solved, the ``plaintext``.

    The statuses, in order of precedence, are ``invalid``, ``too_large`` (the alphabet), ``unresolved_hints``,
    ``too_large`` (the keyspace after applying hints), ``solved`` and ``not_found``.
    """
    rejection_reason = f"""coalesce(refusal, CASE WHEN n_unresolved > 0 THEN 'unresolved_hints'
                                         WHEN {_TOO_MANY_WORDS} THEN 'too_large' END)"""
    narrowed = _validate_and_narrow(records, keys, matcher)
    return keyspace.search(
        narrowed.withColumn("refusal", expr(rejection_reason)), finder
    )


def solve_with_partial_hints(
    records: DataFrame, keys: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Search records that have unresolved hints using only their resolved hints. The schema matches :func:`solve`."""
    unresolved = _validate_and_narrow(records, keys, enumerate_hints).filter(
        "n_unresolved > 0"
    )
    return keyspace.search(
        unresolved.withColumn(
            "refusal", expr(f"IF({_TOO_MANY_WORDS}, 'too_large', NULL)")
        )
    )


def filter_pending(results: DataFrame) -> DataFrame:
    """Return the results whose digest has not been solved for any record."""
    solved_digests = results.filter("status = 'solved'").select("digest").distinct()
    return skew_join(
        results.filter("status != 'solved'"), solved_digests, ["digest"], "left_anti"
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """Return the row with the latest ``issued_at`` for each ``record_id``."""
    return (
        rows.groupBy("record_id")
        .agg(expr("max_by(struct(*), issued_at) AS latest"))
        .select("latest.*")
    )


def digest_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace string columns and the elements of string arrays with their SHA-256 digests, preserving nulls."""
    digests = {}
    for name in columns:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, StringType):
            digests[name] = sha2(rows[name], 256)
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StringType
        ):
            digests[name] = transform(rows[name], lambda element: sha2(element, 256))
        else:
            raise InputError(
                f"{name} holds {data_type.simpleString()}, not text or an array of texts"
            )
    return rows.withColumns(digests)
