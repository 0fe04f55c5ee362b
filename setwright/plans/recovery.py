"""Jobs on typed puzzle records. A record is uniquely identified by (``record_id``, ``issued_at``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from setwright.operators import hints, recovery
from setwright.operators.keyspace import permutation_rejection_reason
from setwright.operators.recovery import RECORD_KEY
from setwright.sources.increments import for_each_increment
from setwright.sources.tables import read_table
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores.hint_digests import HintDigestStore
from setwright.stores.recovery_results import LatestResultStore

# Spaces are valid symbols, so the writer must not trim them.
RESULT_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hint_records")


def _read_distinct_hint_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read(spark, data_dir)
        .select(*RECORD_KEY, "alphabet", "hints")
        .dropDuplicates(list(RECORD_KEY))
    )


def _read_narrowed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = _read(spark, data_dir).filter(
        f"{permutation_rejection_reason('alphabet')} IS NULL"
    )
    return hints.narrow_alphabets(valid_df, RECORD_KEY)


def export_results(results_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write results as CSV to ``results`` and report the solved and unsolved counts."""
    results_df = materialize(results_df)
    workspace.save(
        "results", results_df.write.format("csv").options(**RESULT_CSV_OPTIONS)
    )
    counts_df = results_df.selectExpr(
        "count_if(status = 'solved') AS n_solved",
        "count_if(status != 'solved') AS n_left",
    )
    workspace.report("outcome", **counts_df.first().asDict())
    return results_df


def recover_from_hints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run recovery on every record and write ``results``, including the failure reason for unsolved records."""
    results_df = recovery.solve(_read(spark, data_dir)).select(
        *RECORD_KEY, "holder", "digest", "status", "plaintext"
    )
    return Workspace(spark, "recover_from_hints", output_dir).write(
        "results", results_df
    )


def write_match_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the digest and plaintext of every solved record as CSV to ``results``."""
    solved_df = recovery.solve(_read(spark, data_dir)).filter("status = 'solved'")
    matches_df = materialize(
        solved_df.select(*RECORD_KEY, "holder", "digest", "plaintext")
    )
    workspace = Workspace(spark, "write_match_results", output_dir)
    workspace.save(
        "results", matches_df.write.format("csv").options(**RESULT_CSV_OPTIONS)
    )
    return matches_df


def pending_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unsolved records to ``pending``, excluding any that share a digest with a solved record."""
    workspace = Workspace(spark, "pending_records", output_dir)
    results_df = materialize(
        recovery.solve(_read(spark, data_dir).drop("holder")).select(
            *RECORD_KEY, "digest", "status"
        )
    )
    pending_df = workspace.write(
        "pending", recovery.filter_pending(results_df).select(*results_df.columns)
    )
    workspace.report("outcome", n_left=pending_df.count())
    return pending_df


def retry_unresolved_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the search for records with unresolved hints, using only their resolved hints."""
    return recovery.solve_with_partial_hints(
        _read(spark, data_dir).drop("holder")
    ).selectExpr(
        *RECORD_KEY, "n_unresolved", "symbols AS residual", "status", "plaintext"
    )


def recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct digests and candidate words left after applying hints, per alphabet and status."""
    n_candidates_expr = "IF(status IN ('solved', 'not_found'), bigint(pow(length(symbols), word_length)), 0)"
    return (
        recovery.solve(_read(spark, data_dir).drop("holder"))
        .groupBy(expr("coalesce(alphabet, '') AS alphabet"), "status")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(DISTINCT digest) AS n_digests"),
            expr(f"sum({n_candidates_expr}) AS n_candidates"),
        )
    )


def upsert_recovery_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new and updated records and upsert into ``results``, keeping one row per record ID."""
    workspace = Workspace(spark, "upsert_recovery_results", output_dir)
    store = LatestResultStore(workspace)
    for_each_increment(
        workspace, data_dir, "hint_records", "issued_at", store.load, store.table.labels
    )
    return store.table.read()


def search_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct set of search parameters with its search space size, without running a search."""
    return (
        _read(spark, data_dir)
        .dropna(subset=["alphabet", "word_length"])
        .selectExpr(
            *RECORD_KEY, "alphabet", "word_length", f"{hints.HINT_COUNT} AS n_hints"
        )
        .distinct()
        .groupBy("alphabet", "word_length", "n_hints")
        .agg(expr("count(*) AS n_records"), expr("length(alphabet) AS n_symbols"))
        .selectExpr(
            "*",
            "IF(n_symbols < 2, 0, factorial(n_symbols)) AS hint_candidates",
            "IF(word_length < 0, NULL, pow(greatest(n_symbols - n_hints, 0), word_length)) AS word_candidates",
        )
    )


def shared_digest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests shared by the latest versions of multiple records. Each group needs only one search."""
    return (
        recovery.latest_versions(
            _read(spark, data_dir).select(*RECORD_KEY, "holder", "alphabet", "digest")
        )
        .filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(DISTINCT holder) AS n_holders"),
            expr("count(DISTINCT alphabet) AS n_alphabets"),
            expr("min(record_id) AS first_record_id"),
        )
        .filter("n_records > 1")
    )


def flatten_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's hints into one row per hint, keeping duplicate hints."""
    return hints.explode_hints(_read_distinct_hint_lists(spark, data_dir))


def leave_one_out_alphabets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out subsets of every alphabet that supports hints, regardless of its size."""
    return hints.expand_leave_one_out(
        _read(spark, data_dir)
        .select("alphabet")
        .filter(hints.SUPPORTS_HINTS)
        .distinct()
    )


def match_hint_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct resolved hints per alphabet, with the matching permutation and omitted symbol."""
    resolved_df = hints.resolve_hints(_read(spark, data_dir)).filter(
        "omitted IS NOT NULL"
    )
    return resolved_df.select(
        "alphabet", "hint_digest", "hint_text", "omitted"
    ).distinct()


def attach_hint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hints with the matching permutation and omitted symbol, or nulls if unresolved."""
    hints_df = hints.resolve_hints(
        materialize(_read_distinct_hint_lists(spark, data_dir))
    )
    return hints_df.select(
        *RECORD_KEY, "hint_no", "hint_digest", "hint_text", "omitted"
    )


def excluded_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols excluded by each record's hints, along with its unresolved hint count.

    No hints resolve if the alphabet is invalid or too large to enumerate.
    """
    return hints.narrow_alphabets(_read(spark, data_dir), RECORD_KEY).select(
        *RECORD_KEY, "n_hints", "n_unresolved", "excluded"
    )


def filter_resolved_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records eligible for search: those with a usable alphabet and no unresolved hints."""
    resolved_df = _read_narrowed_records(spark, data_dir).filter("n_unresolved = 0")
    return resolved_df.select(
        *RECORD_KEY, "holder", "alphabet", "word_length", "digest"
    )


def residual_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excluded and remaining symbols for each record with no unresolved hints."""
    return (
        _read_narrowed_records(spark, data_dir)
        .filter("n_unresolved = 0")
        .select(*RECORD_KEY, "n_hints", "excluded", "residual")
    )


def build_hint_digest_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add all possible hints for new alphabets to ``hint_digests`` and return a summary of the table."""
    store = HintDigestStore(Workspace(spark, "build_hint_digest_table", output_dir))
    store.add_alphabets(_read(spark, data_dir))
    return store.summary()


def digest_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``records`` with holder, alphabet and hints replaced by their digests."""
    records_df = read_table(spark, data_dir, "hint_records")
    hashed_df = recovery.digest_columns(records_df, ["holder", "alphabet", "hints"])
    return (
        Workspace(spark, "digest_columns", output_dir)
        .write("records", hashed_df)
        .selectExpr(
            *RECORD_KEY,
            "holder AS holder_digest",
            "alphabet AS alphabet_digest",
            "array_join(hints, ',', 'null') AS hint_digests",
        )
    )
