"""Jobs on uploaded files of puzzle records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from setwright.concurrency import run_concurrently
from setwright.errors import VerificationError
from setwright.functions import symbols
from setwright.operators import recovery
from setwright.plans.recovery import export_results
from setwright.sources.tables import read_table
from setwright.sources.uploads import (
    STRICT_DIALECT,
    serialize_strict_files,
    parse_delimited_records,
    get_malformed_records,
    get_well_formed_records,
    with_dialect,
)
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace


def _read_uploaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_delimited_records(read_table(spark, data_dir, "hint_files"))


def _load_records(records_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write well-formed records to ``records`` and return them. Malformed records go to ``quarantine``."""
    valid_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.write("records", get_well_formed_records(records_df)),
        lambda: workspace.write("quarantine", get_malformed_records(records_df)),
    )
    return valid_df


def recover_records(records_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Solve parsed file records and write ``records``, ``quarantine``, ``results`` and ``outcome.json``."""
    results_df = recovery.solve(
        _load_records(records_df, workspace), keys=("upload_id", "record_no")
    )
    source_cols = [
        column for column in ("upload_id", "file_path") if column in records_df.columns
    ]
    return export_results(
        results_df.select(
            *source_cols, "record_id", "holder", "digest", "status", "plaintext"
        ),
        workspace,
    )


def recover_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each uploaded file using its own dialect, solve its records, and write the results as CSV."""
    return recover_records(
        _read_uploaded_records(spark, data_dir),
        Workspace(spark, "recover_from_files", output_dir),
    )


def scan_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all uploaded records, including malformed ones, with their fields joined by tabs."""
    return _read_uploaded_records(spark, data_dir).selectExpr(
        "upload_id",
        "size(fields) AS n_fields",
        r"array_join(fields, '\t', '<null>') AS fields_text",
    )


def scan_hint_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded files into the typed table ``records``; malformed records go to ``quarantine``."""
    workspace = Workspace(spark, "scan_hint_records", output_dir)
    return _load_records(_read_uploaded_records(spark, data_dir), workspace).selectExpr(
        "* EXCEPT (record_no, hints)",
        "size(hints) AS n_hints",
        "array_join(hints, ',') AS hint_list",
    )


def convert_hint_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite uploads fully quoted to ``files``, and count values lost by parsing the originals with strict quotes.

    Raises ``VerificationError`` unless every record round-trips when the new files are parsed with strict quotes.
    """
    uploads_df = read_table(spark, data_dir, "hint_files")
    records_df = materialize(
        parse_delimited_records(uploads_df).filter("size(fields) > 0")
    )
    quoted_df = uploads_df.select("upload_id").join(
        serialize_strict_files(records_df), "upload_id", "left"
    )
    files_df = Workspace(spark, "convert_hint_files", output_dir).write(
        "files",
        with_dialect(
            quoted_df.withColumn("file_bytes", expr("coalesce(file_bytes, X'')")),
            STRICT_DIALECT,
        ),
    )
    signed_df = records_df.selectExpr("*", "1 AS sign").unionByName(
        parse_delimited_records(files_df).selectExpr("*", "-1 AS sign")
    )
    if (
        mismatch := signed_df.groupBy("upload_id", "fields")
        .agg(expr("sum(sign) AS surplus"))
        .filter("surplus != 0")
        .first()
    ):
        raise VerificationError(
            f"upload {mismatch.upload_id} does not give back the record {mismatch.fields}"
        )

    n_values_expr = "sum(size(array_compact(fields)))"
    counts_df = records_df.groupBy("upload_id").agg(
        expr("count(*) AS n_records"), expr(f"{n_values_expr} AS n_values")
    )
    strict_records_df = parse_delimited_records(
        uploads_df.withColumn("strict_quotes", lit(True))
    )
    file_stats_df = files_df.selectExpr(
        "upload_id",
        "bigint(length(file_bytes)) AS n_bytes",
        f"{symbols.digest('file_bytes')} AS file_digest",
    )
    return (
        file_stats_df.join(counts_df, "upload_id", "left")
        .join(
            strict_records_df.groupBy("upload_id").agg(
                expr(f"{n_values_expr} AS n_quoted")
            ),
            "upload_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "upload_id",
            "n_records",
            "n_values",
            "n_values - n_quoted AS n_lost",
            "n_bytes",
            "file_digest",
        )
    )
