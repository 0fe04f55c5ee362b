"""Jobs that validate a directory of database exports against its declared foreign keys."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from setwright.concurrency import run_concurrently
from setwright.errors import VerificationError
from setwright.operators import integrity, key_model
from setwright.operators.integrity import ForeignKey
from setwright.sources.exports import ExportedTable, read_catalog, read_exports
from setwright.sources.text_tables import TextTables
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace


def declared_keys(catalog: list[ExportedTable]) -> list[ForeignKey]:
    """Return all foreign keys declared for the tables in the catalog."""
    return [
        ForeignKey(f"{table.name}.{column}", referenced)
        for table in catalog
        for column, referenced in table.declared_keys or ()
    ]


def _read(spark: SparkSession, data_dir: str) -> tuple[TextTables, list[ForeignKey]]:
    catalog = read_catalog(spark, data_dir)
    return read_exports(spark, data_dir, catalog), declared_keys(catalog)


def _write_by_table(
    workspace: Workspace, output_name: str, tables: TextTables, without: DataFrame
) -> TextTables:
    """Write all rows not in ``without``, partitioned by table. Large tables are split across several tasks."""
    retained_rows = tables.rows.join(without, "line_id", "left_anti").hint(
        "rebalance", "table_id"
    )
    rows = retained_rows.select(
        "table_id", tables.table_name(), "line_id", tables.fitted_cells(), "landed_at"
    )
    workspace.report(f"{output_name}_columns", tables=tables.headers)
    return replace(
        tables, rows=workspace.write(output_name, rows, folder_by="table_name")
    )


def check_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and violation counts of each declared foreign key."""
    return integrity.check_foreign_keys(*_read(spark, data_dir))


def quarantine_orphan_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows that violate a foreign key to ``quarantine`` and all other rows to ``accepted``.

    Returns one row per line and violated key. Fails unless the two output row counts sum to the input row count.
    """
    workspace = Workspace(spark, "quarantine_orphan_lines", output_dir)
    tables, foreign_keys = _read(spark, data_dir)
    orphans = materialize(integrity.find_orphan_cells(tables, foreign_keys))
    rejected_rows = (
        tables.rows.join(orphans, "line_id")
        .groupBy("line_id", tables.table_name(), tables.fitted_cells(), "landed_at")
        .agg(
            expr(
                "sort_array(collect_list(struct(dependent, referenced, cell_value))) AS broken_keys"
            )
        )
    )
    n_rows, n_accepted, n_quarantined = run_concurrently(
        spark,
        tables.rows.count,
        lambda: _write_by_table(
            workspace, "accepted", tables, without=orphans
        ).rows.count(),
        lambda: workspace.write("quarantine", rejected_rows).count(),
    )
    workspace.report(
        "load", n_rows=n_rows, n_accepted=n_accepted, n_quarantined=n_quarantined
    )
    if n_accepted + n_quarantined != n_rows:
        raise VerificationError(
            f"{n_accepted} accepted and {n_quarantined} quarantined rows don't add up to {n_rows}"
        )
    return orphans


def prune_dangling_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively remove rows with dangling references until all foreign keys hold; write the rest to ``remaining``.

    Returns the removed lines. Fails if the written output still violates a foreign key.
    """
    workspace = Workspace(spark, "prune_dangling_rows", output_dir)
    tables, foreign_keys = _read(spark, data_dir)
    removed = integrity.dangling_lines(tables, foreign_keys)
    remaining = _write_by_table(workspace, "remaining", tables, without=removed)
    if (
        violation := integrity.check_foreign_keys(remaining, foreign_keys)
        .filter("status = 'violated'")
        .first()
    ):
        raise VerificationError(
            f"{violation.dependent} still has values that {violation.referenced} lacks"
        )
    return removed.select("line_id", tables.table_name(), "round_no")


def learn_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a foreign key classifier on the documented tables and score every inclusion dependency.

    Writes ``scores``, ``held_out_quality.json`` and, if both classes are present, ``model``: a ``PipelineModel`` that
    :func:`setwright.operators.key_model.score_inclusions` can use to score other export directories.
    """
    workspace = Workspace(spark, "learn_foreign_keys", output_dir)
    catalog = read_catalog(spark, data_dir)
    documented_tables = [
        table.name for table in catalog if table.declared_keys is not None
    ]
    features = key_model.build_inclusion_features(
        read_exports(spark, data_dir, catalog)
    )
    predictions, model = key_model.cross_fit(
        materialize(
            key_model.label_inclusions(
                features, documented_tables, declared_keys(catalog)
            )
        )
    )
    scores = workspace.write(
        "scores", predictions.select("dependent", "referenced", "is_declared", "score")
    )
    workspace.report("held_out_quality", **key_model.held_out_quality(scores))
    if model is not None:
        workspace.save("model", model.write())
    return scores
