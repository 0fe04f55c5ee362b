"""Inclusion dependency discovery over a stream of export lines."""

from pyspark.sql import DataFrame, SparkSession

from setwright.operators.cells import unpivot_cells
from setwright.sources.exports import parse_lines, read_catalog
from setwright.storage.workspace import Workspace
from setwright.stores.attribute_sets import AttributeSetStore
from setwright.streaming.batches import for_each_batch

INCLUSIONS_SCHEMA = "dependent string, referenced string, n_values bigint"


def stream_discover_inds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current inclusion dependencies to ``inclusions`` after every batch of lines."""
    workspace = Workspace(spark, "stream_discover_inds", output_dir)
    catalog = read_catalog(spark, data_dir)
    store = AttributeSetStore(workspace)

    def load_batch(label: str, lines: DataFrame) -> None:
        inclusions = store.add(
            label, unpivot_cells(parse_lines(catalog, lines)).nulls_as_text()
        )
        workspace.write(
            "inclusions",
            inclusions.selectExpr("dependent", "referenced", "n_dependent AS n_values"),
        )

    for_each_batch(workspace, data_dir, "export_lines", load_batch)
    return workspace.read("inclusions", INCLUSIONS_SCHEMA)
