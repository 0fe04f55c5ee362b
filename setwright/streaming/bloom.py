"""Approximate stream deduplication with a Bloom filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from setwright.operators.bloom import (
    DEFAULT_SIZE_BITS,
    explode_set_buckets,
    with_bucket,
)
from setwright.plans.bloom import WELL_FORMED, bit_set_filter_spec, read_stored_filters
from setwright.storage.workspace import Workspace
from setwright.streaming.batches import process_available_input, stream_table


def stream_bloom_first_seen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size_bits: int = DEFAULT_SIZE_BITS,
    start_from: Sequence[str] = (),
) -> DataFrame:
    """Append to ``kept`` each element whose bucket is not yet set in a Bloom filter shared by all feeds.

    The filter is held as streaming state: one key per set bucket, distributed across the cluster and bounded by the
    filter size. It is checkpointed with each batch, and the file sink commits each batch exactly once. Buckets set in
    the filters stored in the ``start_from`` directories are treated as already set.
    """
    workspace = Workspace(spark, "stream_bloom_first_seen", output_dir)
    spec = bit_set_filter_spec(size_bits)
    workspace.pin("size_bits", size_bits)
    elements = stream_table(workspace, data_dir, "packed_sets").filter(WELL_FORMED)
    deduped = with_bucket(elements, "packed", spec).dropDuplicates(["bucket"])
    if start_from:
        deduped = deduped.join(
            explode_set_buckets(read_stored_filters(spark, start_from, spec), []),
            "bucket",
            "left_anti",
        )
    process_available_input(
        workspace,
        deduped.writeStream.format("parquet").option("path", workspace.path("kept")),
    )
    return workspace.read("kept", "bucket bigint, set_id bigint")
