"""Streaming jobs that maintain bitmap indexes from bit marks and change events."""

from pyspark.sql import DataFrame, SparkSession

from setwright.operators.bitmaps import with_word_count
from setwright.sources.tables import read_table
from setwright.storage.workspace import Workspace
from setwright.stores.bitmaps import MutableBitmapStore, MarkedWordStore
from setwright.streaming.batches import for_each_batch


def stream_bitmap_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch of marks into ``words``, which also records when each word was last marked."""
    workspace = Workspace(spark, "stream_bitmap_build", output_dir)
    store = MarkedWordStore(
        workspace, with_word_count(read_table(spark, data_dir, "bitmaps"))
    )
    for_each_batch(workspace, data_dir, "bit_marks", store.load)
    return store.table.read()


def stream_bitmap_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply changes to ``words``, handling late, duplicate and out-of-order events. Bitmaps start empty."""
    workspace = Workspace(spark, "stream_bitmap_changes", output_dir)
    store = MutableBitmapStore(
        workspace, with_word_count(read_table(spark, data_dir, "bitmaps"))
    )
    for_each_batch(workspace, data_dir, "bit_changes", store.load)
    return store.words.read()
