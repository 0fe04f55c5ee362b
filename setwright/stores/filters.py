"""Persistent Bloom filters, updated incrementally across runs."""

from functools import partial

from pyspark.sql import DataFrame

from setwright.operators import bloom
from setwright.operators.bloom import FilterSpec
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable

FEED_FILTER_SCHEMA = f"feed string, {bloom.FILTER_SCHEMA}"


class FeedFilterStore:
    """Stores one Bloom filter per ``feed`` as a union of ``additions``. The first run fixes the size and hash function."""

    def __init__(self, workspace: Workspace, spec: FilterSpec):
        workspace.pin("filter_settings", [spec.size_bits, spec.hash_name])
        self._spec = spec
        merge_by_feed = partial(bloom.merge_filters, keys=["feed"], spec=spec)
        self.table = IncrementalTable(
            workspace, "additions", FEED_FILTER_SCHEMA, merge_by_feed
        )

    def load(self, label: str, elements: DataFrame) -> None:
        """Add each ``packed`` element to its feed's filter."""
        self.table.merge(
            label, bloom.build_filters(elements, "packed", self._spec, ["feed"])
        )

    def absorb(self, filters: DataFrame) -> None:
        """Merge filters from another run into this store."""
        self.table.merge(
            f"absorbed-{len(self.table.labels)}", self._spec.require(filters)
        )
