"""A Parquet table that is updated incrementally using merge-on-read."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from setwright.literals import create_local_dataframe
from setwright.operators import bloom
from setwright.skew import skew_join
from setwright.storage.files import literal_path
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace, parquet_writer

FEWEST_TO_COMPACT = 4

# Below this size, a full scan is faster than computing a data-skipping filter for a key lookup.
PREFILTER_FROM_BYTES = 32 << 20

# A row group is the smallest unit that a key lookup reads.
ROW_GROUP_BYTES = 2 << 20

_MAX_LISTED_BUCKETS = 20_000
_SNAPSHOT = "snapshot"


def near(id_column: str) -> str:
    """Return a range bucket expression for mostly sequential ids, where the ids in a batch are close together."""
    return f"shiftright({id_column}, 8)"


def hash_bucket_expr(*columns: str) -> str:
    """Return an expression that hashes unordered keys into 65,536 buckets."""
    return f"shiftright(xxhash64({', '.join(columns)}), 48)"


class _Commit(NamedTuple):
    label: str
    path: str


class IncrementalTable:
    """A merge-on-read table that combines increments with ``fold``, or is append-only if there is no ``fold``.

    ``fold`` reduces all rows for a key to its current row, or to no row to delete the key. A merge writes only the
    increment, to a new numbered directory, and readers apply ``fold`` to the rows they need. Once newer commits reach
    the size of an older one, they are compacted with it into a snapshot, so readers open O(log n) directories.

    For key lookups, set ``locality`` to a bucket expression over the key. Rows are sorted by it into Parquet row
    groups, so a lookup skips row groups that contain none of its keys. Rows are never sorted or rewritten in a table
    without a ``fold`` if it has no ``locality`` or its input is already ``clustered``.

    A commit is visible only after Spark writes its ``_SUCCESS`` marker. Merges are therefore atomic, and retrying
    with the same label is a no-op. Concurrent writers are not supported.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        locality: str | None = None,
        clustered: bool = False,
        folder_by: str | None = None,
    ):
        self._spark = workspace.spark
        self._folder_bytes = cache(workspace.files.size)
        self.path = workspace.path(name)
        self._schema = schema
        self._fold = fold
        self._locality = locality
        self._is_sorted = locality is not None and not clustered
        self._folder_by = folder_by
        self._empty = create_local_dataframe(self._spark, [], schema)
        paths = [
            marker.removesuffix("/_SUCCESS")
            for marker in workspace.files.matching(self.path, "*/_SUCCESS")
        ]
        self._commits = [
            _Commit(path.rsplit("/", 1)[1].partition("-")[2], path) for path in paths
        ]
        prefixes = [
            entry.name.partition("-")[0] for entry in workspace.files.entries(self.path)
        ]
        self._next_number = max(
            (int(prefix) + 1 for prefix in prefixes if prefix.isdigit()), default=0
        )

    @property
    def labels(self) -> list[str]:
        """The labels of all increments merged so far, oldest first."""
        return [
            commit.label
            for commit in self._commits
            if not commit.label.startswith(_SNAPSHOT)
        ]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by distinct ``keys``. Later merges don't affect the result."""
        df = self.unfolded(keys)
        is_compacted = all(commit.label == _SNAPSHOT for commit in self._live())
        return df if self._fold is None or is_compacted else self._fold(df)

    def unfolded(self, keys: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but skip ``fold``, for callers whose next transformation has the same effect."""
        return self._matching(self._live(), keys)

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys`` are not in the table (an anti join).

        For a large table, matching keys are looked up first. There are usually few, so wide rows avoid a shuffle.
        """
        if not self._commits:
            return rows
        if self._bytes(self._live()) < PREFILTER_FROM_BYTES:
            existing_keys = self.read().select(*keys)
        else:
            existing_keys = materialize(
                self.read(rows.select(*keys).distinct()).select(*keys)
            )
        return skew_join(rows, existing_keys, keys, "left_anti").select(*rows.columns)

    def increments(self, *labels: str, keys: DataFrame | None = None) -> DataFrame:
        """Return the given increments as stored, optionally filtered by distinct ``keys``."""
        return self._matching(
            [commit for commit in self._commits if commit.label in labels], keys
        )

    def merge(self, label: str, rows: DataFrame) -> DataFrame:
        """Merge an increment unless its label is already committed. Return the stored increment."""
        if label not in self.labels:
            self._commit(label, rows)
            if self._fold or self._is_sorted:
                self._compact()
        return self.increments(label)

    def _matching(self, commits: list[_Commit], keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return self._scan(commits)
        should_prefilter = (
            self._locality and self._bytes(commits) >= PREFILTER_FROM_BYTES
        )
        df = (
            self._likely_rows(commits, keys)
            if should_prefilter
            else self._scan(commits)
        )
        return skew_join(df, keys, keys.columns, "left_semi").select(
            *self._empty.columns
        )

    def _likely_rows(self, commits: list[_Commit], keys: DataFrame) -> DataFrame:
        """Scan the buckets for ``keys``. With too many for an IN list, use a range scan and a Bloom filter."""
        buckets = (
            keys.to(self._empty.select(*keys.columns).schema)
            .selectExpr(f"{self._locality} AS place")
            .dropna()
        )
        bucket_ids = [
            str(row.place) for row in buckets.distinct().take(_MAX_LISTED_BUCKETS + 1)
        ]
        if len(bucket_ids) <= _MAX_LISTED_BUCKETS:
            return self._scan(
                commits if bucket_ids else [], f"_place IN ({', '.join(bucket_ids)})"
            )
        min_bucket, max_bucket = buckets.selectExpr("min(place)", "max(place)").first()
        key_expr = f"struct({', '.join(keys.columns)})"
        spec = bloom.FilterSpec(bloom.BROADCAST_SIZE_BITS)
        in_range = self._scan(commits, f"_place BETWEEN {min_bucket} AND {max_bucket}")
        return bloom.semi_join(
            in_range, key_expr, bloom.build_filters(keys, key_expr, spec), spec
        )

    def _live(self) -> list[_Commit]:
        """Return active commits. ``snapshot`` supersedes all earlier ones, ``snapshot-2`` all but the oldest two."""
        active: list[_Commit] = []
        for commit in self._commits:
            if commit.label.startswith(_SNAPSHOT):
                del active[int(commit.label.partition("-")[2] or 0) :]
            active.append(commit)
        return active

    def _compact(self) -> None:
        active = self._live()
        for n_retained in range(len(active) - FEWEST_TO_COMPACT + 1):
            oldest, *newer = active[n_retained:]
            if self._bytes(newer) >= self._bytes([oldest]):
                # Applying the fold drops tombstones, which is safe only if no older commit remains.
                df = self._scan([oldest, *newer]) if n_retained else self.read()
                self._commit(
                    f"{_SNAPSHOT}-{n_retained}" if n_retained else _SNAPSHOT, df
                )
                return

    def _bytes(self, commits: list[_Commit]) -> int:
        return sum(self._folder_bytes(commit.path) for commit in commits)

    def _commit(self, label: str, rows: DataFrame) -> None:
        path = f"{self.path}/{self._next_number:09d}-{label}"
        self._next_number += 1
        rows = rows.to(self._empty.schema)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self._locality:
            rows = rows.selectExpr("*", f"bigint({self._locality}) AS _place")
            rows = (
                rows.hint("rebalance", "_place").sortWithinPartitions("_place")
                if self._is_sorted
                else rows
            )
            options["parquet.block.size"] = ROW_GROUP_BYTES
        parquet_writer(rows, self._folder_by).options(**options).save(path)
        self._commits.append(_Commit(label, path))

    def _scan(self, commits: list[_Commit], places: str | None = None) -> DataFrame:
        if not commits:
            return self._empty
        reader = self._spark.read.schema(
            f"{self._schema}, _place bigint" if places else self._schema
        )
        df = reader.parquet(
            *(literal_path(commit.path) for commit in commits), recursiveFileLookup=True
        )
        return df.filter(places).drop("_place") if places else df
