"""Persistent bitmaps, updated incrementally from marks or change events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.concurrency import run_concurrently
from setwright.operators import bitmap_changes, bitmaps
from setwright.operators.bitmap_changes import CHANGE_VERSION, WHOLE_BITMAP
from setwright.operators.bitmaps import (
    BLOCK_OF_WORD,
    WORD_COLUMNS,
    WORD_KEY,
    WORD_SCHEMA,
)
from setwright.skew import skew_join
from setwright.sources.tables import SCHEMAS
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores.incremental import IncrementalTable, hash_bucket_expr

_BLOCK_KEY = ["bitmap_id", "block"]
_LOG_SCHEMA = f"{SCHEMAS['bit_changes']}, block bigint"
_CLOCK_SCHEMA = (
    "bitmap_id bigint, block bigint, latest struct<at: timestamp_ntz, id: bigint>"
)


def _merge_marked_words(words: DataFrame) -> DataFrame:
    return words.groupBy(*WORD_KEY).agg(
        expr("bit_or(word) AS word"), expr("max(last_marked) AS last_marked")
    )


class MarkedWordStore:
    """Maintains the ``words`` table for bitmaps whose bits are never cleared, tracking ``last_marked`` per word."""

    def __init__(self, workspace: Workspace, catalog: DataFrame):
        self._catalog = catalog
        self.table = IncrementalTable(
            workspace,
            "words",
            f"{WORD_SCHEMA}, last_marked timestamp_ntz",
            _merge_marked_words,
        )

    def load(self, label: str, marks: DataFrame) -> None:
        marked_bitmaps = bitmaps.build_from_marks(
            self._catalog, marks, aggregates=["max(marked_at) AS last_marked"]
        )
        self.table.merge(label, marked_bitmaps.words)


def _get_latest_words(words: DataFrame) -> DataFrame:
    latest = words.groupBy(*_BLOCK_KEY, "word_idx").agg(
        expr("max_by(word, version) AS word"), expr("max(version) AS version")
    )
    return latest.filter("word != 0")


class BitmapWordStore:
    """Maintains the ``words`` table for mutable bitmaps. Each increment contains the upserted words and a zero-valued
    tombstone for each deleted word."""

    def __init__(self, workspace: Workspace):
        schema = f"{WORD_SCHEMA}, block bigint, version int"
        self.table = IncrementalTable(
            workspace, "words", schema, _get_latest_words, hash_bucket_expr(*_BLOCK_KEY)
        )

    def read(self, blocks: DataFrame | None = None) -> DataFrame:
        """Return the current non-zero words, optionally filtered to the given (``bitmap_id``, ``block``) keys."""
        return self.table.read(blocks).select(*WORD_COLUMNS)

    def start_with(self, words: DataFrame) -> DataFrame:
        """Write the initial state unless an earlier run already did, and return the stored initial state."""
        return self._merge("start", words)

    def replace(self, label: str, stored_words: DataFrame, words: DataFrame) -> None:
        """Replace ``stored_words`` with ``words``, writing only the words that changed."""
        comparison = (
            stored_words.selectExpr(*WORD_KEY, "0L AS word", "word AS stored")
            .union(words.selectExpr(*WORD_COLUMNS, "0L AS stored"))
            .groupBy(*WORD_KEY)
            .agg(expr("bit_or(word) AS word"), expr("bit_or(stored) AS stored"))
        )
        self._merge(label, comparison.filter("word != stored"))

    def _merge(self, label: str, words: DataFrame) -> DataFrame:
        version = len(self.table.labels)
        return self.table.merge(
            label,
            words.selectExpr(
                *WORD_COLUMNS, f"{BLOCK_OF_WORD} AS block", f"{version} AS version"
            ),
        )


def _get_latest_timestamps(clocks: DataFrame) -> DataFrame:
    return clocks.groupBy(*_BLOCK_KEY).agg(expr("max(latest) AS latest"))


class MutableBitmapStore:
    """Maintains initially empty bitmaps from change events that may be late, duplicated or out of order.

    ``clocks`` tracks the latest change version per block. Newer changes are applied to the block's stored words. A
    late change can fall anywhere in the block's history, so that block alone is rebuilt by replaying the ``log`` table.
    """

    def __init__(self, workspace: Workspace, catalog: DataFrame):
        self._catalog = catalog
        self.log = IncrementalTable(
            workspace,
            "log",
            _LOG_SCHEMA,
            bitmap_changes.trim_log,
            hash_bucket_expr(*_BLOCK_KEY),
        )
        self._clocks = IncrementalTable(
            workspace,
            "clocks",
            _CLOCK_SCHEMA,
            _get_latest_timestamps,
            hash_bucket_expr("bitmap_id"),
        )
        self.words = BitmapWordStore(workspace)

    def load(self, label: str, changes: DataFrame) -> None:
        """Apply changes. Words are committed before the log and clocks, so a retried update sees both unchanged."""
        block_changes = materialize(
            bitmap_changes.split_into_blocks(
                bitmap_changes.get_effective_changes(self._catalog, changes)
            )
        )
        if label not in self.words.table.labels:
            self._update_words(label, block_changes)
        run_concurrently(
            changes.sparkSession,
            lambda: self.log.merge(label, block_changes),
            lambda: self._clocks.merge(
                label,
                _get_latest_timestamps(
                    block_changes.selectExpr("*", f"{CHANGE_VERSION} AS latest")
                ),
            ),
        )

    def _update_words(self, label: str, block_changes: DataFrame) -> None:
        blocks = materialize(self._touched_blocks(block_changes))
        stored_words = self.words.read(blocks.select(*_BLOCK_KEY))
        base_words = skew_join(
            stored_words.selectExpr("*", f"{BLOCK_OF_WORD} AS block"),
            blocks.filter("continues"),
            _BLOCK_KEY,
        )
        replayed = self.log.unfolded(blocks.filter("is_late").select(*_BLOCK_KEY))
        pending = skew_join(block_changes.union(replayed), blocks, _BLOCK_KEY).filter(
            f"cleared IS NULL OR {CHANGE_VERSION} > cleared"
        )
        self.words.replace(
            label,
            stored_words,
            bitmap_changes.apply_changes(
                base_words, pending.select(*block_changes.columns)
            ),
        )

    def _touched_blocks(self, block_changes: DataFrame) -> DataFrame:
        """Return the blocks affected by changes or a new ``clear_all``, with their bitmap's last ``cleared`` version.

        Each block resumes from its stored words (``continues``), needs a log replay (``is_late``), or starts empty.
        """
        clocks = self._clocks.unfolded(block_changes.select("bitmap_id").distinct())
        bitmap_window = "OVER (PARTITION BY bitmap_id)"
        return (
            clocks.unionByName(
                block_changes.selectExpr(*_BLOCK_KEY, f"{CHANGE_VERSION} AS new"),
                allowMissingColumns=True,
            )
            .groupBy(*_BLOCK_KEY)
            .agg(
                expr("max(latest) AS latest"),
                expr("min(new) AS first_new"),
                expr("max(new) AS last_new"),
            )
            .selectExpr(
                "*",
                f"max(IF(block = {WHOLE_BITMAP}, latest, NULL)) {bitmap_window} AS was_cleared",
                f"max(IF(block = {WHOLE_BITMAP}, greatest(latest, last_new), NULL)) {bitmap_window} AS cleared",
            )
            .filter(
                f"block != {WHOLE_BITMAP} AND (first_new IS NOT NULL OR NOT cleared <=> was_cleared)"
            )
            .selectExpr(
                "*",
                "latest IS NOT NULL AND (cleared IS NULL OR latest > cleared) AS has_history",
                "cleared <=> was_cleared AND first_new > latest AS is_in_order",
            )
            .selectExpr(
                *_BLOCK_KEY,
                "cleared",
                "has_history AND is_in_order AS continues",
                "has_history AND NOT is_in_order AS is_late",
            )
        )
