"""Bitmap index jobs. Unless stated otherwise, bitmaps are built from the positions in ``bit_marks``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from setwright.concurrency import run_concurrently
from setwright.errors import VerificationError
from setwright.functions import binary, symbols
from setwright.operators import (
    bitmap_changes,
    bitmap_history,
    bitmap_packing,
    bitmap_pairs,
    bitmap_search,
    bitmaps,
)
from setwright.operators.bitmaps import WORD_COLUMNS, Bitmaps
from setwright.sources.tables import read_table
from setwright.storage.scratch import materialize
from setwright.storage.workspace import Workspace
from setwright.stores.bitmaps import BitmapWordStore

NUM_SIMILAR_BITMAPS = 3


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitmaps.with_word_count(read_table(spark, data_dir, "bitmaps"))


def _read_marked_bitmaps(spark: SparkSession, data_dir: str) -> Bitmaps:
    return bitmaps.build_from_marks(
        _catalog(spark, data_dir), read_table(spark, data_dir, "bit_marks")
    )


def _read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bit_changes").filter("op = 'set_range'")


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bit_probes")


def bitmap_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the index to ``words`` and ``catalog``, and rejected marks to ``quarantine``."""
    workspace = Workspace(spark, "bitmap_build", output_dir)
    catalog = _catalog(spark, data_dir)
    marks = read_table(spark, data_dir, "bit_marks")
    words, *_ = run_concurrently(
        spark,
        lambda: workspace.write(
            "words", bitmaps.build_from_marks(catalog, marks).words
        ),
        lambda: workspace.write("catalog", catalog),
        lambda: workspace.write(
            "quarantine", bitmaps.get_rejected_marks(catalog, marks)
        ),
    )
    return words.select(*WORD_COLUMNS)


def bitmap_build_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build bitmaps from the ranges in the change log, writing rejected ranges to ``quarantine``."""
    catalog = _catalog(spark, data_dir)
    ranges = _read_ranges(spark, data_dir)
    workspace = Workspace(spark, "bitmap_build_ranges", output_dir)
    workspace.write("quarantine", bitmap_changes.get_rejected_changes(catalog, ranges))
    return bitmaps.words_from_ranges(
        bitmap_changes.get_effective_changes(catalog, ranges)
    )


def bitmap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bitmap's cardinality, empty flag, logical length and word count."""
    return bitmaps.compute_statistics(_read_marked_bitmaps(spark, data_dir))


def bitmap_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each probe, whether its bit is set."""
    return bitmap_search.look_up_bits(
        _read_marked_bitmaps(spark, data_dir), _read_probes(spark, data_dir)
    ).select("probe_id", "is_set")


def bitmap_nearest_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the next and previous set bit for each probe."""
    results = bitmap_search.find_nearest_set_bits(
        _read_marked_bitmaps(spark, data_dir), _read_probes(spark, data_dir)
    )
    return results.select("probe_id", "next_set", "previous_set")


def bitmap_nearest_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the next and previous clear bit for each probe."""
    results = bitmap_search.find_nearest_clear_bits(
        _read_marked_bitmaps(spark, data_dir), _read_probes(spark, data_dir)
    )
    return results.select("probe_id", "next_clear", "previous_clear")


def bitmap_free_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bitmap's runs of clear bits as half-open intervals."""
    return bitmap_search.find_free_ranges(_read_marked_bitmaps(spark, data_dir))


def bitmap_overlap_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return overlapping bitmap pairs in each family, writing families with mismatched sizes to ``mixed_families``."""
    index = _read_marked_bitmaps(spark, data_dir)
    workspace = Workspace(spark, "bitmap_overlap_join", output_dir)
    mixed_families = bitmaps.summarize_families(index.catalog).filter(
        "fewest_words != most_words"
    )
    pairs, _ = run_concurrently(
        spark,
        lambda: bitmap_pairs.find_overlaps(index),
        lambda: workspace.write("mixed_families", mixed_families),
    )
    return pairs


def bitmap_containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bitmap pairs in each family where one is a subset of the other."""
    return bitmap_pairs.find_containments(_read_marked_bitmaps(spark, data_dir))


def bitmap_most_similar(
    spark: SparkSession, data_dir: str, count: int = NUM_SIMILAR_BITMAPS
) -> DataFrame:
    """Return each bitmap's top ``count`` matches within its family by Jaccard similarity."""
    return bitmap_pairs.find_most_similar(_read_marked_bitmaps(spark, data_dir), count)


def bitmap_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the bitmap overlap graph."""
    return bitmap_pairs.find_overlap_components(_read_marked_bitmaps(spark, data_dir))


def bitmap_equal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bitmap's fingerprint and its group of identical bitmaps."""
    return bitmaps.group_equal_bitmaps(_read_marked_bitmaps(spark, data_dir))


def bitmap_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AND, OR, XOR and AND-NOT of each bitmap's marks (left operand) and ranges (right operand)."""
    index = _read_marked_bitmaps(spark, data_dir)
    range_words = bitmaps.words_from_ranges(
        bitmap_changes.get_effective_changes(
            index.catalog, _read_ranges(spark, data_dir)
        )
    )
    return bitmaps.combine_bitmaps(
        index, Bitmaps(index.catalog, range_words.join(index.catalog, "bitmap_id"))
    )


def bitmap_family_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the OR, AND and XOR of each family of equal-sized bitmaps to ``folded_words``, and count their set bits."""
    index = _read_marked_bitmaps(spark, data_dir)
    family_words = Workspace(spark, "bitmap_family_rollup", output_dir).write(
        "folded_words", bitmaps.aggregate_families(index)
    )
    count_columns = {"n_any": "or_word", "n_all": "and_word", "n_odd": "xor_word"}
    totals = family_words.groupBy("family_id").agg(
        *(
            expr(f"sum(bit_count({word})) AS {name}")
            for name, word in count_columns.items()
        )
    )
    return (
        bitmaps.summarize_families(index.catalog)
        .join(totals, "family_id", "left")
        .selectExpr(
            "family_id",
            "n_bitmaps",
            "IF(fewest_words = most_words, 'ok', 'size_mismatch') AS status",
            *(
                f"IF(fewest_words = most_words, coalesce({name}, 0), NULL) AS {name}"
                for name in count_columns
            ),
        )
    )


def bitmap_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions per bitmap and day: set, retained from the previous day, first seen, and cumulative."""
    marks = read_table(spark, data_dir, "bit_marks").selectExpr(
        "*", "date(marked_at) AS marked_on"
    )
    daily_bitmaps = bitmaps.build_from_marks(
        _catalog(spark, data_dir), marks, per=["marked_on"]
    )
    return bitmaps.compute_daily_turnover(
        daily_bitmaps.words, ["bitmap_id"], "marked_on"
    )


def bitmap_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the bitmaps in ``words`` and merge the change log into them, writing rejected changes to ``quarantine``.

    The log is always replayed on the initial snapshot, and only words that differ from the current state are merged.
    Reruns are therefore idempotent: no change is applied twice, and only new changes affect the result.
    """
    workspace = Workspace(spark, "bitmap_apply_changes", output_dir)
    index = _read_marked_bitmaps(spark, data_dir)
    changes = read_table(spark, data_dir, "bit_changes")
    store = BitmapWordStore(workspace)
    initial_words, _ = run_concurrently(
        spark,
        lambda: store.start_with(index.words),
        lambda: workspace.write(
            "quarantine", bitmap_changes.get_rejected_changes(index.catalog, changes)
        ),
    )
    updated = bitmap_changes.apply_changes(
        initial_words, bitmap_changes.get_effective_changes(index.catalog, changes)
    )
    store.replace(f"changes-{len(store.table.labels)}", store.read(), updated)
    return store.read()


def bitmap_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's bit value as of the probe timestamp, based only on the change log."""
    catalog = _catalog(spark, data_dir)
    changes = bitmap_changes.get_effective_changes(
        catalog, read_table(spark, data_dir, "bit_changes")
    )
    return bitmap_history.look_up_as_of(
        catalog, changes, _read_probes(spark, data_dir)
    ).select("probe_id", "is_set")


def bitmap_pack_unpack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize each bitmap to one binary value in ``packed``, and fail if the round trip changes any bit."""
    index = _read_marked_bitmaps(spark, data_dir)
    source = Bitmaps(index.catalog, materialize(index.words))
    packed = Workspace(spark, "bitmap_pack_unpack", output_dir).write(
        "packed", bitmap_packing.pack(source)
    )
    unpacked = materialize(bitmap_packing.unpack(packed))
    if mismatch := bitmaps.diff_words(source.words, unpacked).first():
        raise VerificationError(
            f"bitmap {mismatch.bitmap_id} was imported with a different word {mismatch.word_idx}"
        )
    cardinalities = unpacked.groupBy("bitmap_id").agg(
        expr("sum(bit_count(word)) AS n_set")
    )
    summary = packed.selectExpr(
        "bitmap_id",
        "bigint(length(packed)) AS n_bytes",
        f"{symbols.digest('packed')} AS packed_digest",
    )
    return summary.join(cardinalities, "bitmap_id", "left").fillna(0, ["n_set"])


def bitmap_import_packed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import packed bit sets into ``words`` and ``catalog``, writing malformed values to ``quarantine``."""
    workspace = Workspace(spark, "bitmap_import_packed", output_dir)
    validated = read_table(spark, data_dir, "packed_sets").selectExpr(
        "*", f"{binary.packed_validation_error('packed')} AS reason"
    )
    valid = validated.filter("reason IS NULL").selectExpr(
        "set_id", f"int({binary.declared_word_count('packed')}) AS n_words", "packed"
    )
    words, *_ = run_concurrently(
        spark,
        lambda: workspace.write(
            "words",
            bitmap_packing.unpack(valid).select(
                "set_id", "word_idx", "word", "n_words"
            ),
        ),
        lambda: workspace.write("catalog", valid.drop("packed")),
        lambda: workspace.write("quarantine", validated.filter("reason IS NOT NULL")),
    )
    return words


def bitmap_index_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a bitmap of users per day and event type to ``audiences``, and compute daily metrics from it alone."""
    events = (
        read_table(spark, data_dir, "events")
        .selectExpr("date(ts) AS event_day", "event_type", "user_id")
        .dropna()
    )
    workspace = Workspace(spark, "bitmap_index_query", output_dir)
    audiences = workspace.write(
        "audiences",
        bitmaps.aggregate_positions(events, ["event_day", "event_type"], "user_id"),
    )
    event_type_aggs = (
        f"bit_or(IF(event_type = '{name}', word, 0)) AS {name}"
        for name in ("view", "click", "purchase", "error")
    )
    return (
        audiences.groupBy("event_day", "word_idx")
        .agg(expr("bit_or(word) AS active"), *map(expr, event_type_aggs))
        .groupBy("event_day")
        .agg(
            expr("sum(bit_count(active)) AS n_active"),
            expr("sum(bit_count(view & purchase & ~error)) AS n_clean_buyers"),
            expr("sum(bit_count(view ^ click)) AS n_view_xor_click"),
        )
    )
