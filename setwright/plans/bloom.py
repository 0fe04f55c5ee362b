"""Jobs that build, merge, probe and export Bloom filters."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from setwright.concurrency import run_concurrently
from setwright.errors import VerificationError
from setwright.functions import binary, bits
from setwright.literals import create_local_dataframe, union_all
from setwright.operators import bitmap_packing, bitmaps, bloom
from setwright.operators.bloom import DEFAULT_SIZE_BITS, FilterSpec
from setwright.operators.chunks import CHUNK_BYTES
from setwright.skew import skew_join
from setwright.sources.increments import for_each_increment
from setwright.sources.tables import read_table
from setwright.storage.scratch import materialize, read_parquet
from setwright.storage.workspace import Workspace
from setwright.stores.filters import FEED_FILTER_SCHEMA, FeedFilterStore

PRIMARY_FEED = "feed_00"
UNKNOWN_FEED = "unknown"
AUDITED_SIZES = (1024, 16_384, 262_144, 4_194_304, DEFAULT_SIZE_BITS)
PERSISTED_SIZES = (8_388_608, 2_147_483_647)

# Limits false positives: a key lookup reads at most 1 in 512 of the months that do not contain the key.
SKIP_INDEX_BITS_PER_KEY = 512

WELL_FORMED = f"{binary.packed_validation_error('packed')} IS NULL"


def bit_set_filter_spec(size_bits: int) -> FilterSpec:
    """Return the spec for a Bloom filter over packed bit sets."""
    return FilterSpec(size_bits, "fingerprint")


def read_stored_filters(
    spark: SparkSession, paths: Sequence[str], spec: FilterSpec
) -> DataFrame:
    """Read the ``filters`` outputs of previous runs, rejecting any whose size or hash differs from ``spec``."""
    return spec.require(read_parquet(spark, FEED_FILTER_SCHEMA, *paths))


def _read_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packed_sets").filter(WELL_FORMED)


def bloom_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size_bits: int = DEFAULT_SIZE_BITS,
    start_from: Sequence[str] = (),
) -> DataFrame:
    """Write a Bloom filter of each feed's bit sets to ``filters`` and report the number of malformed sets skipped.

    Filters stored in the ``start_from`` directories are merged into the output.
    """
    workspace = Workspace(spark, "bloom_build", output_dir)
    spec = bit_set_filter_spec(size_bits)
    feed_filters = bloom.build_filters(
        _read_elements(spark, data_dir).fillna({"feed": UNKNOWN_FEED}),
        "packed",
        spec,
        ["feed"],
    )
    if start_from:
        feed_filters = bloom.merge_filters(
            feed_filters.union(read_stored_filters(spark, start_from, spec)),
            ["feed"],
            spec,
        )
    malformed_rows = read_table(spark, data_dir, "packed_sets").filter(
        f"NOT ({WELL_FORMED})"
    )
    filters, n_skipped = run_concurrently(
        spark, lambda: workspace.write("filters", feed_filters), malformed_rows.count
    )
    workspace.report("skipped", n_skipped=n_skipped)
    return filters.select("feed", "word_idx", "word")


def bloom_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size_bits: int = DEFAULT_SIZE_BITS,
) -> DataFrame:
    """Write ``daily_filters`` per feed and merge them across feeds into ``weekly_filters`` without rereading input."""
    workspace = Workspace(spark, "bloom_merge", output_dir)
    elements = _read_elements(spark, data_dir).selectExpr(
        "*", "date(seen_at) AS seen_on"
    )
    daily = workspace.write(
        "daily_filters",
        bloom.build_filters(
            elements, "packed", bit_set_filter_spec(size_bits), ["feed", "seen_on"]
        ),
    )
    weekly = bloom.merge_filters(
        daily.selectExpr("*", "trunc(seen_on, 'week') AS week_start"), ["week_start"]
    )
    return workspace.write("weekly_filters", weekly).select(
        "week_start", "word_idx", "word"
    )


def bloom_semi_join(
    spark: SparkSession,
    data_dir: str,
    feed: str = PRIMARY_FEED,
    size_bits: int = DEFAULT_SIZE_BITS,
    start_from: Sequence[str] = (),
) -> DataFrame:
    """Return the rows from other feeds whose element matches the Bloom filter of ``feed``.

    If ``start_from`` is given, probe the filters stored in those directories instead of building a new one.
    """
    elements = _read_elements(spark, data_dir)
    spec = bit_set_filter_spec(size_bits)
    is_member = col("feed").eqNullSafe(feed)
    if start_from:
        feed_filter = bloom.merge_filters(
            read_stored_filters(spark, start_from, spec).filter(is_member), spec=spec
        )
    else:
        feed_filter = bloom.build_filters(elements.filter(is_member), "packed", spec)
    return bloom.semi_join(
        elements.filter(~is_member), "packed", feed_filter, spec
    ).select("set_id", "feed", "bucket")


def bloom_first_seen(
    spark: SparkSession,
    data_dir: str,
    size_bits: int = DEFAULT_SIZE_BITS,
    start_from: Sequence[str] = (),
) -> DataFrame:
    """Flag whether each element is new to its feed's filter when elements are inserted in ``seen_at`` order.

    Filters are initialized from the ``start_from`` directories if given, and start empty otherwise.
    """
    elements = _read_elements(spark, data_dir).fillna({"feed": UNKNOWN_FEED})
    spec = bit_set_filter_spec(size_bits)
    bucketed = materialize(bloom.with_bucket(elements, "packed", spec).drop("packed"))
    initial_filters = (
        read_stored_filters(spark, start_from, spec) if start_from else None
    )
    flagged = bloom.flag_first_seen(
        bucketed, ["feed"], ["seen_at", "set_id"], initial_filters
    )
    return flagged.select("set_id", "feed", "bucket", "is_new")


def upsert_bloom_filters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = PERSISTED_SIZES,
) -> DataFrame:
    """Update the per-feed filters by running :func:`keep_filters` for each size in its own subdirectory."""
    workspace = Workspace(spark, "upsert_bloom_filters", output_dir)
    upsert_tasks = (
        partial(
            keep_filters,
            Workspace(spark, workspace.job, workspace.path(f"{size}-bits")),
            data_dir,
            size,
        )
        for size in sorted(set(sizes))
    )
    return union_all(run_concurrently(spark, *upsert_tasks))


def keep_filters(
    workspace: Workspace, data_dir: str, size_bits: int, start_from: Sequence[str] = ()
) -> DataFrame:
    """Merge the elements from new files and the filters in ``start_from`` into each feed's stored filter.

    Writes the updated filters to ``filters`` and their union to ``union``, then probes them with the input table.
    Returns one row per feed with its set-bit count, row count, number of rows that also match another feed's filter
    (``n_elsewhere``), and the set-bit count of the union.
    """
    spark = workspace.spark
    spec = bit_set_filter_spec(size_bits)
    store = FeedFilterStore(workspace, spec)
    if start_from:
        store.absorb(read_parquet(spark, FEED_FILTER_SCHEMA, *start_from))

    def load_increment(label: str, rows: DataFrame) -> None:
        store.load(label, rows.filter(WELL_FORMED).fillna({"feed": UNKNOWN_FEED}))

    for_each_increment(
        workspace,
        data_dir,
        "packed_sets",
        "seen_at",
        load_increment,
        store.table.labels,
    )
    filters = workspace.write("filters", store.table.read())
    union = workspace.write("union", bloom.merge_filters(filters, spec=spec))
    n_merged = union.selectExpr("coalesce(sum(bit_count(word)), 0)").first()[0]

    buckets = bloom.explode_set_buckets(filters, ["feed"])
    feeds_per_bucket = buckets.groupBy("bucket").agg(expr("count(*) AS n_feeds"))
    probes = bloom.with_bucket(
        _read_elements(spark, data_dir).fillna({"feed": UNKNOWN_FEED}), "packed", spec
    )
    probe_counts = (
        skew_join(
            probes.groupBy("feed", "bucket").count(), feeds_per_bucket, ["bucket"]
        )
        .groupBy("feed")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(n_feeds > 1, count, 0)) AS n_elsewhere"),
        )
    )
    return (
        buckets.groupBy(expr(f"{size_bits}L AS size_bits"), "feed")
        .agg(expr("count(*) AS n_set"), expr("sum(bucket) AS bucket_sum"))
        .join(probe_counts, "feed", "left")
        .fillna(0)
        .selectExpr("size_bits", "* EXCEPT (size_bits)", f"{n_merged}L AS n_merged")
    )


def bloom_size_audit(
    spark: SparkSession,
    data_dir: str,
    feed: str = PRIMARY_FEED,
    sizes: Sequence[int] = AUDITED_SIZES,
) -> DataFrame:
    """Measure the false-positive rate of one feed's filter at each size by probing it with other feeds' elements."""
    distinct_elements = (
        _read_elements(spark, data_dir)
        .groupBy(expr(f"{binary.canonicalize_packed('packed')} AS element"))
        .agg(bool_or(col("feed").eqNullSafe(feed)).alias("is_member"))
    )
    return bloom.measure_false_positives(
        distinct_elements.selectExpr(
            "is_member", f"{binary.packed_fingerprint('element')} AS code"
        ),
        sizes,
    )


def bloom_distinct_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``daily_filters`` per feed and estimate each feed's cumulative distinct count from their running union.

    Fingerprints of sparse bit sets collide far too often for counting, so these filters hash an element's bytes.
    """
    spec = FilterSpec.sized_for(
        read_table(spark, data_dir, "packed_sets").count(), bits_per_element=1
    )
    elements = (
        _read_elements(spark, data_dir)
        .fillna({"feed": UNKNOWN_FEED})
        .selectExpr(
            "feed",
            "date(seen_at) AS seen_on",
            f"{binary.canonicalize_packed('packed')} AS element",
        )
    )
    filters = bloom.build_filters(
        elements, "element", spec, ["feed", "seen_on"], counted=True
    )
    daily = Workspace(spark, "bloom_distinct_estimate", output_dir).write(
        "daily_filters", filters
    )
    return bitmaps.compute_daily_turnover(
        daily, ["feed"], "seen_on", "sum(n_rows) AS n_rows"
    ).selectExpr(
        "feed",
        "seen_on",
        "n_rows",
        f"{bloom.estimate_cardinality('n_total', spec)} AS estimate",
    )


def bloom_prefilter_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_priority: str = "1-URGENT",
    size_bits: int = DEFAULT_SIZE_BITS,
) -> DataFrame:
    """Write a ``filter`` of the orders with the given priority, and write matching line items to ``passing_rows``.

    Returns the number of matching rows per order key.
    """
    workspace = Workspace(spark, "bloom_prefilter_rows", output_dir)
    orders = read_table(spark, data_dir, "orders").filter(
        col("o_orderpriority") == order_priority
    )
    order_filter = workspace.write(
        "filter", bloom.build_filters(orders, "o_orderkey", FilterSpec(size_bits))
    )
    matching_rows = bloom.semi_join(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", order_filter
    ).drop("bucket")
    return (
        workspace.write("passing_rows", matching_rows)
        .groupBy("l_orderkey")
        .agg(expr("count(*) AS n_rows"))
    )


def bloom_skip_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``monthly_filters`` over shipped part keys and return the candidate ship months for each part."""
    shipments = (
        read_table(spark, data_dir, "lineitem")
        .filter("l_shipdate IS NOT NULL")
        .selectExpr(
            "l_partkey AS part", "trunc(date(l_shipdate), 'month') AS ship_month"
        )
    )
    spec = FilterSpec.sized_for(
        shipments.selectExpr("approx_count_distinct(part)").first()[0],
        SKIP_INDEX_BITS_PER_KEY,
    )
    workspace = Workspace(spark, "bloom_skip_index", output_dir)
    filters = workspace.write(
        "monthly_filters", bloom.build_filters(shipments, "part", spec, ["ship_month"])
    )
    parts = read_table(spark, data_dir, "part").select("p_partkey")
    return bloom.find_matching_filters(parts, "p_partkey", filters, ["ship_month"])


def ship_bloom_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size_bits: int = DEFAULT_SIZE_BITS,
) -> DataFrame:
    """Build one filter over all elements, serialize it to ``chunks``, and fail unless it round-trips exactly."""
    spec = bit_set_filter_spec(size_bits)
    bloom_filter = materialize(
        bloom.build_filters(_read_elements(spark, data_dir), "packed", spec)
    )
    catalog = bitmaps.with_word_count(
        create_local_dataframe(
            spark, [(0, spec.size_bits)], "bitmap_id bigint, capacity bigint"
        )
    )
    words = bloom_filter.selectExpr(
        "0L AS bitmap_id",
        f"{bits.word_count('size_bits')} AS n_words",
        "word_idx",
        "word",
    )
    packed = bitmap_packing.pack_into_chunks(
        bitmaps.Bitmaps(catalog, words), CHUNK_BYTES
    )
    chunks = Workspace(spark, "ship_bloom_filter", output_dir).write(
        "chunks", spec.label(packed)
    )
    if mismatch := bitmaps.diff_words(
        words, bitmap_packing.unpack_chunks(chunks, CHUNK_BYTES)
    ).first():
        raise VerificationError(
            f"the restored filter differs from the built one in word {mismatch.word_idx}"
        )
    return chunks.selectExpr(
        "seq", "length(chunk) AS n_bytes", "sha2(chunk, 256) AS chunk_digest"
    )
