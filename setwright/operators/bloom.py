"""Single-hash Bloom filters, stored as tables of their non-zero words.

A filter table has the filter's key columns, followed by ``word_idx``, ``word``, ``size_bits`` and ``hash_name``.
Storing filters as rows lets ordinary aggregations and joins build, merge and probe them at any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DataType, FractionalType, TimestampNTZType, TimestampType

from setwright.errors import InputError
from setwright.functions import binary, bits
from setwright.literals import create_local_dataframe
from setwright.operators.bitmaps import explode_positions
from setwright.skew import skew_join

# 20 MiB, expressed in bits.
DEFAULT_SIZE_BITS = 167_772_160

# Broadcast threshold. A filter of this size has at most 4,194,304 two-column rows, regardless of its element count.
BROADCAST_SIZE_BITS = 1 << 28

GROUP_FILTER_WORDS = 16

FILTER_SCHEMA = "word_idx bigint, word bigint, size_bits bigint, hash_name string"

# "fingerprint" applies to well-formed packed bit sets. The others hash any value cast to a string, so a filter built
# from one type can be probed with another. "sha256" uses the first 60 bits of the digest. It is slower than "xxhash64"
# but lets programs outside Spark probe the filter.
HASHES = {
    "fingerprint": binary.packed_fingerprint,
    "xxhash64": lambda value: f"xxhash64(string({value}))",
    "sha256": lambda value: binary.hex_to_long(f"left(sha2(string({value}), 256), 15)"),
}


def bucket_of(hash_code: str, size_bits: str | int) -> str:
    """Return a SQL expression that maps a hash code to its bit position in a filter."""
    return f"abs(bigint({hash_code}) % {size_bits})"


@dataclass(frozen=True)
class FilterSpec:
    """A filter's size and hash function, which must match for filters to be merged or compared."""

    size_bits: int = DEFAULT_SIZE_BITS
    hash_name: str = "xxhash64"

    def __post_init__(self) -> None:
        if self.size_bits <= 0 or self.hash_name not in HASHES:
            raise InputError(
                f"a filter needs a positive size and one of the hashes {sorted(HASHES)}, not {self}"
            )

    @classmethod
    def sized_for(
        cls,
        n_elements: int,
        bits_per_element: int,
        min_size_bits: int = DEFAULT_SIZE_BITS,
    ) -> "FilterSpec":
        """Return a spec whose false-positive rate stays below ``1 / bits_per_element``.

        Sizes are power-of-two multiples of ``min_size_bits``, so similarly sized inputs get filters that can be merged.
        """
        size_bits = min_size_bits
        while size_bits < n_elements * bits_per_element:
            size_bits *= 2
        return cls(size_bits)

    @classmethod
    def of(cls, filters: DataFrame) -> "FilterSpec":
        """Infer the spec from stored filters, which must all have the same size and hash function."""
        specs = filters.select("size_bits", "hash_name").distinct().take(2)
        if len(specs) > 1:
            raise InputError(
                f"filters differ in size or hash: {tuple(specs[0])} and {tuple(specs[1])}"
            )
        return cls(*specs[0]) if specs else cls()

    def require(self, filters: DataFrame) -> DataFrame:
        """Return ``filters`` unchanged, or raise ``InputError`` if any has a different size or hash function."""
        if mismatch := filters.filter(
            f"size_bits != {self.size_bits}L OR hash_name != '{self.hash_name}'"
        ).first():
            raise InputError(
                f"filters differ in size or hash: {(mismatch.size_bits, mismatch.hash_name)} is not {self}"
            )
        return filters

    def bucket(self, value: str) -> str:
        return bucket_of(HASHES[self.hash_name](value), self.size_bits)

    def label(self, words: DataFrame) -> DataFrame:
        return words.selectExpr(
            "*", f"{self.size_bits}L AS size_bits", f"'{self.hash_name}' AS hash_name"
        )


def with_bucket(rows: DataFrame, value: str, spec: FilterSpec) -> DataFrame:
    """Add each row's hash ``bucket``, dropping rows whose ``value`` is null."""
    bucket_expr = spec.bucket(
        _canonicalize(value, rows.selectExpr(value).schema[0].dataType)
    )
    # Declaring the bucket non-null keeps later joins from pushing down a null check that would hash everything twice.
    return rows.filter(f"{value} IS NOT NULL").selectExpr(
        "*", f"coalesce({bucket_expr}, 0) AS bucket"
    )


def _canonicalize(value: str, kind: DataType) -> str:
    """Normalize equal values of different types to the same string: 7.00 to 7, and a midnight timestamp to its date."""
    if isinstance(kind, FractionalType):
        bigint_expr = f"try_cast({value} AS bigint)"
        return f"IF({value} = {bigint_expr}, string({bigint_expr}), string(double({value})))"
    if isinstance(kind, TimestampType):
        raise InputError(
            f"the text of {value} depends on the session's time zone; filter by its unix_micros instead"
        )
    if isinstance(kind, TimestampNTZType):
        return f"IF({value} = date({value}), string(date({value})), string({value}))"
    return value


def build_filters(
    rows: DataFrame,
    value: str,
    spec: FilterSpec,
    keys: Sequence[str] = (),
    counted: bool = False,
) -> DataFrame:
    """Build one filter per ``keys`` over the ``value`` column. If ``counted``, include ``n_rows`` for each word."""
    agg_exprs = [
        f"bit_or({bits.bit_mask('bucket')}) AS word",
        *(["count(*) AS n_rows"] if counted else []),
    ]
    grouped = with_bucket(rows, value, spec).groupBy(
        *keys, expr(f"{bits.word_index('bucket')} AS word_idx")
    )
    return spec.label(grouped.agg(*map(expr, agg_exprs)))


def merge_filters(
    filters: DataFrame, keys: Sequence[str] = (), spec: FilterSpec | None = None
) -> DataFrame:
    """Merge filters with the same ``keys``. Incompatible filters are rejected; passing ``spec`` skips that check."""
    spec = spec or FilterSpec.of(filters)
    return spec.label(
        filters.groupBy(*keys, "word_idx").agg(expr("bit_or(word) AS word"))
    )


def build_group_filters(
    rows: DataFrame, value: str, spec: FilterSpec, keys: Sequence[str]
) -> DataFrame:
    """Return one row per ``keys`` with ``group_filter``, the group's filter folded into a small array of words."""
    slot_expr = f"{bits.word_index('bucket')} % {GROUP_FILTER_WORDS}"
    words = ", ".join(
        f"bit_or(IF(slot = {i}, bit, 0L))" for i in range(GROUP_FILTER_WORDS)
    )
    return (
        with_bucket(rows, value, spec)
        .selectExpr(*keys, f"{slot_expr} AS slot", f"{bits.bit_mask('bucket')} AS bit")
        .groupBy(*keys)
        .agg(expr(f"array({words}) AS group_filter"))
    )


def semi_join(
    rows: DataFrame,
    value: str,
    bloom_filter: DataFrame,
    spec: FilterSpec | None = None,
    per_group: bool = False,
) -> DataFrame:
    """Keep the rows whose ``value`` may be in a single filter, and add their ``bucket``. There are no false negatives.

    Filters up to ``BROADCAST_SIZE_BITS`` are broadcast to avoid shuffling the rows. Pass ``spec`` to skip reading it
    from the filter. With ``per_group``, each row must also pass its ``group_filter`` from :func:`build_group_filters`.
    """
    spec = spec or FilterSpec.of(bloom_filter)
    probes = with_bucket(rows, value, spec).selectExpr(
        "*", f"{bits.word_index('bucket')} AS _word_idx"
    )
    words = bloom_filter.selectExpr("word_idx AS _word_idx", "word AS _word")
    if spec.size_bits <= BROADCAST_SIZE_BITS:
        joined = probes.join(broadcast(words), "_word_idx")
    else:
        joined = skew_join(probes, words, ["_word_idx"])
    word_expr = (
        f"_word & group_filter[int(_word_idx % {GROUP_FILTER_WORDS})]"
        if per_group
        else "_word"
    )
    return joined.filter(bits.has_bit(word_expr, "bucket")).select(
        *rows.columns, "bucket"
    )


def prefilter(rows: DataFrame, value: str, members: DataFrame) -> DataFrame:
    """Keep rows whose ``value`` may be in the stored table ``members``, with a false-positive rate of at most 1/8.

    Uses a broadcast filter to avoid a shuffle, falling back to an exact semi-join if the filter would be too large.
    """
    spec = FilterSpec.sized_for(members.count(), bits_per_element=8)
    if spec.size_bits > BROADCAST_SIZE_BITS:
        return skew_join(rows, members.select(value), [value], "left_semi").select(
            *rows.columns
        )
    return semi_join(rows, value, build_filters(members, value, spec), spec).drop(
        "bucket"
    )


def explode_set_buckets(filters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each set ``bucket`` of each filter."""
    return explode_positions(filters, keys, "bucket")


def find_matching_filters(
    rows: DataFrame, value: str, filters: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Test every row against every filter, and return each row with the ``keys`` of the filters that may contain it.

    The test is an equi-join on the bucket, so a row is paired only with the filters it matches.
    """
    probes = with_bucket(rows, value, FilterSpec.of(filters))
    return probes.join(explode_set_buckets(filters, keys), "bucket").select(
        *rows.columns, *keys
    )


def flag_first_seen(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    start: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_new``: whether a row is the first, by ``order_cols``, to set its ``bucket`` in its key's filter.

    Filters are initialized from ``start``, or empty if it is omitted. ``order_cols`` must uniquely identify each row.
    The first row per bucket is found with a min aggregate and joined back on ``order_cols``, so a hot key is never
    concentrated in a single task.
    """
    first_rows = bucketed.groupBy(*keys, "bucket").agg(
        expr(f"min(struct({', '.join(order_cols)})) AS first")
    )
    if start is not None:
        first_rows = first_rows.join(
            explode_set_buckets(start, keys), [*keys, "bucket"], "left_anti"
        )
    flagged = bucketed.join(
        first_rows.selectExpr("first.*", "true AS is_new"), list(order_cols), "left"
    )
    return flagged.selectExpr(*bucketed.columns, "is_new IS NOT NULL AS is_new")


def estimate_cardinality(n_set: str, spec: FilterSpec) -> str:
    """Return a SQL expression that estimates a filter's distinct count from its ``n_set`` bits (linear counting)."""
    return f"bigint(round(-{spec.size_bits} * log1p(-least({n_set}, {spec.size_bits - 1}) / {spec.size_bits})))"


def measure_false_positives(elements: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Measure the false-positive count and rate of a filter built from the members, for each filter size.

    ``elements`` has one row per distinct element, with its hash ``code`` and an ``is_member`` flag.
    """
    sizes = sorted(set(sizes))
    counts_by_code = elements.groupBy("code").agg(
        expr("count_if(is_member) AS n_members"),
        expr("count_if(NOT is_member) AS n_outsiders"),
    )
    bucket_counts = (
        counts_by_code.selectExpr(
            "*",
            f"explode(array({', '.join(f'{size}L' for size in sizes)})) AS size_bits",
        )
        .groupBy("size_bits", expr(f"{bucket_of('code', 'size_bits')} AS bucket"))
        .agg(
            expr("sum(n_members) AS n_members"), expr("sum(n_outsiders) AS n_outsiders")
        )
        .drop("bucket")
    )
    placeholder_rows = [(size, 0, 0) for size in sizes]
    return (
        bucket_counts.union(
            create_local_dataframe(
                elements.sparkSession, placeholder_rows, bucket_counts.schema.toDDL()
            )
        )
        .groupBy("size_bits")
        .agg(
            expr("sum(n_members) AS n_members"),
            expr("count_if(n_members > 0) AS n_buckets"),
            expr("sum(n_outsiders) AS n_outsiders"),
            expr("sum(IF(n_members > 0, n_outsiders, 0)) AS n_false"),
        )
        .selectExpr("*", "try_divide(n_false, n_outsiders) AS false_rate")
    )
