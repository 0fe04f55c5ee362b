"""DuckDB reference queries for the Bloom filter jobs. Each filter is modeled as a plain set of buckets."""

from setwright.plans.bitmaps_sql import PACKED_SETS, fingerprint_sql, word_agg_sql

_TERMS = f"list_aggregate(list_transform(words, lambda word, place: word::HUGEINT * place % {2**64}), 'bit_xor')"

_ELEMENTS = f"""{PACKED_SETS}, elements AS MATERIALIZED (
    SELECT *, abs({fingerprint_sql("terms")}) AS code, code % 167772160 AS bucket
    FROM (SELECT *, {_TERMS} AS terms FROM sets)
)"""

_WORDS = f"bucket // 64 AS word_idx, {word_agg_sql('bucket')} AS word"

FEED_FILTERS = f"""{_ELEMENTS}
SELECT feed, {_WORDS} FROM (SELECT DISTINCT coalesce(feed, 'unknown') AS feed, bucket FROM elements) GROUP BY ALL"""

WEEKLY_FILTERS = f"""{_ELEMENTS}
SELECT week_start, {_WORDS}
FROM (SELECT DISTINCT date_trunc('week', seen_at)::DATE AS week_start, bucket FROM elements) GROUP BY ALL"""

MAYBE_KNOWN = f"""{_ELEMENTS}
SELECT set_id, feed, bucket FROM elements
WHERE feed IS DISTINCT FROM 'feed_00' AND bucket IN (SELECT bucket FROM elements WHERE feed = 'feed_00')"""

FIRST_SEEN = f"""{_ELEMENTS}
SELECT set_id, coalesce(feed, 'unknown') AS feed, bucket,
       row_number() OVER (PARTITION BY coalesce(feed, 'unknown'), bucket ORDER BY seen_at, set_id) = 1 AS is_new
FROM elements"""

PERSISTED_FILTERS = f"""{_ELEMENTS}, placed AS (
    SELECT size_bits, coalesce(feed, 'unknown') AS feed, code % size_bits AS bit, count(*) AS n_rows
    FROM elements, (SELECT unnest([8388608, 2147483647])::BIGINT AS size_bits) GROUP BY ALL
)
SELECT size_bits, feed, count(*) AS n_set, sum(bit)::BIGINT AS bucket_sum, sum(n_rows)::BIGINT AS n_rows,
       sum(n_rows * (n_feeds > 1)::INT)::BIGINT AS n_elsewhere, max(n_merged) AS n_merged
FROM (SELECT *, count(*) OVER (PARTITION BY size_bits, bit) AS n_feeds,
             count(DISTINCT bit) OVER (PARTITION BY size_bits) AS n_merged FROM placed)
GROUP BY size_bits, feed"""

SIZE_AUDIT = f"""{_ELEMENTS}, tested AS (
    SELECT size_bits, is_member, code % size_bits AS bit,
           bool_or(is_member) OVER (PARTITION BY size_bits, code % size_bits) AS passes
    FROM (SELECT unnest([1024, 16384, 262144, 4194304, 167772160])::BIGINT AS size_bits)
    LEFT JOIN (SELECT code, bool_or(feed IS NOT DISTINCT FROM 'feed_00') AS is_member
               FROM elements GROUP BY words, code) ON true
)
SELECT size_bits, count(*) FILTER (is_member) AS n_members, count(DISTINCT bit) FILTER (is_member) AS n_buckets,
       count(*) FILTER (NOT is_member) AS n_outsiders, count(*) FILTER (passes AND NOT is_member) AS n_false,
       n_false / nullif(n_outsiders, 0) AS false_rate
FROM tested GROUP BY size_bits"""

EXACT_RUNNING_DISTINCT = f"""{PACKED_SETS}, arrivals AS (
    SELECT coalesce(feed, 'unknown') AS feed, seen_at::DATE AS seen_on,
           row_number() OVER (PARTITION BY coalesce(feed, 'unknown'), words ORDER BY seen_at) = 1 AS is_first
    FROM sets
)
SELECT feed, seen_on, count(*) AS n_rows,
       (sum(count(*) FILTER (is_first)) OVER (PARTITION BY feed ORDER BY seen_on))::BIGINT AS n_distinct
FROM arrivals GROUP BY feed, seen_on"""

SHIPPED_CHUNKS = f"""{_ELEMENTS}, words AS (
    SELECT {_WORDS} FROM (SELECT DISTINCT bucket FROM elements) GROUP BY ALL
), halves AS (
    SELECT 0 AS place, lpad(hex(2621440), 8, '0') AS digits
    UNION ALL
    SELECT place + 1, substr(lpad(hex(coalesce(word, 0)), 16, '0'), place % 2 * 8 + 1, 8)
    FROM range(2 * 2621440) numbers(place) LEFT JOIN words ON word_idx = place // 2
)
SELECT (place // 2506)::INT AS seq, (4 * count(*))::INT AS n_bytes,
       sha256(unhex(string_agg(digits, '' ORDER BY place))) AS chunk_digest
FROM halves GROUP BY 1"""
