"""DuckDB reference queries for the bitmap jobs, modelling each bitmap as a plain set of positions."""


def to_signed(value: str, width: int = 64) -> str:
    """Return SQL that reinterprets an unsigned integer as a signed (two's complement) integer."""
    return f"((({value})::HUGEINT + {2 ** (width - 1)}) % {2**width} - {2 ** (width - 1)})::BIGINT"


def word_agg_sql(pos: str = "pos", condition: str = "true") -> str:
    """Return SQL that aggregates the distinct positions within a word into its 64-bit value."""
    return to_signed(
        f"sum(CASE WHEN {condition} THEN 1::HUGEINT << ({pos} % 64) ELSE 0 END)"
    )


def fingerprint_sql(terms_xor: str) -> str:
    """Return SQL that computes the fingerprint from the XOR of all unsigned terms."""
    seeded_hash = f"xor(coalesce({terms_xor}, 0), 1234)"
    return to_signed(f"xor({seeded_hash} >> 32, {seeded_hash}) % {2**32}", 32)


PACKED_SETS = """
WITH counted AS (
    SELECT *, hex(packed) AS digits, ('0x' || left(hex(packed), 8))::BIGINT AS n_words
    FROM packed_sets WHERE octet_length(packed) >= 4
), intact AS MATERIALIZED (
    FROM counted WHERE octet_length(packed) >= 4 + 8 * n_words
), sets AS MATERIALIZED (
    SELECT set_id, feed, seen_at,
           list_transform(range(n_words), lambda i: ('0x' || substr(digits, 9 + 16 * i, 16))::UBIGINT) AS words
    FROM intact
)"""

_SPANS = "WITH RECURSIVE spans AS (SELECT *, (capacity + 63) // 64 * 64 AS span FROM bitmaps)"

_MARKED = f"""{_SPANS}, marks AS (
    FROM bit_marks JOIN spans USING (bitmap_id) WHERE pos >= 0 AND pos < span
), held AS MATERIALIZED (
    SELECT DISTINCT bitmap_id, family_id, span, pos FROM marks
), sizes AS (
    SELECT bitmap_id, count(*) AS n_set, max(pos) AS highest FROM held GROUP BY ALL
), words AS (
    SELECT bitmap_id, pos // 64 AS word_idx, {word_agg_sql()} AS word FROM held GROUP BY ALL
), shared AS (
    SELECT a.bitmap_id, b.bitmap_id AS other_id, count(*) AS n_shared
    FROM held a JOIN held b USING (family_id, span, pos) WHERE a.bitmap_id <> b.bitmap_id GROUP BY ALL
), pairs AS MATERIALIZED (
    SELECT shared.*, a.n_set, b.n_set AS other_n_set
    FROM shared JOIN sizes a USING (bitmap_id) JOIN sizes b ON b.bitmap_id = other_id
), free AS (
    SELECT bitmap_id, lag(pos, 1, -1) OVER (PARTITION BY bitmap_id ORDER BY pos) + 1 AS from_pos, pos AS to_pos
    FROM (SELECT bitmap_id, pos FROM held UNION ALL SELECT bitmap_id, span FROM spans) QUALIFY from_pos < to_pos
), probes AS (
    SELECT *, pos IS NOT NULL AND span IS NOT NULL AS is_answered FROM bit_probes LEFT JOIN spans USING (bitmap_id)
), changes AS (
    SELECT DISTINCT * FROM bit_changes JOIN spans USING (bitmap_id)
), steps AS MATERIALIZED (
    SELECT bitmap_id, pos, op, (changed_at, change_id) AS stamp
    FROM changes WHERE op IN ('set', 'clear', 'flip') AND pos >= 0 AND pos < span
    UNION ALL
    SELECT bitmap_id, unnest(range(pos, end_pos)), op, (changed_at, change_id)
    FROM changes WHERE op = 'set_range' AND pos >= 0 AND end_pos <= span
), clearings AS (
    SELECT bitmap_id, op, (changed_at, change_id) AS stamp FROM changes WHERE op = 'clear_all'
)"""

_REPLAY = """list_reduce(list(op ORDER BY stamp NULLS FIRST), lambda state, op:
    CASE WHEN op IN ('set', 'set_range') OR op = 'flip' AND state = 'off' THEN 'on' ELSE 'off' END, 'off') = 'on'"""


def _replayed_words_sql(initial_positions_sql: str) -> str:
    return f"""{_MARKED}, history AS (
    FROM steps UNION ALL SELECT bitmap_id, pos, 'set', NULL FROM ({initial_positions_sql})
), final AS (
    SELECT bitmap_id, pos
    FROM (FROM history UNION ALL BY NAME
          FROM (SELECT DISTINCT bitmap_id, pos FROM history) JOIN clearings USING (bitmap_id))
    GROUP BY bitmap_id, pos HAVING {_REPLAY}
)
SELECT bitmap_id, pos // 64 AS word_idx, {word_agg_sql()} AS word FROM final GROUP BY ALL"""


WORDS = f"{_MARKED} FROM words"

DATED_WORDS = f"""{_MARKED}
FROM words JOIN (SELECT bitmap_id, pos // 64 AS word_idx, max(marked_at) AS last_marked FROM marks GROUP BY ALL)
USING (bitmap_id, word_idx)"""

RANGE_WORDS = f"""{_MARKED}
SELECT bitmap_id, pos // 64 AS word_idx, {word_agg_sql()} AS word
FROM (SELECT DISTINCT bitmap_id, pos FROM steps WHERE op = 'set_range') GROUP BY ALL"""

STATISTICS = f"""{_MARKED}
SELECT bitmap_id, coalesce(n_set, 0) AS n_set, n_set IS NULL AS is_empty, coalesce(highest + 1, 0) AS logical_length,
       span // 64 AS n_words
FROM spans LEFT JOIN sizes USING (bitmap_id)"""

LOOKUPS = f"""{_MARKED}
SELECT probe_id, CASE WHEN pos >= 0 AND pos < probes.span THEN held.span IS NOT NULL END AS is_set
FROM probes LEFT JOIN held USING (bitmap_id, pos)"""

NEAREST_SET = f"""{_MARKED}
SELECT probe_id, CASE WHEN is_answered AND p.pos >= 0 THEN coalesce(ahead.pos, -1) END AS next_set,
       CASE WHEN is_answered THEN coalesce(behind.pos, -1) END AS previous_set
FROM probes p ASOF LEFT JOIN held ahead ON ahead.bitmap_id = p.bitmap_id AND ahead.pos >= p.pos
ASOF LEFT JOIN held behind ON behind.bitmap_id = p.bitmap_id AND behind.pos <= p.pos"""

NEAREST_CLEAR = f"""{_MARKED}
SELECT probe_id,
       CASE WHEN is_answered AND pos >= 0
            THEN CASE WHEN ahead.to_pos IS NULL THEN -1 ELSE greatest(ahead.from_pos, pos) END END AS next_clear,
       CASE WHEN NOT is_answered THEN NULL WHEN pos >= span THEN pos WHEN behind.to_pos IS NULL THEN -1
            ELSE least(behind.to_pos - 1, pos) END AS previous_clear
FROM probes p ASOF LEFT JOIN free ahead ON ahead.bitmap_id = p.bitmap_id AND ahead.to_pos > pos
ASOF LEFT JOIN free behind ON behind.bitmap_id = p.bitmap_id AND behind.from_pos <= pos"""

FREE_RANGES = f"{_MARKED} FROM free"

OVERLAPS = f"""{_MARKED}
SELECT bitmap_id AS left_id, other_id AS right_id, n_shared FROM pairs WHERE bitmap_id < other_id"""

CONTAINMENTS = f"""{_MARKED}
SELECT bitmap_id AS inner_id, other_id AS outer_id, other_n_set - n_set AS n_extra FROM pairs WHERE n_shared = n_set"""

MOST_SIMILAR = f"""{_MARKED}
SELECT bitmap_id, row_number() OVER (PARTITION BY bitmap_id ORDER BY similarity DESC, other_id)::INT AS match_rank,
       other_id, similarity
FROM (SELECT *, n_shared / (n_set + other_n_set - n_shared) AS similarity FROM pairs) QUALIFY match_rank <= 3"""

COMPONENTS = f"""{_MARKED}, reached AS (
    SELECT bitmap_id, bitmap_id AS origin FROM spans
    UNION
    SELECT other_id, origin FROM reached JOIN pairs USING (bitmap_id) WHERE origin < other_id
), members AS MATERIALIZED (
    SELECT bitmap_id, min(origin) AS component_id FROM reached GROUP BY ALL
)
FROM members JOIN (
    SELECT component_id, count(DISTINCT bitmap_id) AS component_size, count(DISTINCT pos) AS n_positions
    FROM members LEFT JOIN held USING (bitmap_id) GROUP BY ALL
) USING (component_id)"""

EQUAL_GROUPS = f"""{_MARKED}
SELECT bitmap_id, {fingerprint_sql("terms")}::INT AS fingerprint, min(bitmap_id) OVER same AS group_id,
       count(*) OVER same AS group_size
FROM spans
LEFT JOIN (SELECT bitmap_id, list(pos ORDER BY pos) AS content FROM held GROUP BY ALL) USING (bitmap_id)
LEFT JOIN (SELECT bitmap_id, bit_xor((word + {2**64}) * (word_idx + 1) % {2**64}) AS terms FROM words GROUP BY ALL)
USING (bitmap_id)
WINDOW same AS (PARTITION BY span, content)"""

COMBINATIONS = f"""{_MARKED}, sides AS (
    SELECT bitmap_id, pos, span IS NOT NULL AS a, op IS NOT NULL AS b
    FROM held FULL JOIN (SELECT DISTINCT bitmap_id, pos, op FROM steps WHERE op = 'set_range') USING (bitmap_id, pos)
)
SELECT bitmap_id, pos // 64 AS word_idx, {word_agg_sql(condition="a AND b")} AS and_word, {word_agg_sql()} AS or_word,
       {word_agg_sql(condition="a <> b")} AS xor_word, {word_agg_sql(condition="a AND NOT b")} AS and_not_word
FROM sides GROUP BY ALL"""

FAMILY_ROLLUP = f"""{_MARKED}, families AS (
    SELECT family_id, count(*) AS n_bitmaps, count(DISTINCT span) = 1 AS is_even
    FROM spans WHERE family_id IS NOT NULL GROUP BY ALL
)
SELECT family_id, n_bitmaps, CASE WHEN is_even THEN 'ok' ELSE 'size_mismatch' END AS status,
       CASE WHEN is_even THEN count(n) END AS n_any,
       CASE WHEN is_even THEN count(n) FILTER (n = n_bitmaps) END AS n_all,
       CASE WHEN is_even THEN count(n) FILTER (n % 2 = 1) END AS n_odd
FROM families LEFT JOIN (SELECT family_id, pos, count(*) AS n FROM held GROUP BY ALL) USING (family_id)
GROUP BY family_id, n_bitmaps, is_even"""

DAILY_TURNOVER = f"""{_MARKED}, slices AS (
    SELECT *, lag(marked_on) OVER (PARTITION BY bitmap_id, pos ORDER BY marked_on) AS marked_before
    FROM (SELECT DISTINCT bitmap_id, pos, marked_at::DATE AS marked_on FROM marks)
)
SELECT *, (sum(n_new) OVER (PARTITION BY bitmap_id ORDER BY marked_on))::BIGINT AS n_total
FROM (SELECT bitmap_id, marked_on, count(*) AS n_set, count(*) FILTER (marked_before = marked_on - 1) AS n_kept,
             count(*) FILTER (marked_before IS NULL) AS n_new
      FROM slices GROUP BY bitmap_id, marked_on)"""

CHANGED_WORDS = _replayed_words_sql("FROM held")

WORDS_FROM_CHANGES = _replayed_words_sql("FROM held WHERE false")

LOOKUPS_AS_OF = f"""{_MARKED}, answers AS (
    SELECT probe_id, {_REPLAY} AS answer
    FROM (FROM probes JOIN steps USING (bitmap_id, pos) UNION ALL BY NAME FROM probes JOIN clearings USING (bitmap_id))
    WHERE stamp[1] <= probed_at GROUP BY probe_id
)
SELECT probe_id, CASE WHEN pos >= 0 AND pos < span THEN coalesce(answer, false) END AS is_set
FROM probes LEFT JOIN answers USING (probe_id)"""

PACKED_VALUES = f"""{_MARKED}, bodies AS (
    SELECT bitmap_id, string_agg(lpad(hex(coalesce(word, 0)), 16, '0'), '' ORDER BY word_idx) AS digits
    FROM (SELECT bitmap_id, unnest(range(span // 64)) AS word_idx FROM spans)
    LEFT JOIN words USING (bitmap_id, word_idx)
    GROUP BY bitmap_id
)
SELECT bitmap_id, 4 + span // 8 AS n_bytes,
       sha256(unhex(lpad(hex(span // 64), 8, '0') || coalesce(digits, ''))) AS packed_digest,
       coalesce(n_set, 0) AS n_set
FROM spans LEFT JOIN bodies USING (bitmap_id) LEFT JOIN sizes USING (bitmap_id)"""

IMPORTED_WORDS = f"""{PACKED_SETS}
SELECT set_id, place - 1 AS word_idx, {to_signed("word")} AS word, n_words
FROM (SELECT set_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words)::INT AS n_words
      FROM sets)
WHERE word <> 0"""

DAILY_AUDIENCES = """
SELECT event_day, count(*) AS n_active,
       count(*) FILTER ('view' IN types AND 'purchase' IN types AND 'error' NOT IN types) AS n_clean_buyers,
       count(*) FILTER (('view' IN types) <> ('click' IN types)) AS n_view_xor_click
FROM (SELECT ts::DATE AS event_day, user_id, list(DISTINCT event_type) AS types
      FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL)
GROUP BY event_day"""
