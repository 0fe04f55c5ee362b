"""DuckDB reference queries for the puzzle record jobs, using brute-force search."""

from setwright.plans.keyspaces_sql import is_alphabet, permutations_cte, words

_HINTS = f"""
WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, coalesce(len(list_filter(hints, lambda hint: hint <> '')), 0)::INT AS n_hints,
           coalesce({is_alphabet("alphabet")}, false) AS has_alphabet
    FROM (SELECT DISTINCT * FROM hint_records)
), flat AS (
    FROM (SELECT record_id, issued_at, alphabet, generate_subscripts(hints, 1)::INT AS hint_no,
                 unnest(hints) AS hint_digest FROM records)
    WHERE hint_digest <> ''
), subsets AS MATERIALIZED (
    SELECT *, replace(alphabet, omitted, '') AS kept_symbols
    FROM (SELECT DISTINCT alphabet, unnest(string_split(alphabet, '')) AS omitted
          FROM records WHERE has_alphabet AND length(alphabet) BETWEEN 2 AND 11)
), {permutations_cte("SELECT kept_symbols AS symbols FROM subsets")}, possible AS (
    SELECT subsets.*, candidate AS hint_text, sha256(candidate) AS hint_digest
    FROM subsets JOIN orderings ON symbols = kept_symbols
), attached AS (
    FROM flat LEFT JOIN possible USING (alphabet, hint_digest)
), verdicts AS (
    SELECT record_id, issued_at, count(omitted) AS n_resolved, string_agg(omitted, '') AS ruled_out
    FROM attached GROUP BY ALL
), narrowed AS MATERIALIZED (
    SELECT records.*, (n_hints - coalesce(n_resolved, 0))::INT AS n_unresolved,
           translate(alphabet, coalesce(ruled_out, ''), '') AS residual, translate(alphabet, residual, '') AS excluded,
           has_alphabet AND length(alphabet) <= 11 AS is_usable,
           (has_alphabet AND word_length >= 0 AND digest IS NOT NULL) IS TRUE AS is_valid,
           pow(length(residual), least(greatest(word_length, 0), 30)) AS n_words
    FROM records LEFT JOIN verdicts USING (record_id, issued_at)
)"""


def _searched_cte(condition: str) -> str:
    """Build the ``searched`` CTE: all records, with ``plaintext`` set for solvable ones that match ``condition``."""
    search_predicate = f"is_valid AND is_usable AND n_words <= 40000000 AND {condition}"
    return f"""{_HINTS}, {words(f"SELECT residual AS symbols, word_length FROM narrowed WHERE {search_predicate}")},
searched AS (
    SELECT n.*, CASE WHEN {search_predicate} THEN candidate END AS plaintext
    FROM narrowed n
    LEFT JOIN words w ON symbols = residual AND w.word_length = n.word_length AND sha256(candidate) = digest
)"""


_RESULTS = f"""{_searched_cte("n_unresolved = 0")}, results AS MATERIALIZED (
    SELECT *, CASE WHEN NOT is_valid THEN 'invalid' WHEN NOT is_usable THEN 'too_large'
                   WHEN n_unresolved > 0 THEN 'unresolved_hints' WHEN n_words > 40000000 THEN 'too_large'
                   WHEN plaintext IS NOT NULL THEN 'solved' ELSE 'not_found' END AS status
    FROM searched
)"""

RESULTS = f"{_RESULTS} SELECT record_id, issued_at, holder, digest, status, plaintext FROM results"

OUTCOMES = f"{_RESULTS} SELECT record_id, issued_at, status, plaintext FROM results"

LATEST_OUTCOMES = (
    f"{OUTCOMES} QUALIFY issued_at = max(issued_at) OVER (PARTITION BY record_id)"
)

SOLVED_RECORDS = f"""{_RESULTS}
SELECT record_id, issued_at, holder, digest, plaintext FROM results WHERE status = 'solved'"""

PENDING_RECORDS = f"""{_RESULTS}
SELECT record_id, issued_at, digest, status
FROM results ANTI JOIN (FROM results WHERE status = 'solved') USING (digest)"""

SUMMARY = f"""{_RESULTS}
SELECT coalesce(alphabet, '') AS alphabet, status, count(*) AS n_records, count(DISTINCT digest) AS n_digests,
       sum(CASE WHEN status IN ('solved', 'not_found') THEN n_words ELSE 0 END)::BIGINT AS n_candidates
FROM results GROUP BY 1, 2"""

FALLBACK_SEARCH = f"""{_searched_cte("n_unresolved > 0")}
SELECT record_id, issued_at, n_unresolved, residual,
       CASE WHEN n_words > 40000000 THEN 'too_large'
            WHEN plaintext IS NULL THEN 'not_found' ELSE 'solved' END AS status,
       plaintext
FROM searched WHERE is_valid AND is_usable AND n_unresolved > 0"""

SEARCH_SHAPES = f"""{_HINTS}
SELECT alphabet, word_length, n_hints, count(*) AS n_records, length(alphabet)::INT AS n_symbols,
       CASE WHEN n_symbols < 2 THEN 0 WHEN n_symbols <= 20 THEN factorial(n_symbols) END::BIGINT AS hint_candidates,
       CASE WHEN word_length >= 0 THEN pow(greatest(n_symbols - n_hints, 0), word_length) END AS word_candidates
FROM records WHERE alphabet IS NOT NULL AND word_length IS NOT NULL GROUP BY 1, 2, 3"""

SHARED_DIGESTS = """
SELECT digest, count(*) AS n_records, count(DISTINCT holder) AS n_holders, count(DISTINCT alphabet) AS n_alphabets,
       min(record_id) AS first_record_id
FROM (FROM hint_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY issued_at DESC) = 1)
WHERE digest IS NOT NULL GROUP BY digest HAVING count(*) > 1"""

FLAT_HINTS = f"{_HINTS} FROM flat"

LEAVE_ONE_OUT = f"""{_HINTS}
SELECT *, replace(alphabet, omitted, '') AS kept_symbols
FROM (SELECT DISTINCT alphabet, unnest(string_split(alphabet, '')) AS omitted
      FROM records WHERE has_alphabet AND length(alphabet) > 1)"""

MATCHED_HINTS = f"""{_HINTS}
SELECT DISTINCT alphabet, hint_digest, hint_text, omitted FROM attached WHERE omitted IS NOT NULL"""

ATTACHED_HINTS = f"{_HINTS} SELECT record_id, issued_at, hint_no, hint_digest, hint_text, omitted FROM attached"

EXCLUDED_SYMBOLS = f"""{_HINTS}
SELECT record_id, issued_at, n_hints, n_unresolved, coalesce(excluded, '') AS excluded FROM narrowed"""

RESOLVED_RECORDS = f"""{_HINTS}
SELECT record_id, issued_at, holder, alphabet, word_length, digest FROM narrowed WHERE is_usable AND n_unresolved = 0"""

RESIDUAL_ALPHABETS = f"""{_HINTS}
SELECT record_id, issued_at, n_hints, excluded, residual FROM narrowed WHERE is_usable AND n_unresolved = 0"""

HINT_DIGEST_SUMMARY = f"""{_HINTS}
SELECT alphabet, omitted, kept_symbols, count(*) AS n_digests, min(hint_digest) AS min_digest,
       max(hint_digest) AS max_digest
FROM possible GROUP BY ALL"""

DIGESTED_COLUMNS = """
SELECT record_id, issued_at, sha256(holder) AS holder_digest, sha256(alphabet) AS alphabet_digest,
       CASE WHEN len(hints) = 0 THEN ''
            ELSE array_to_string(list_transform(hints, lambda hint: coalesce(sha256(hint), 'null')), ',')
       END AS hint_digests
FROM hint_records"""
