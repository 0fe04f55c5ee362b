"""DuckDB reference queries for the keyspace jobs. Recursive CTEs build each candidate one symbol at a time."""


def is_alphabet(expr: str) -> str:
    return f"({expr} <> '' AND len(list_distinct(string_split({expr}, ''))) = length({expr}))"


def permutations_cte(source_query: str) -> str:
    """Return CTEs defining ``orderings`` (symbols, candidate): all permutations of ``symbols`` in ``source_query``."""
    return f"""growing_orderings(symbols, candidate, unused) AS (
    SELECT DISTINCT symbols, '', symbols FROM ({source_query})
    UNION ALL
    SELECT symbols, candidate || symbol, replace(unused, symbol, '')
    FROM (SELECT *, unnest(string_split(unused, '')) AS symbol FROM growing_orderings WHERE unused <> '')
), orderings AS (
    SELECT symbols, candidate FROM growing_orderings WHERE unused = ''
)"""


def words(source_query: str) -> str:
    """Return CTEs defining ``words`` (symbols, word_length, word_rank, candidate) for keyspaces in ``source_query``."""
    return f"""growing_words(symbols, word_length, word_rank, candidate) AS (
    SELECT DISTINCT symbols, word_length, 0::BIGINT, '' FROM ({source_query})
    UNION ALL
    SELECT symbols, word_length, word_rank * length(symbols) + digit, candidate || substr(symbols, digit + 1, 1)
    FROM (SELECT *, unnest(range(length(symbols))) AS digit FROM growing_words WHERE length(candidate) < word_length)
), words AS (
    SELECT * FROM growing_words WHERE length(candidate) = word_length
)"""


_VALID = f"{is_alphabet('symbols')} AND word_length >= 0"
_WITHIN_SIZE_LIMIT = "pow(length(symbols), least(word_length, 30)) <= 40000000"
_TASK_WORDS = "WITH RECURSIVE " + words(
    f"FROM search_tasks WHERE {_VALID} AND {_WITHIN_SIZE_LIMIT}"
)
_SEARCHED = f"""{_TASK_WORDS}, searched AS (
    FROM search_tasks
    LEFT JOIN (SELECT *, sha256(candidate) AS digest FROM words) USING (symbols, word_length, digest)
)"""

PERMUTATIONS = "WITH RECURSIVE {} FROM orderings".format(
    permutations_cte(
        f"FROM search_tasks WHERE {is_alphabet('symbols')} AND length(symbols) <= 11"
    )
)

WORDS = f"{_TASK_WORDS} FROM words"

TASK_RESULTS = f"""{_SEARCHED}
SELECT task_id,
       CASE WHEN ({_VALID} AND digest IS NOT NULL) IS NOT TRUE THEN 'invalid' WHEN NOT {_WITHIN_SIZE_LIMIT} THEN 'too_large'
            WHEN candidate IS NOT NULL THEN 'solved' ELSE 'not_found' END AS status,
       candidate AS plaintext, word_rank
FROM searched"""

DIGEST_LEDGER = f"""{_SEARCHED}
SELECT digest, count(*) AS n_tasks, CASE WHEN count(candidate) > 0 THEN 'solved' ELSE 'pending' END AS status,
       any_value(candidate) AS plaintext, min(queued_at) FILTER (candidate IS NOT NULL) AS solved_at
FROM searched WHERE digest IS NOT NULL GROUP BY digest"""
