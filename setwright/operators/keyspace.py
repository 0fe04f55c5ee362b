"""Generate keyspaces as rows and search them for target digests.

A keyspace is first split into chunks on the order of ten thousand candidates. Only the chunks are shuffled; each task
then generates, hashes and filters its candidates in one pass, without materializing or shuffling them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.functions import symbols
from setwright.operators import bloom
from setwright.skew import skew_join, repartition_by
from setwright.storage.scratch import materialize

MAX_PERMUTED_SYMBOLS = 11
MAX_WORDS = 40_000_000

TARGET_KEY = ["symbol_set", "word_length", "digest"]

# Takes rows with a TARGET_KEY. Returns one row per key that has a `plaintext`, and may include extra keys.
WordFinder = Callable[[DataFrame], DataFrame]

_WORDS_PER_UNIT = 16_384
_MAX_SUFFIXES = 256
_SIEVE = bloom.FilterSpec(bloom.BROADCAST_SIZE_BITS)


def permutation_rejection_reason(alphabet: str) -> str:
    """Return SQL for the reason an alphabet's permutations cannot be generated, or null if they can."""
    too_large = f"IF(length({alphabet}) > {MAX_PERMUTED_SYMBOLS}, 'too_large', NULL)"
    return f"coalesce({symbols.alphabet_validation_error(alphabet)}, {too_large})"


def has_too_many_words(alphabet: str, word_length: str) -> str:
    return f"{symbols.keyspace_size(alphabet, word_length)} > {MAX_WORDS}"


def word_rejection_reason(alphabet: str, word_length: str) -> str:
    """Return SQL for the reason a keyspace's words cannot be generated, or null if they can."""
    too_large = f"IF({has_too_many_words(alphabet, word_length)}, 'too_large', NULL)"
    return f"coalesce({symbols.keyspace_validation_error(alphabet, word_length)}, {too_large})"


def is_invalid_request(alphabet: str) -> str:
    """Return a SQL predicate that is true if the alphabet or ``word_length`` is invalid, or ``digest`` is null."""
    return f"({symbols.keyspace_validation_error(alphabet, 'word_length')} IS NOT NULL OR digest IS NULL)"


def candidate_digest(text: str) -> str:
    """Return SQL for a candidate's digest, made non-nullable so that a join's null check does not hash it again."""
    return f"coalesce({symbols.digest(text)}, '')"


def _combine_prefixes_and_suffixes(
    chunks: DataFrame, prefixes: str, suffixes: str
) -> DataFrame:
    """Explode each chunk into one ``candidate`` per prefix and suffix pair, using a single concatenation each."""
    # Neither array is ever empty. Outer generators avoid a pushed-down filter that would compute the arrays again.
    return (
        chunks.selectExpr("*", f"{prefixes} AS _heads", f"{suffixes} AS _tails")
        .selectExpr("*", "posexplode_outer(_heads) AS (_head_no, _head)")
        .selectExpr("*", "posexplode_outer(_tails) AS (_tail_no, _tail)")
        .selectExpr("*", "concat(_head, _tail) AS candidate")
    )


def expand_permutations(rows: DataFrame, alphabet: str) -> DataFrame:
    """Explode each row into one ``candidate`` per permutation of the ``alphabet`` column, dropping empty alphabets.

    A chunk is one choice of symbols for the first half. Its prefixes are the permutations of those symbols, and its
    suffixes are the permutations of the rest.
    """
    chunks = (
        rows.filter(f"{alphabet} != ''")
        .selectExpr(
            "*",
            f"explode(sequence(0, shiftleft(1, length({alphabet})) - 1)) AS _chosen",
        )
        .filter(f"bit_count(_chosen) = length({alphabet}) div 2")
    )
    halves = repartition_by(chunks, alphabet, "_chosen").selectExpr(
        "*",
        f"{symbols.select_symbols_by_mask(alphabet, '_chosen')} AS _first",
        f"{symbols.select_symbols_by_mask(alphabet, '~_chosen')} AS _second",
    )
    candidates = _combine_prefixes_and_suffixes(
        halves,
        symbols.symbol_permutations("_first"),
        symbols.symbol_permutations("_second"),
    )
    return candidates.select(*rows.columns, "candidate")


def expand_words(
    rows: DataFrame, alphabet: str, word_length: str = "word_length"
) -> DataFrame:
    """Explode each row into one ``candidate`` per word of the given length over ``alphabet``, with its ``word_rank``.

    The last position varies fastest. A chunk is a contiguous range of prefixes with all suffixes of a short length.
    """
    base = f"length({alphabet})"
    suffix_length = f"IF({base} < 2, 0, least({word_length} div 2, greatest(floor(log({base}, {_MAX_SUFFIXES})), 1)))"
    chunks = (
        rows.filter(f"{symbols.keyspace_size(alphabet, word_length)} > 0")
        .selectExpr("*", f"int({suffix_length}) AS _tail_length")
        .selectExpr(
            "*",
            f"{word_length} - _tail_length AS _head_length",
            f"bigint(pow({base}, {word_length} - _tail_length)) AS _n_heads",
            f"bigint(pow({base}, _tail_length)) AS _n_tails",
        )
        .selectExpr("*", f"greatest({_WORDS_PER_UNIT} div _n_tails, 1) AS _step")
        .selectExpr("*", "explode(sequence(0L, _n_heads - 1, _step)) AS _first")
    )
    suffixes = f"transform(sequence(0L, _n_tails - 1), _rank -> {symbols.unrank_word(alphabet, '_tail_length', '_rank')})"
    prefix_ranks = "sequence(_first, least(_first + _step, _n_heads) - 1)"
    prefixes = f"transform({prefix_ranks}, _rank -> {symbols.unrank_word(alphabet, '_head_length', '_rank')})"
    return _combine_prefixes_and_suffixes(
        repartition_by(chunks, alphabet, word_length, "_first"), prefixes, suffixes
    ).selectExpr(
        *rows.columns,
        "(_first + _head_no) * _n_tails + _tail_no AS word_rank",
        "candidate",
    )


def build_target_keyspaces(
    targets: DataFrame, key: Sequence[str], digest: str
) -> DataFrame:
    """Return the targets' distinct keyspaces, each with a 128-byte Bloom filter for :func:`prefilter_candidates`."""
    return bloom.build_group_filters(targets, digest, _SIEVE, key)


def prefilter_candidates(
    candidates: DataFrame, targets: DataFrame, digest: str
) -> DataFrame:
    """Drop nearly all candidates whose ``digest`` column has no match in ``targets``, before any shuffle.

    Two fixed-size Bloom filters are applied. A broadcast filter of all target digests handles keyspaces with many
    targets, and a per-keyspace filter stays selective regardless of the number of keyspaces. False positives are
    valid candidates that match no target, so the downstream exact join discards them.
    """
    global_filter = bloom.build_filters(targets, digest, _SIEVE)
    return bloom.semi_join(
        candidates, digest, global_filter, _SIEVE, per_group=True
    ).drop("bucket", "group_filter")


def with_symbol_set(rows: DataFrame, alphabet: str) -> DataFrame:
    """Add ``symbol_set``, a normalized key that lets alphabets differing only in order share one search."""
    return rows.withColumn("symbol_set", expr(symbols.symbol_set(alphabet)))


def find_words(targets: DataFrame) -> DataFrame:
    """Return the ``plaintext`` for each ``TARGET_KEY`` in ``targets`` that has one, plus a few false positives.

    Each keyspace is generated once, regardless of how many targets it has.
    """
    keyspaces = build_target_keyspaces(targets, ["symbol_set", "word_length"], "digest")
    candidates = expand_words(keyspaces, "symbol_set").selectExpr(
        *keyspaces.columns,
        f"{candidate_digest('candidate')} AS digest",
        "candidate AS plaintext",
    )
    return materialize(prefilter_candidates(candidates, targets, "digest"))


def with_search_status(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``plaintext`` and replace ``refusal`` with ``status``: the rejection reason, ``solved`` or ``not_found``."""
    return skew_join(requests, matches, TARGET_KEY, "left").selectExpr(
        "* EXCEPT (refusal, plaintext, symbol_set)",
        "coalesce(refusal, IF(plaintext IS NULL, 'not_found', 'solved')) AS status",
        "IF(refusal IS NULL, plaintext, NULL) AS plaintext",
    )


def search(requests: DataFrame, finder: WordFinder = find_words) -> DataFrame:
    """Search the keyspace of every request whose ``refusal`` is null; see :func:`with_search_status`."""
    requests = materialize(with_symbol_set(requests, "symbols"))
    return with_search_status(requests, finder(requests.filter("refusal IS NULL")))


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Add ``refusal`` to search tasks: ``invalid``, ``too_large``, or null if the task can be searched."""
    rejection_reason = f"""CASE WHEN {is_invalid_request("symbols")} THEN 'invalid'
                       WHEN {has_too_many_words("symbols", "word_length")} THEN 'too_large' END"""
    return tasks.withColumn("refusal", expr(rejection_reason))
