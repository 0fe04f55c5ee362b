"""SQL expressions for alphabets, keyspaces and digests. A symbol is one Unicode code point."""

DIGEST_LENGTH = 64


def digest(value: str) -> str:
    """Return the lowercase hex SHA-256 of a binary value or a string's UTF-8 bytes, or null for null input."""
    return f"sha2({value}, 256)"


def split_symbols(text: str) -> str:
    """Split a string into an array of symbols. An empty string yields an empty array."""
    return f"array_remove(split({text}, ''), '')"


def symbol_set(text: str) -> str:
    """Sort a string's symbols in ascending order, so alphabets with the same keyspace share one canonical form."""
    return f"array_join(sort_array({split_symbols(text)}), '')"


def alphabet_validation_error(alphabet: str) -> str:
    """Return the error code for an invalid alphabet, or null if it is valid."""
    return f"""CASE WHEN {alphabet} IS NULL THEN 'null_symbols'
                    WHEN {alphabet} = '' THEN 'no_symbols'
                    WHEN size(array_distinct({split_symbols(alphabet)})) < length({alphabet}) THEN 'repeated_symbol'
               END"""


def keyspace_validation_error(alphabet: str, word_length: str) -> str:
    """Return the error code for an invalid alphabet or word length, or null if both are valid."""
    length_error = f"CASE WHEN {word_length} IS NULL THEN 'null_length' WHEN {word_length} < 0 THEN 'negative_length' END"
    return f"coalesce({alphabet_validation_error(alphabet)}, {length_error})"


def keyspace_size(alphabet: str, word_length: str) -> str:
    """Count the words of a given length over an alphabet. Uses a double to avoid overflow; exact up to 2^53."""
    return f"pow(length({alphabet}), {word_length})"


def select_symbols_by_mask(alphabet: str, mask: str) -> str:
    """Select the symbols whose indices are set in a 32-bit mask, preserving alphabet order."""
    return f"array_join(filter({split_symbols(alphabet)}, (_symbol, _at) -> bit_get({mask}, _at) = 1), '')"


def symbol_permutations(alphabet: str) -> str:
    """Return an array of all permutations of a small alphabet. Each rank encodes the symbols' insertion positions."""
    insert_pos = "int(_rank div factorial(length(_text)) % (length(_text) + 1)) + 1"
    permutation = f"aggregate({split_symbols(alphabet)}, '', (_text, _symbol) -> overlay(_text, _symbol, {insert_pos}, 0))"
    return f"transform(sequence(0L, factorial(length({alphabet})) - 1), _rank -> {permutation})"


def unrank_word(alphabet: str, word_length: str, rank: str) -> str:
    """Return the word at ``rank`` by encoding the rank in base n, using the alphabet's n symbols as digits."""
    base = f"length({alphabet})"
    digit = f"int(({rank}) div bigint(pow({base}, {word_length} - 1 - _at)) % {base})"
    symbols = f"transform(array_repeat(0, {word_length}), (_zero, _at) -> substr({alphabet}, {digit} + 1, 1))"
    return (
        f"IF({base} <= 1, repeat({alphabet}, {word_length}), array_join({symbols}, ''))"
    )


def word_rank(alphabet: str, word: str) -> str:
    """Return the rank of a word in its keyspace. Inverse of :func:`unrank_word`."""
    merge_fn = f"(_rank, _symbol) -> _rank * length({alphabet}) + instr({alphabet}, _symbol) - 1"
    return f"aggregate({split_symbols(f'trim(LEADING left({alphabet}, 1) FROM {word})')}, 0L, {merge_fn})"
