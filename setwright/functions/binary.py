"""SQL expressions for slicing binary values and reading packed bitsets.

A packed bitset is a signed 4-byte word count followed by that many signed 8-byte words, all big-endian.
Bytes after the last word are ignored.
"""

from setwright.functions import bits

COUNT_BYTES = 4
WORD_BYTES = 8


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    A lambda that references a binary column directly copies the whole value per array element, taking quadratic time.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def slice_count(n_bytes: str, slice_bytes: int) -> str:
    """Return the number of slices for a value of ``n_bytes`` bytes. An empty value has one empty slice."""
    return (
        f"int(greatest((bigint({n_bytes}) + {slice_bytes - 1}) div {slice_bytes}, 1))"
    )


def slices(value: str, slice_bytes: int) -> str:
    """Split a binary value into an array of slices of ``slice_bytes`` bytes. The last slice may be shorter."""
    indices = f"sequence(0, {slice_count('length(_whole)', slice_bytes)} - 1)"
    return _let(
        "_whole",
        value,
        f"transform({indices}, _i -> substr(_whole, _i * {slice_bytes} + 1, {slice_bytes}))",
    )


def hex_to_long(digits: str) -> str:
    """Parse up to 16 hex digits as a signed 64-bit integer."""
    return f"bigint(conv({digits}, 16, -10))"


def declared_word_count(packed: str) -> str:
    """Read the word count from a packed bitset's header as an unsigned integer."""
    return hex_to_long(f"hex(substr({packed}, 1, {COUNT_BYTES}))")


def packed_size(n_words: str) -> str:
    """Return the size in bytes of a packed bitset with ``n_words`` words."""
    return f"({COUNT_BYTES} + {WORD_BYTES} * bigint({n_words}))"


def packed_validation_error(packed: str) -> str:
    """Return the error code for a malformed packed bitset, or null if it is valid."""
    return f"""CASE WHEN {packed} IS NULL THEN 'null_value'
                    WHEN length({packed}) < {COUNT_BYTES} THEN 'no_word_count'
                    WHEN substr({packed}, 1, 1) >= X'80' THEN 'negative_word_count'
                    WHEN length({packed}) < {packed_size(declared_word_count(packed))} THEN 'cut_off' END"""


def canonicalize_packed(packed: str) -> str:
    """Strip trailing bytes from a valid packed bitset so that equal bitsets are byte-identical."""
    return f"substr({packed}, 1, int({packed_size(declared_word_count(packed))}))"


def packed_fingerprint(packed: str) -> str:
    """Compute the fingerprint of a valid packed bitset."""
    word = hex_to_long(
        f"hex(substr(_set, {COUNT_BYTES + 1} + {WORD_BYTES} * _i, {WORD_BYTES}))"
    )
    words = f"transform(array_repeat(0, int({declared_word_count('_set')})), (_zero, _i) -> {word})"
    terms = f"transform({words}, (_word, _i) -> {bits.fingerprint_term('_word', '_i')})"
    fingerprint = f"aggregate({terms}, 0L, (_sum, _term) -> _sum ^ _term, _sum -> {bits.fingerprint('_sum')})"
    return _let("_set", packed, fingerprint)
