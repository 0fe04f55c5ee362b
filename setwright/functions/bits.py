"""Bitwise operations on signed 64-bit words. Position ``p`` is bit ``p mod 64`` (0 is the LSB) of word ``p div 64``."""

WORD_BITS = 64

# The fingerprint of an empty bitset. Each word's term is XORed into this seed.
FINGERPRINT_SEED = 1234

_LOW_32_BITS_MASK = "4294967295L"
_LOW_63_BITS_MASK = "9223372036854775807L"


def word_index(pos: str) -> str:
    """Return the index of the word containing ``pos``. Negative positions map to negative indices."""
    return f"shiftright({pos}, 6)"


def word_count(capacity: str) -> str:
    """Return the number of words needed for ``capacity`` bits."""
    return word_index(f"bigint({capacity}) + 63")


def bit_mask(pos: str) -> str:
    """Return a mask with only the bit for ``pos`` set."""
    return f"shiftleft(1L, int(({pos}) & 63))"


def has_bit(word: str, pos: str) -> str:
    """Check whether the bit for ``pos`` is set in ``word``."""
    return f"((({word}) & {bit_mask(pos)}) != 0)"


def mask_from(pos: str) -> str:
    """Return a mask covering ``pos`` and all higher bits in its word."""
    return f"shiftleft(-1L, int(({pos}) & 63))"


def mask_through(pos: str) -> str:
    """Return a mask covering ``pos`` and all lower bits in its word."""
    return f"shiftrightunsigned(-1L, 63 - int(({pos}) & 63))"


def range_mask(start: str, end: str, word_idx: str) -> str:
    """Return a mask of the bits in a word that fall within ``[start, end)``. The range must overlap the word."""
    start_mask = mask_from(f"greatest({start}, 64 * {word_idx})")
    end_mask = mask_through(f"least({end} - 1, 64 * {word_idx} + 63)")
    return f"({start_mask} & {end_mask})"


def lowest_position(word: str, word_idx: str) -> str:
    """Return the position of the lowest set bit, or null if the word is zero."""
    trailing_zeros = f"bit_count(~({word}) & ((({word}) & {_LOW_63_BITS_MASK}) - 1))"
    return f"IF(({word}) = 0, NULL, 64 * {word_idx} + {trailing_zeros})"


def highest_position(word: str, word_idx: str) -> str:
    """Return the position of the highest set bit, or null if the word is zero."""
    return f"IF(({word}) = 0, NULL, 64 * {word_idx} + (length(bin({word})) - 1))"


def stretch(word: str, word_idx: str) -> str:
    """Return an array of all positions from the lowest through the highest set bit, or null if the word is zero."""
    return f"sequence({lowest_position(word, word_idx)}, {highest_position(word, word_idx)})"


def set_bit_positions(word: str, word_idx: str) -> str:
    """Return an array of the set bit positions in a non-zero word, in ascending order."""
    return f"filter({stretch(word, word_idx)}, _pos -> {has_bit(word, '_pos')})"


def fingerprint_term(word: str, word_idx: str) -> str:
    """Compute a word's fingerprint term, ``word * (word_idx + 1)``, with 64-bit wraparound.

    ANSI mode raises an error on overflow, so the two 32-bit halves are multiplied separately.
    """
    low = f"(({word} & {_LOW_32_BITS_MASK}) * ({word_idx} + 1))"
    high = f"shiftrightunsigned({word}, 32) * ({word_idx} + 1) + shiftrightunsigned({low}, 32)"
    return f"(shiftleft({high}, 32) | ({low} & {_LOW_32_BITS_MASK}))"


def fingerprint(terms_xor: str) -> str:
    """Compute a bitset's signed 32-bit fingerprint from the XOR of its per-word terms."""
    seeded = f"({terms_xor} ^ {FINGERPRINT_SEED}L)"
    return f"int(shiftright(shiftleft(shiftright({seeded}, 32) ^ {seeded}, 32), 32))"
