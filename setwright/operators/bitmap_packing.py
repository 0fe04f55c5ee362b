"""Convert between word tables and the packed layout of :mod:`setwright.functions.binary`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.functions import binary
from setwright.functions.binary import COUNT_BYTES, WORD_BYTES
from setwright.operators.bitmaps import WORD_KEY, Bitmaps
from setwright.skew import repartition_by

_PIECE_BYTES = 1 << 16
_STRIDE_WORDS = 32


def pack_into_chunks(bitmaps: Bitmaps, chunk_bytes: int) -> DataFrame:
    """Serialize each bitmap into chunks, returning ``bitmap_id``, ``seq``, ``n_chunks`` and ``chunk``.

    Each chunk is built from the non-zero words that overlap it, so the full packed value is never materialized.
    """
    headers = bitmaps.catalog.selectExpr(
        "bitmap_id",
        "n_words",
        "0L AS offset",
        f"lpad(hex(n_words), {2 * COUNT_BYTES}, '0') AS digits",
    )
    words = bitmaps.words.selectExpr(
        "bitmap_id",
        "n_words",
        binary.packed_size("word_idx"),
        f"lpad(hex(word), {2 * WORD_BYTES}, '0')",
    )
    chunk_indices = f"sequence(offset div {chunk_bytes}, (offset + length(digits) div 2 - 1) div {chunk_bytes})"
    fragments = (
        headers.union(words)
        .selectExpr("*", f"explode({chunk_indices}) AS seq")
        .selectExpr("*", f"int(2 * (offset - seq * {chunk_bytes})) AS start")
        .selectExpr(
            "bitmap_id",
            "n_words",
            "seq",
            "greatest(start, 0) AS start",
            f"substr(left(digits, {2 * chunk_bytes} - start), 1 + greatest(-start, 0)) AS digits",
        )
    )
    # An empty sentinel fragment at the end of each chunk ensures that the chunk is emitted and padded to full length.
    n_bytes = binary.packed_size("n_words")
    n_chunks = binary.slice_count(n_bytes, chunk_bytes)
    chunks = bitmaps.catalog.selectExpr(
        "bitmap_id", "n_words", f"explode(sequence(0L, {n_chunks} - 1)) AS seq"
    )
    sentinels = chunks.selectExpr(
        "*",
        f"int(2 * least({n_bytes} - seq * {chunk_bytes}, {chunk_bytes})) AS start",
        "'' AS digits",
    )
    previous_end = (
        "IF(_i = 0, 0, fragments[_i - 1].start + length(fragments[_i - 1].digits))"
    )
    zeros = f"repeat('0', _fragment.start - {previous_end})"
    padded = (
        f"transform(fragments, (_fragment, _i) -> concat({zeros}, _fragment.digits))"
    )
    return (
        repartition_by(fragments.union(sentinels), "bitmap_id", "seq")
        .groupBy("bitmap_id", "n_words", "seq")
        .agg(expr("sort_array(collect_list(struct(start, digits))) AS fragments"))
        .selectExpr(
            "bitmap_id",
            "int(seq) AS seq",
            f"{n_chunks} AS n_chunks",
            f"unhex(concat_ws('', {padded})) AS chunk",
        )
    )


def pack(bitmaps: Bitmaps) -> DataFrame:
    """Serialize each bitmap into a single ``packed`` value. A bitmap of 2^31 bits takes 256 MiB."""
    pieces = pack_into_chunks(bitmaps, _PIECE_BYTES)
    return pieces.groupBy("bitmap_id").agg(
        expr("listagg(chunk) WITHIN GROUP (ORDER BY seq) AS packed")
    )


def unpack(rows: DataFrame) -> DataFrame:
    """Explode each well-formed ``packed`` value into one row of ``word_idx`` and ``word`` per non-zero word."""
    body = f"substr({binary.canonicalize_packed('packed')}, {COUNT_BYTES + 1})"
    pieces = rows.selectExpr(
        "* EXCEPT (packed)",
        f"posexplode({binary.slices(body, _PIECE_BYTES)}) AS (offset, piece)",
    )
    return _extract_words_from_pieces(
        pieces.withColumn("offset", expr(f"offset * {_PIECE_BYTES}L"))
    )


def unpack_chunks(chunks: DataFrame, chunk_bytes: int) -> DataFrame:
    """Deserialize the output of :func:`pack_into_chunks` into non-zero words. A word may span two chunks."""
    pieces = chunks.selectExpr(
        "bitmap_id", f"seq * {chunk_bytes}L - {COUNT_BYTES} AS offset", "chunk AS piece"
    )
    return (
        _extract_words_from_pieces(pieces)
        .groupBy(*WORD_KEY)
        .agg(expr("bit_or(word) AS word"))
    )


def _extract_words_from_pieces(pieces: DataFrame) -> DataFrame:
    """Extract the full or partial words in each ``piece``, whose ``offset`` is in bytes from the start of word 0.

    Most words are zero, so all-zero strides are filtered out before being exploded into words.
    """

    def slice_words_sql(word_idx: str, n_words: int) -> str:
        start = f"int({WORD_BYTES} * {word_idx} - offset)"
        return f"substr(piece, greatest({start}, 0) + 1, {WORD_BYTES * n_words} + least({start}, 0))"

    first_idx = f"greatest(offset, 0) div {WORD_BYTES}"
    last_idx = f"(offset + length(piece) - 1) div {WORD_BYTES}"
    left_padding = f"repeat('00', int(offset - {WORD_BYTES} * word_idx))"
    digits = f"rpad(concat({left_padding}, hex({slice_words_sql('word_idx', 1)})), {2 * WORD_BYTES}, '0')"
    return (
        pieces.filter("offset + length(piece) > 0")
        .selectExpr(
            "*",
            f"explode(sequence({first_idx}, {last_idx}, {_STRIDE_WORDS})) AS stride",
        )
        .filter(f"btrim({slice_words_sql('stride', _STRIDE_WORDS)}, X'00') != X''")
        .selectExpr(
            "*",
            f"explode(sequence(stride, least(stride + {_STRIDE_WORDS - 1}, {last_idx}))) AS word_idx",
        )
        .filter(f"btrim({slice_words_sql('word_idx', 1)}, X'00') != X''")
        .selectExpr(
            "* EXCEPT (offset, piece, stride)", f"{binary.hex_to_long(digits)} AS word"
        )
    )
