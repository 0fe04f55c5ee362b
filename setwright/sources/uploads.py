"""Parse delimited files with per-file dialects and validate the puzzle records they contain.

Each file is a row with ``upload_id``, ``file_bytes`` and the :class:`Dialect` columns. Null or missing dialect columns
use their defaults. A single query plan parses all files, regardless of the number of dialects.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from setwright.errors import InputError
from setwright.functions.delimited import DialectColumns, quoted_record
from setwright.skew import repartition_by

LEADING_FIELDS = ("record_id", "holder", "alphabet", "word_length", "digest")


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file. With ``strict_quotes``, text outside quotes is ignored."""

    has_header: bool = True
    charset_name: str = "UTF-8"
    sep_char: str = ";"
    quote_char: str = '"'
    escape_char: str = "\\"
    trim_leading: bool = True
    strict_quotes: bool = False

    def __post_init__(self) -> None:
        characters = (self.sep_char, self.quote_char, self.escape_char)
        if len(set(characters)) < len(characters) or any(
            len(character) != 1 for character in characters
        ):
            raise InputError(
                f"separator, quote and escape must be three different characters, not {characters}"
            )


STRICT_DIALECT = Dialect(has_header=False, trim_leading=False, strict_quotes=True)

_DIALECT_DEFAULTS = asdict(Dialect())
_DIALECT_COLUMNS = DialectColumns(
    "sep_char", "quote_char", "escape_char", "trim_leading", "strict_quotes"
)


def read_records(
    spark: SparkSession, path: str, dialect: Dialect, multi_line: bool = True
) -> DataFrame:
    """Read records from a path or glob pattern, in the format of :func:`parse_delimited_records` plus ``file_path``.

    With ``multi_line``, quoted fields may contain line breaks, so each file is read as one value and must be under
    2 GB. Otherwise, files can be any size and are split across tasks; ``record_no`` is then unique but not consecutive.
    """
    if multi_line:
        files = (
            spark.read.format("binaryFile")
            .load(path)
            .selectExpr("path AS file_path", "content AS file_bytes")
        )
        return parse_delimited_records(_as_uploads(files, dialect))
    if "\n".encode(dialect.charset_name) != b"\n":
        raise InputError(
            f"a file in {dialect.charset_name} cannot be read line by line"
        )
    # Unlike the text reader, the CSV reader supports headers and charsets. A line-break separator keeps lines intact.
    reader = spark.read.schema("line string").options(sep="\r", quote="\n", escape="\n")
    lines = reader.csv(path, header=dialect.has_header, encoding=dialect.charset_name)
    records = lines.selectExpr(
        "_metadata.file_path",
        "monotonically_increasing_id() + 1 AS record_no",
        "line AS record",
    )
    return _split_into_fields(_as_uploads(records, dialect))


def _as_uploads(files: DataFrame, dialect: Dialect) -> DataFrame:
    return with_dialect(files.withColumn("upload_id", xxhash64("file_path")), dialect)


def with_dialect(files: DataFrame, dialect: Dialect) -> DataFrame:
    return files.withColumns(
        {name: lit(value) for name, value in asdict(dialect).items()}
    )


def parse_delimited_records(uploads: DataFrame) -> DataFrame:
    """Return one row per record, with its 1-based ``record_no`` in the file and its ``fields`` minus trailing nulls.

    The task that reads a file only detects record boundaries. Records are then repartitioned, so field parsing for a
    single large file runs on all cores.
    """
    records_expr = _DIALECT_COLUMNS.records("decode(file_bytes, charset_name)")
    records = (
        uploads.withColumns(
            {
                name: lit(value)
                for name, value in _DIALECT_DEFAULTS.items()
                if name not in uploads.columns
            }
        )
        .fillna(_DIALECT_DEFAULTS)
        .selectExpr(
            "* EXCEPT (file_bytes)",
            f"posexplode({records_expr}) AS (record_no, record)",
        )
        .withColumn("record_no", expr("record_no + IF(has_header, 0L, 1L)"))
        .filter("record_no > 0")
    )
    return _split_into_fields(repartition_by(records, "upload_id", "record_no"))


def _split_into_fields(records: DataFrame) -> DataFrame:
    # Exploding a one-element array prevents the optimizer from re-evaluating the split in every downstream filter.
    parsed = records.selectExpr(
        f"* EXCEPT (record, {', '.join(_DIALECT_DEFAULTS)})",
        f"explode(array({_DIALECT_COLUMNS.fields('record')})) AS fields",
    )
    last_non_null_pos = (
        "array_max(transform(fields, (_field, _i) -> IF(_field IS NULL, 0, _i + 1)))"
    )
    return parsed.withColumn("fields", expr(f"slice(fields, 1, {last_non_null_pos})"))


def serialize_strict_files(records: DataFrame) -> DataFrame:
    """Serialize the records of each ``upload_id``, in order, to ``file_bytes`` using ``STRICT_DIALECT``."""
    content_expr = rf"listagg(concat({quoted_record('fields')}, '\n')) WITHIN GROUP (ORDER BY record_no)"
    return records.groupBy("upload_id").agg(
        expr(f"binary({content_expr}) AS file_bytes")
    )


def get_well_formed_records(records: DataFrame) -> DataFrame:
    """Return valid records, with leading fields as typed columns and other non-null, non-empty fields as ``hints``."""
    return records.filter(f"{_validation_error_expr()} IS NULL").selectExpr(
        "* EXCEPT (fields)",
        f"{_integer_field_expr('record_id', 'bigint')} AS record_id",
        f"{_field('holder')} AS holder",
        f"{_field('alphabet')} AS alphabet",
        f"{_integer_field_expr('word_length', 'int')} AS word_length",
        f"{_field('digest')} AS digest",
        f"filter(fields, (_field, _i) -> _i >= {len(LEADING_FIELDS)} AND _field != '') AS hints",
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`get_well_formed_records`, each with a ``reason``."""
    return records.selectExpr("*", f"{_validation_error_expr()} AS reason").filter(
        "reason IS NOT NULL"
    )


def _field(name: str) -> str:
    return f"get(fields, {LEADING_FIELDS.index(name)})"


def _integer_field_expr(name: str, kind: str) -> str:
    return rf"IF({_field(name)} RLIKE r'\A-?[0-9]+\z', try_cast({_field(name)} AS {kind}), NULL)"


def _validation_error_expr() -> str:
    return f"""CASE WHEN {_integer_field_expr("record_id", "bigint")} IS NULL THEN 'bad_record_id'
                    WHEN {_field("alphabet")} IS NULL THEN 'no_alphabet'
                    WHEN {_integer_field_expr("word_length", "int")} IS NULL THEN 'bad_word_length'
                    WHEN {_field("digest")} IS NULL THEN 'no_digest' END"""
