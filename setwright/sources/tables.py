"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from setwright.storage.files import literal_path

SCHEMAS = {
    "export_files": "file_id bigint, file_path string, header_line string, "
    "declared_keys array<struct<column_name: string, referenced: string>>",
    "export_lines": "line_id bigint, file_id bigint, line_text string, landed_at timestamp_ntz",
    "hint_files": "upload_id bigint, has_header boolean, charset_name string, sep_char string, quote_char string, "
    "escape_char string, trim_leading boolean, file_bytes binary",
    "hint_records": "record_id bigint, holder string, alphabet string, word_length int, digest string, "
    "hints array<string>, issued_at timestamp_ntz",
    "search_tasks": "task_id bigint, symbols string, word_length int, digest string, queued_at timestamp_ntz",
    "bitmaps": "bitmap_id bigint, family_id bigint, capacity bigint",
    "bit_marks": "bitmap_id bigint, pos bigint, marked_at timestamp_ntz",
    "bit_changes": "change_id bigint, bitmap_id bigint, op string, pos bigint, end_pos bigint, "
    "changed_at timestamp_ntz",
    "bit_probes": "probe_id bigint, bitmap_id bigint, pos bigint, probed_at timestamp_ntz",
    "packed_sets": "set_id bigint, feed string, packed binary, seen_at timestamp_ntz",
    "payloads": "payload_id bigint, sender string, receiver string, payload binary, sent_at timestamp_ntz",
    "payload_chunks": "transfer_id bigint, seq int, n_chunks int, sender string, receiver string, chunk binary, "
    "sent_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(literal_path(table_path(data_dir, name)))
