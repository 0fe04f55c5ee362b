"""Structured Streaming jobs.

Each job reads its table as a file stream, processes the available input and stops. When rerun with the same
``output_dir``, it resumes from its checkpoint and picks up new files. Data can arrive arbitrarily late, so no job uses
a watermark: state is stored in incremental tables, where replaying a batch is idempotent.
"""
