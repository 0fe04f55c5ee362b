"""Readers for stored tables, database exports, folders of CSV files and uploaded delimited files."""
