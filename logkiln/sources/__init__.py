"""Readers and writers: log tables, raw text logs, CSV and saved models."""

from logkiln.sources.tables import read_csv, read_table, read_text_logs, text_file_table, union_logs

__all__ = ["read_table", "read_text_logs", "text_file_table", "union_logs", "read_csv"]
