"""Readers and writers: Parquet tables, text files, JDBC tables, shared work folders."""

from logscope.sources.jdbc import append_rows, read_id_range, replace_rows
from logscope.sources.storage import run_folder, shared_folder
from logscope.sources.tables import read_table
from logscope.sources.text import scan_inline_rows, scan_text_lines

__all__ = [
    "append_rows",
    "read_id_range",
    "replace_rows",
    "run_folder",
    "shared_folder",
    "read_table",
    "scan_inline_rows",
    "scan_text_lines",
]
