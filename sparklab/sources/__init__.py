"""Readers and writers: Parquet tables, CSV files, raw text lines, key/value part files."""

from sparklab.sources.files import read_csv, read_lines, write_csv, write_key_values, read_key_values
from sparklab.sources.storage import new_output_dir, shared_root
from sparklab.sources.tables import read_table

__all__ = [
    "read_csv", "read_lines", "write_csv", "write_key_values", "read_key_values",
    "new_output_dir", "shared_root", "read_table",
]
