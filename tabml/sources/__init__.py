"""Readers and writers: tables by format, CSV with inferred types, text exports
with per-file line numbers, pixel vectors, single-file sinks and checkpoints."""

from tabml.sources.sinks import (
    checkpoint_table,
    sink_parquet,
    sink_single_csv,
    sink_table,
    sink_text_report,
    sink_tsv,
)
from tabml.sources.tables import read_table, scan_csv_inferred, scan_table
from tabml.sources.text import file_headers, read_text_lines, scan_text_lines
from tabml.sources.vectors import scan_labeled_vectors, scan_unlabeled_vectors

__all__ = [
    "checkpoint_table",
    "file_headers",
    "read_table",
    "read_text_lines",
    "scan_csv_inferred",
    "scan_labeled_vectors",
    "scan_table",
    "scan_text_lines",
    "scan_unlabeled_vectors",
    "sink_parquet",
    "sink_single_csv",
    "sink_table",
    "sink_text_report",
    "sink_tsv",
]
