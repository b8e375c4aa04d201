"""Readers: typed Parquet tables, raw CSV upload lines and CSV files."""
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import (
    data_lines,
    quarantine_lines,
    scan_items_by_position,
    scan_receipts_by_header,
    scan_receipts_by_position,
    split_csv_cells,
)

__all__ = [
    "read_table",
    "data_lines",
    "quarantine_lines",
    "scan_items_by_position",
    "scan_receipts_by_header",
    "scan_receipts_by_position",
    "split_csv_cells",
]
