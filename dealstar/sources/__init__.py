"""Readers and writers: extract tables, staging and the warehouse on Parquet."""

from dealstar.sources.extracts import (
    read_deal_rows,
    read_extract_files,
    read_run_requests,
    rejected_rows,
    stage_rows,
)

__all__ = [
    "read_deal_rows",
    "read_extract_files",
    "read_run_requests",
    "rejected_rows",
    "stage_rows",
]
