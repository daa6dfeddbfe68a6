"""Reading and writing tables: Parquet tables, headed CSV files, drop folders and the run store."""

from carelane.sources.tables import (
    Tables,
    empty_frame,
    read_csv_table,
    read_table,
)

__all__ = ["Tables", "empty_frame", "read_csv_table", "read_table"]
