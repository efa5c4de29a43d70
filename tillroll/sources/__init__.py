"""Table, CSV and file sources and sinks."""

from tillroll.sources.assets import read_assets
from tillroll.sources.csv import export_csv, export_sales_csv, load_sales_upload, read_typed_csv, validate_sales_lines
from tillroll.sources.tables import (
    CatalogStore,
    TableStore,
    describe_columns,
    open_store,
    preview,
    read_table,
    save_table,
    table_counts,
    table_details,
    work_folder,
)

__all__ = [
    "CatalogStore", "TableStore", "describe_columns", "export_csv", "export_sales_csv", "load_sales_upload", "open_store",
    "preview", "read_assets", "read_table", "read_typed_csv", "save_table", "table_counts", "table_details",
    "validate_sales_lines", "work_folder",
]
