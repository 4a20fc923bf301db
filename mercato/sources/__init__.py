"""Sources and sinks: raw table reads, marts, CSV, documents, JDBC."""

from mercato.sources.schemas import ALL_RAW_TABLES, ORDER_SYSTEM_TABLES, RAW_SCHEMAS
from mercato.sources.tables import (
    MissingTableError, read_csv, read_documents, read_raw_csv, read_table, read_tables,
    register_sources, write_csv, write_documents, write_jdbc, write_parquet,
)

__all__ = [
    "ALL_RAW_TABLES", "ORDER_SYSTEM_TABLES", "RAW_SCHEMAS", "MissingTableError",
    "read_csv", "read_documents", "read_raw_csv", "read_table", "read_tables",
    "register_sources", "write_csv", "write_documents", "write_jdbc", "write_parquet",
]
