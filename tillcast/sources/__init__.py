"""Readers and writers: Parquet tables, document exports, CSV files and JSON responses."""

from tillcast.sources.tables import (
    COVARIATES,
    FEATURE_TABLE,
    FEATURE_VALUES,
    SCHEMAS,
    read_table,
    table_path,
)

__all__ = ["COVARIATES", "FEATURE_TABLE", "FEATURE_VALUES", "SCHEMAS", "read_table", "table_path"]
