"""Warehouse storage: Parquet tables with declared schemas and atomic writes."""
