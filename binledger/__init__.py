"""Billing of industrial-site tenants for waste pickups, as PySpark jobs over Parquet."""

from binledger.sources.tables import Tables, read_tables, write_tables

__all__ = ["Tables", "read_tables", "write_tables"]
