"""Readers: Parquet tables, bronze in either layout, and the control tables."""
