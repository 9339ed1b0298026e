"""Reusable DataFrame operators: snapshot choice, records, tables, matches."""
