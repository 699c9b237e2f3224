"""Readers and writers for raw extracts, delivered workbooks and CSV files, snapshots and keyed tables."""
