"""Data quality checks and profiling for raw extracts: audits, variable types, drift and approximate statistics."""
