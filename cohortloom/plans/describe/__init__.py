"""Descriptive statistics for the cohort: summaries and tests by CH status, box plots and mutation frequencies."""
