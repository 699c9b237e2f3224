"""Study-agnostic DataFrame operators. Keys, columns and thresholds are passed as arguments."""
