"""Build the analysis table by linking samples, CT slices and readings to patients."""
