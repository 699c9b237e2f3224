"""Features for statistical analysis: body composition from CT slices and mutations from the latest calls."""
