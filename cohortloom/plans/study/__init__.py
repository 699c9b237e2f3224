"""End-to-end study: the statistical report and a resumable pipeline from raw extracts to results."""
