"""Cohort selection by eligibility, specimen, body size and scan, with feasibility reporting."""
