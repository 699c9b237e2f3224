"""Incremental ingestion of deliveries, upserts into current-state tables, and exports."""
