"""Incremental ingestion of parcel rows: streaming totals and a restartable upsert."""
