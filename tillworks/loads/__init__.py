"""Loads that ingest batches into persisted tables and keep them up to date."""
