"""Readers for the shop's input files: JSON Lines, raw feeds, CSV and Parquet."""
