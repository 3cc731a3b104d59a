"""Sinks for report files, numbered write attempts, and tables with atomic loads."""
