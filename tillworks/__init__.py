"""Tillworks: reports, loads, streams, matrix jobs and models for an online shop, on Spark."""

__version__ = "0.1.0"
