"""Batch jobs that read input files and write reports. Each module's entry point is ``run``."""
