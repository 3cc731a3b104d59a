"""Partition and file layouts: size metrics, write benchmarks and balanced partitioning."""
