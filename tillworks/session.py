"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def get_session(name: str) -> SparkSession:
    """Open a session. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(f"tillworks {name}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
