"""Row counts per partition and per file. Only the counts are collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillworks.workspace import cached


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each Spark partition in partition order, with 0 for empty partitions."""
    # Range bounds are resampled on every execution. Caching pins them, and the ids compress very well.
    with cached(df.select(spark_partition_id().alias("piece"))) as partition_ids:
        counts = dict(partition_ids.groupBy("piece").count().collect())
        return [
            counts.get(partition_id, 0)
            for partition_id in range(partition_ids.rdd.getNumPartitions())
        ]


def count_rows_per_file(df: DataFrame) -> list[int]:
    """Return the row count of each file in a file scan, in any order, with 0 for empty files."""
    counts = [count for _, count in df.groupBy("_metadata.file_path").count().collect()]
    return counts + [0] * (len(df.inputFiles()) - len(counts))
