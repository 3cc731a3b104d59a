"""Write evenly sized partitions by key, even when the key distribution is heavily skewed."""

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillworks.operators.sketches import find_frequent_values
from tillworks.sinks.files import write_parquet
from tillworks.sources.files import create_local_dataframe

# Regular keys are hashed into this many buckets per output partition.
_BUCKETS_PER_PARTITION = 256

# A key is hot, and may be split, once it would fill this fraction of a partition.
_HOT_KEY_SHARE = 0.15

# Each hot key is distributed round-robin over this many buckets per output partition.
_SPLITS_PER_PARTITION = 17


def write_balanced(
    df: DataFrame, output: str, key: str = "client_id", num_partitions: int = 15
) -> None:
    """Write evenly sized ``piece=<n>`` partitions. Keys under a tenth of a partition are not split.

    Rows are assigned to a bounded number of buckets, which are counted and bin-packed into partitions.
    No input row is shuffled: each task writes the rows it reads directly to their target partitions.
    """
    spark = df.sparkSession
    min_share = _HOT_KEY_SHARE / num_partitions
    hot_keys = find_frequent_values(df, [key], min_share, error=min_share / 4)
    hot_key_hashes = [
        row.hash for row in hot_keys.select(xxhash64("value").alias("hash")).collect()
    ]

    # Salting by row position spreads even exact duplicates. If a retried task reads its rows in another
    # order, they only swap partitions within that task's own output, which is committed atomically.
    num_splits = _SPLITS_PER_PARTITION * num_partitions
    hot_key_index = array_position(
        lit(hot_key_hashes).cast("array<bigint>"), xxhash64(key)
    )
    bucket = when(
        hot_key_index > 0, col("_position") % num_splits - hot_key_index * num_splits
    ).otherwise(pmod(xxhash64(key), _BUCKETS_PER_PARTITION * num_partitions))
    bucketed = df.withColumn("_position", monotonically_increasing_id()).select(
        *df.columns, bucket.alias("_bundle")
    )
    assignments = assign_buckets_to_partitions(
        dict(bucketed.groupBy("_bundle").count().collect()), num_partitions
    )
    lookup_df = broadcast(
        create_local_dataframe(spark, assignments.items(), "_bundle bigint, piece int")
    )

    # Each task writes one file per output partition; coalescing keeps files as large as input partitions.
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        df.rdd.getNumPartitions() // num_partitions,
    )
    assigned = (
        bucketed.join(lookup_df, "_bundle", "left").fillna(0, "piece").drop("_bundle")
    )
    sorted_df = assigned.coalesce(num_tasks).sortWithinPartitions("piece", key)
    write_parquet(sorted_df, output, partition_by=["piece"])


def assign_buckets_to_partitions(
    sizes: Mapping[int, int], num_partitions: int
) -> dict[int, int]:
    """Return a mapping from bucket to output partition.

    Hot-key buckets, which have negative ids, fill partitions sequentially so that each hot key spans as
    few as possible. The remaining buckets go to the least loaded partition, largest first.
    """
    total_rows = sum(sizes.values())
    assignments = {}
    loads = [0] * num_partitions
    assigned_rows = 0
    for bucket in sorted(bucket for bucket in sizes if bucket < 0):
        assignments[bucket] = assigned_rows * num_partitions // total_rows
        loads[assignments[bucket]] += sizes[bucket]
        assigned_rows += sizes[bucket]

    load_heap = sorted((load, partition) for partition, load in enumerate(loads))
    for bucket in sorted(
        sizes.keys() - assignments.keys(), key=lambda bucket: (-sizes[bucket], bucket)
    ):
        load, assignments[bucket] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[bucket], assignments[bucket]))
    return assignments


def count_rows_by_partition_and_key(spark: SparkSession, path: str) -> DataFrame:
    """Count rows per client and output partition, with each client's total as ``client_rows``."""
    df = spark.read.schema("client_id string, piece int").parquet(path)
    counts = df.groupBy("client_id", "piece").agg(count("*").alias("row_count"))
    return counts.withColumn(
        "client_rows", F.sum("row_count").over(Window.partitionBy("client_id"))
    )
