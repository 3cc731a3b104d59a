"""Shard a corpus by proportional stratified interleaving, preserving its source mix in each shard.

Rows within each source are ranked by a seeded hash. Row ``r`` of ``n`` gets the fractional rank
``(r + phase) / n``, which spreads every source evenly over [0, 1). All rows are then sorted by
fractional rank and split into equal ranges, so any contiguous part of a shard contains each source in
proportion. A random phase per source keeps the many small sources from clustering at 0.5.

Only built-in Spark functions are used. Both sort keys are uniformly distributed, so each ranking is
split into equal-width range buckets (the ``band`` column), and no source or shard is ever sorted by a
single task. Bucket sizes for the second ranking are derived from the source sizes, so no extra pass
over the rows is needed between the two sorts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillworks.operators.skew import HotKeys, lookup_join, get_shuffle_partitions
from tillworks.sinks.files import write_parquet
from tillworks.workspace import stored

# Buckets are hashed to partitions, so several small buckets balance better than one large one.
_BUCKETS_PER_PARTITION = 16

# JSON truncates timestamps to milliseconds by default, which could give distinct rows the same digest.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def assign_shards(
    rows: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Shard sizes differ by at most one row. The result is independent of input partitioning unless a row
    is duplicated thousands of times. All columns go through two sorts, so pass narrow rows or use
    :func:`write_shards`.

    Rows are hashed on all columns, so ids may be null or duplicated, and exact duplicates each get
    their own slot. Null is treated as its own stratum. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = rows.drop("shard", "slot")
    num_buckets = get_shuffle_partitions(rows.sparkSession) * _BUCKETS_PER_PARTITION
    hashed_df = rows.select(
        struct("*").alias("row"),
        struct(col(stratum_col).cast("string").alias("name")).alias("stratum"),
        _row_digest(seed).alias("digest"),
    )
    hashed_df = _salt_hot_duplicates(stored(hashed_df, "drawn"))
    bucketed_df = hashed_df.withColumn(
        "band", floor(_uniform_hash("digest") * num_buckets)
    )
    bucket_sizes_df = bucketed_df.groupBy("stratum", "band").count()
    ranked_df = _rank_within_groups(
        bucketed_df,
        bucket_sizes_df,
        ["stratum"],
        [_uniform_hash("digest"), col("digest")],
    )

    phase = _uniform_hash(lit(seed), "stratum")
    fractional_ranks_df = ranked_df.select(
        "row",
        "stratum",
        ((col("rank") + phase) / col("total")).alias("fraction"),
        _stratified_bucket(col("rank"), phase, num_buckets).alias("band"),
    )
    strata_df = bucket_sizes_df.groupBy("stratum").agg(F.sum("count").alias("total"))
    interleaved_df = _rank_within_groups(
        fractional_ranks_df,
        _stratified_bucket_sizes(strata_df, phase, num_buckets),
        [],
        ["fraction", "stratum"],
    )

    return (
        interleaved_df.withColumn("shard", expr(f"rank * {shards} div total"))
        .withColumn("slot", expr(f"rank - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", col("shard").cast("int"), "slot")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, stratum_col: str = "source", seed: int = 0
) -> None:
    """Write full rows and their ``slot`` to ``shard=<n>`` partitions, with file names in slot order.

    Only row digests are ranked; the full rows are joined back afterwards.
    """
    keyed_df = docs.drop("shard", "slot").select(
        _row_digest(seed).alias("key"),
        col(stratum_col).alias("source"),
        struct("*").alias("row"),
    )
    assignments_df = assign_shards(keyed_df.drop("row"), shards, seed=seed).drop(
        "source"
    )
    deduplicated_df = keyed_df.groupBy("key").agg(first("row").alias("row"))
    sharded_df = lookup_join(
        stored(assignments_df, "places"), deduplicated_df, "key"
    ).select("row.*", "shard", "slot")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, path, partition_by=["shard"])


def _row_digest(seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS)))


def _uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def _salt_hot_duplicates(hashed_df: DataFrame) -> DataFrame:
    """Salt digests that are shared by enough exact duplicates to skew a bucket."""
    hot_keys = HotKeys.find(hashed_df, "digest")
    if not hot_keys.salts:
        return hashed_df
    salt = when(hot_keys.salt_count() > 1, monotonically_increasing_id())
    return stored(
        hashed_df.withColumn("digest", concat_ws(":", "digest", salt)), "redrawn"
    )


def _stratified_bucket(rank: Column, phase: Column, num_buckets: int) -> Column:
    """Compute the bucket of the fractional rank ``(rank + phase) / total`` with integer arithmetic."""
    return call_function(
        "div", rank * num_buckets + floor(phase * num_buckets), col("total")
    )


def _stratified_bucket_sizes(
    strata_df: DataFrame, phase: Column, num_buckets: int
) -> DataFrame:
    """Compute the row ``count`` per :func:`_stratified_bucket` using only each stratum's ``total``."""
    total = col("total")
    step = col("step")
    bucket = col("band")

    def count_ranks_below(boundary: Column) -> Column:
        return call_function(
            "div",
            boundary * total - floor(phase * num_buckets) + num_buckets - 1,
            lit(num_buckets),
        )

    # A stratum covers every bucket, or one bucket per row if it has fewer rows than buckets.
    return (
        strata_df.withColumn(
            "step", explode(sequence(lit(0), least(total, lit(num_buckets)) - 1))
        )
        .withColumn(
            "band",
            when(
                total < num_buckets, _stratified_bucket(step, phase, num_buckets)
            ).otherwise(step),
        )
        .groupBy("band")
        .agg(
            F.sum(count_ranks_below(bucket + 1) - count_ranks_below(bucket)).alias(
                "count"
            )
        )
    )


def _rank_within_groups(
    rows: DataFrame,
    bucket_sizes_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the group's ``total`` row count.

    ``band`` must be non-decreasing in ``order``, and ``bucket_sizes_df`` must hold the row ``count``
    per group and bucket. Only these counts are shuffled to a single task per group.
    """
    group_window = Window.partitionBy(struct(lit(0), *group_cols))
    offsets_df = bucket_sizes_df.select(
        *group_cols,
        "band",
        (F.sum("count").over(group_window.orderBy("band")) - col("count")).alias(
            "offset"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*group_cols, "band").orderBy(*order)
    )
    return rows.join(offsets_df, [*group_cols, "band"]).withColumn(
        "rank", col("offset") + bucket_row_number - 1
    )
