"""Transitions between consecutive events in sequences of any length."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct, timestamp_diff

from tillworks.operators.skew import HotKeys


def transitions(
    events: DataFrame, key_col: str, time_col: str, item_col: str
) -> DataFrame:
    """Return ``source`` and ``target`` for each pair of consecutive events with different items.

    Each key's events are ordered by time, then item; none of the three columns may be null. A hot key's
    events are split into time buckets that are sorted in parallel, then linked across bucket boundaries.
    """
    events = events.select(key_col, time_col, item_col)
    hot_keys = HotKeys.find(events, key_col)
    if not hot_keys.salts:
        return _adjacent_pairs(
            events, [key_col], [time_col, item_col], item_col, item_col
        )

    is_hot = col(key_col).isin(list(hot_keys.salts))
    non_hot_pairs = _adjacent_pairs(
        events.filter(~is_hot), [key_col], [time_col, item_col], item_col, item_col
    )
    # Drop duplicate events: they share a timestamp, so bucketing cannot split them, and add no transitions.
    bucketed = _with_time_bucket(
        events.filter(is_hot), time_col, sum(hot_keys.salts.values())
    ).distinct()
    in_bucket_pairs = _adjacent_pairs(
        bucketed, [key_col, "_stretch"], [time_col, item_col], item_col, item_col
    )
    boundary_items = bucketed.groupBy(key_col, "_stretch").agg(
        F.min(struct(time_col, item_col))[item_col].alias("_first"),
        F.max(struct(time_col, item_col))[item_col].alias("_last"),
    )
    cross_bucket_pairs = _adjacent_pairs(
        boundary_items, [key_col], ["_stretch"], "_last", "_first"
    )
    return non_hot_pairs.unionByName(in_bucket_pairs).unionByName(cross_bucket_pairs)


def _adjacent_pairs(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[str],
    source_col: str,
    target_col: str,
) -> DataFrame:
    source = lag(source_col).over(Window.partitionBy(*group_cols).orderBy(*order_by))
    pairs = df.select(source.alias("source"), col(target_col).alias("target"))
    return pairs.filter(col("source") != col("target"))


def _with_time_bucket(events: DataFrame, time_col: str, num_buckets: int) -> DataFrame:
    """Assign events to chronologically numbered time buckets with roughly equal event counts."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    with_micros = events.withColumn(
        "_instant", timestamp_diff("MICROSECOND", epoch, time_col) * 1.0
    )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = with_micros.approxQuantile(
        "_instant", probabilities, relativeError=0.25 / num_buckets
    )
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_instant", outputCol="_stretch")
    return bucketizer.transform(with_micros).drop("_instant")
