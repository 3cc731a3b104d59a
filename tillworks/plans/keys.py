"""Distribution of orders across candidate partition keys, profiled before repartitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.operators.ranking import contains_lower_median
from tillworks.operators.sketches import find_frequent_values, estimate_range_bounds
from tillworks.plans.orders import typed_orders
from tillworks.sources.files import create_local_dataframe

NUM_PARTITIONS = 15


def key_skew_report(orders: DataFrame, pieces: int = NUM_PARTITIONS) -> DataFrame:
    """Compute exact skew statistics for four candidate keys in one scan. Null is counted as a value.

    ``oversized_keys`` counts the values with too many rows to fit in one of ``pieces`` equal partitions.
    The window runs only over distinct group sizes, of which there are fewer than sqrt(2n) for n rows.
    """
    month_placeholder = lit(0)
    candidates = {
        "id": ("id", month_placeholder),
        "client_id": ("client_id", month_placeholder),
        "product_id": ("product_id", month_placeholder),
        "product_month": ("product_id", F.month("ordered_at")),
    }
    key_structs = [
        struct(
            lit(index).alias("number"), col(column).alias("value"), month.alias("month")
        )
        for index, (column, month) in enumerate(candidates.values())
    ]
    size_histogram = (
        typed_orders(orders)
        .select(inline(array(*key_structs)))
        .groupBy("number", "value", "month")
        .agg(count("*").alias("rows"))
        .groupBy("number", "rows")
        .agg(count("*").alias("keys"))
    )
    candidate_names = create_local_dataframe(
        orders.sparkSession, enumerate(candidates), "number int, candidate string"
    )
    group_size = col("rows")
    key_count = col("keys")
    candidate_window = Window.partitionBy("number")
    is_median = contains_lower_median(
        key_count,
        F.sum(key_count).over(candidate_window.orderBy(group_size)),
        F.sum(key_count).over(candidate_window),
    )
    is_oversized = group_size * pieces > F.sum(group_size * key_count).over(
        candidate_window
    )
    return (
        candidate_names.join(size_histogram, "number", "left")
        .withColumns({"is_median": is_median, "is_oversized": is_oversized})
        .groupBy("number", "candidate")
        .agg(
            zeroifnull(F.sum(key_count)).alias("key_count"),
            F.max(group_size).alias("largest_rows"),
            F.max(when(col("is_median"), group_size)).alias("median_rows"),
            (F.max(group_size) / F.sum(group_size * key_count)).alias("largest_share"),
            F.sum(when(col("is_oversized"), key_count).otherwise(0)).alias(
                "oversized_keys"
            ),
        )
        .drop("number")
    )


def range_bounds(
    df: DataFrame,
    columns: Sequence[str] = ("id", "client_id", "product_id"),
    pieces: int = NUM_PARTITIONS,
) -> DataFrame:
    """Estimate bounds that split each column's non-null values into equal-sized ranges, within 1%."""
    bounds = estimate_range_bounds(df, {name: col(name) for name in columns}, pieces)
    return bounds.withColumnRenamed("name", "candidate")


def heavy_keys(
    df: DataFrame,
    columns: Sequence[str] = ("client_id", "product_id"),
    min_share: float = 0.004,
    error: float = 0.001,
) -> DataFrame:
    """Return all values with a frequency of at least ``min_share``, and none below ``min_share - error``."""
    frequent_values = find_frequent_values(df, columns, min_share, error)
    return frequent_values.withColumnsRenamed(
        {"column": "candidate", "value": "key_value"}
    )
