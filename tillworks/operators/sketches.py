"""Bounded-memory approximations: frequent values, quantiles and range partition bounds."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    rand,
    size,
    sort_array,
    spark_partition_id,
)

# Sketches are merged in two stages so that no task receives one from every input partition.
_SKETCHES_PER_MERGE = 512

# KLL sketch size. Keeps the rank error below 0.02% of the row count with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384

# At this sample size, the probability that a bound is off by 1% of the rows is below 1e-8
# (Dvoretzky-Kiefer-Wolfowitz), regardless of table size.
_RANGE_SAMPLE_SIZE = 100_000


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, error: float
) -> DataFrame:
    """Find values with an estimated frequency of at least ``min_share``, in a single pass.

    Returns ``column``, ``value``, ``estimated_rows`` and the exact ``table_rows``. Estimates never
    undercount, and overcount by at most ``error`` times the row count; ``error`` must not exceed a
    third of ``min_share``. Null is counted as a value. All columns must have the same type.
    """
    max_items_tracked = math.ceil(3 / error)
    max_results = math.ceil(1 / (min_share - error))
    sketches = array(
        *(
            _call_with_literal("approx_top_k_accumulate", col(name), max_items_tracked)
            for name in columns
        )
    )
    partial_sketches = df.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        map_from_arrays(lit(list(columns)), sketches).alias("by_name"),
    )
    merged_sketch = _call_with_literal(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        partial_sketches.select("rows", explode("by_name").alias("column", "sketch"))
        .groupBy("column")
        .agg(
            _call_with_literal(
                "approx_top_k_estimate", merged_sketch, max_results
            ).alias("top"),
            F.sum("rows").alias("table_rows"),
        )
        .select("column", inline("top").alias("value", "estimated_rows"), "table_rows")
        .filter(col("estimated_rows") >= min_share * col("table_rows"))
    )


def quantiles_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return each group's exact ``row_count`` and approximate ``quantiles``, without interpolation."""
    sketch = _call_with_literal(
        "kll_sketch_agg_double", col(value_col), _QUANTILE_SKETCH_SIZE
    )
    partial_sketches = df.groupBy(*group_cols, _merge_group()).agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )
    merged_sketch = _call_with_literal(
        "kll_merge_agg_double", col("sketch"), _QUANTILE_SKETCH_SIZE
    )
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        _call_with_literal(
            "kll_sketch_get_quantile_double", merged_sketch, list(probabilities)
        ).alias("quantiles"),
    )


def estimate_range_bounds(
    df: DataFrame, keys: Mapping[str, Column], num_partitions: int
) -> DataFrame:
    """Estimate each key's bounds for equal-sized ranges, as ``name``, ``cut_no`` and ``bound``.

    Spark's quantile sketches are numeric only, so this counts the values in one pass and samples
    them in another, as range partitioning does. Keys must share one orderable type. Nulls are
    ignored, and the result is exact for small tables. ``cut_no`` starts at 1.
    """
    value_counts = df.agg(array(*map(count, keys.values()))).scalar()
    values = df.select(posexplode(array(*keys.values())).alias("number", "key"))
    sample = values.filter(
        rand(seed=0) * get(value_counts, "number") < _RANGE_SAMPLE_SIZE
    )
    sorted_values = col("in_order")
    position = ceil(
        size(sorted_values).cast("bigint") * col("cut_no") / num_partitions
    ).cast("int")
    return (
        sample.groupBy(get(lit(list(keys)), "number").alias("name"))
        .agg(sort_array(collect_list("key")).alias("in_order"))
        .filter(size(sorted_values) > 0)
        .withColumn(
            "cut_no", explode(lit(list(range(1, num_partitions))).cast("array<int>"))
        )
        .select("name", "cut_no", element_at(sorted_values, position).alias("bound"))
    )


def _merge_group() -> Column:
    return floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("_merge_group")


def _call_with_literal(
    function_name: str, column: Column, literal: int | list[float]
) -> Column:
    return call_function(function_name, column, lit(literal))
