"""Top-k, running totals and medians that avoid shuffling a whole group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillworks.workspace import checkpoint


def desc_with_tie_breaks(metric_col: str, *tie_break_cols: str) -> list[Column]:
    """Build a sort order: metric descending (nulls last), then tie-breakers ascending (nulls first)."""
    return [
        desc_nulls_last(metric_col),
        *(asc_nulls_first(name) for name in tie_break_cols),
    ]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order. Each task emits only its local top ``k``."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``place``.

    Spark also applies limits of up to 1,000 before the shuffle, so each input task emits at most
    ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's running sum within its group as ``<name>``, and its total as ``<name>_end``.

    A plain window would sort each group in a single task. Instead, rows are range partitioned and
    summed in parallel, and each partition is offset by the subtotals of the preceding partitions.
    ``order_by`` must be unique within a group. If ``group_cols`` is empty, all rows form one group.
    """
    # Range boundaries are recomputed each time the plan runs, so checkpoint to keep them stable.
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = checkpoint(
        partitioned.withColumn("_group", struct(lit(0).alias("_all"), *group_cols))
    )

    subtotals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_end") for name in values),
    )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: col(name) + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(sums)
        .drop("_group", "_range")
    )


def contains_lower_median(
    weight: Column, running_total: Column, total: Column
) -> Column:
    """Check whether a value that occurs ``weight`` times covers position ceil(total / 2)."""
    return (2 * running_total >= total) & (2 * (running_total - weight) < total)


def lower_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compute each group's exact lower ``median``, optionally weighting rows by ``weight``.

    Only distinct values are shuffled and sorted.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    histogram = df.groupBy(*group_cols, value_col).agg(frequency.alias("weight"))
    cumulative = running_totals(
        histogram, group_cols, [asc(value_col)], {"seen": col("weight")}
    )
    is_median = contains_lower_median(col("weight"), col("seen"), col("seen_end"))
    return cumulative.filter(is_median).select(
        *group_cols, col(value_col).alias("median")
    )
