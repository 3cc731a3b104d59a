"""Collect the most frequent entries from an arbitrarily large table of counts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count


def collect_most_frequent(df: DataFrame, count_col: Column, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest counts above 1, keeping or dropping ties together.

    The cutoff comes from a histogram, so no task has to sort the rows or merge per-partition top-k
    lists. Counts that sum to ``n`` have fewer than ``sqrt(2n)`` distinct values.
    """
    histogram = (
        df.filter(count_col > 1)
        .groupBy(count_col.alias("value"))
        .agg(count("*"))
        .collect()
    )
    cutoff, cumulative_rows = 1, 0
    for value, row_count in sorted(histogram, reverse=True):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            cutoff = value
            break
    return df.filter(count_col > cutoff).toArrow()
