"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnull, last, struct


def as_of_join(
    df: DataFrame, changes: DataFrame, join_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Join each row to the latest change with the same keys at or before its ``order_col`` value.

    Unmatched rows get nulls; null keys and order values never match. ``changes`` must be unique per
    key and order value. Both sides are unioned and sorted, which avoids join fan-out. Each key is
    processed in a single task, so first aggregate both sides to a bounded granularity, such as days.
    """
    match_cols = [*join_keys, order_col]
    payload = struct(*(name for name in changes.columns if name not in match_cols))
    packed_changes = changes.dropna(subset=match_cols).select(
        *match_cols, payload.alias("_change")
    )
    running_window = (
        Window.partitionBy(*join_keys)
        .orderBy(order_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(packed_changes, allowMissingColumns=True)
        .withColumn("_is_row", isnull("_change"))
        .withColumn("_change", last("_change", ignorenulls=True).over(running_window))
        .filter("_is_row")
        .select(*df.columns, "_change.*")
    )
