"""Orders partitioned by calendar month and load: ``<root>/order_month=2024-05/load=<id>/``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring, when, zeroifnull

from tillworks import filesystem
from tillworks.functions.times import parse_time
from tillworks.sources import schemas

UNKNOWN_MONTH = "unknown"


def add_load(orders: DataFrame, root: str, load_id: str) -> bool:
    """Append orders to their month partitions; return False if the load was already applied.

    Other partitions are untouched. Partial output from an interrupted run of the same load is
    quarantined first, so every row is stored exactly once. Concurrent loads are not supported.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", load_id):
        raise ValueError(f"load id {load_id!r} cannot be used as a folder name")
    spark = orders.sparkSession
    commit_marker = f"{root}/_loads/{load_id}"
    if filesystem.exists(spark, commit_marker):
        return False
    _quarantine_partial_output(spark, root, load_id)

    has_valid_time = parse_time(col("ordered_at")).isNotNull()
    month = when(has_valid_time, substring("ordered_at", 1, 7)).otherwise(UNKNOWN_MONTH)
    rows = orders.withColumns({"order_month": month, "load": lit(load_id)})
    # Rebalance so a month with a few late-arriving rows gets one file and large months are split.
    rebalanced = rows.hint("rebalance", "order_month")
    rebalanced.write.partitionBy("order_month", "load").parquet(root, mode="append")
    filesystem.create_marker(spark, commit_marker)
    return True


def read_orders(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Read all orders, or a single month partition without listing or scanning the others."""
    schema = f"{schemas.CLIENT_ORDERS}, order_month string, load string"
    path = root if month is None else f"{root}/order_month={month}"
    return spark.read.schema(schema).option("basePath", root).parquet(path)


def summarize_months(spark: SparkSession, root: str, load_id: str) -> DataFrame:
    """Return the row count, total units and number of rows added by ``load_id`` for each month."""
    return (
        read_orders(spark, root)
        .groupBy("order_month")
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum("quantity")).alias("units"),
            count_if(col("load") == load_id).alias("added_rows"),
        )
    )


def _quarantine_partial_output(spark: SparkSession, root: str, load_id: str) -> None:
    # The next commit would publish any task output that a killed job left under _temporary.
    load_paths = [
        f"{root}/{month}/load={load_id}" for month in filesystem.list_names(spark, root)
    ]
    for path in (*load_paths, f"{root}/_temporary"):
        if filesystem.exists(spark, path):
            filesystem.set_aside(spark, path)
