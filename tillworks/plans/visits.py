"""Sessionization: group each client's orders into visits separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    hour,
    lag,
    lit,
    make_dt_interval,
    minute,
    unix_date,
    when,
    zeroifnull,
)

from tillworks.functions.money import to_amount
from tillworks.plans.orders import dated_orders
from tillworks.workspace import stored


def client_visits(orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Number each client's visits in time order, with their time range, product count, units and amount.

    An order starts a new visit if it is more than ``gap_minutes`` after the previous one. Orders are
    grouped into time buckets of that length, so a bucket never spans two visits. Each client's window
    partition therefore sorts only one row per bucket, regardless of order volume.
    """
    epoch_day = unix_date(col("ordered_at").cast("date")).cast("bigint")
    epoch_minute = (epoch_day * 24 + hour("ordered_at")) * 60 + minute("ordered_at")
    purchases = stored(
        dated_orders(orders.dropna(subset="client_id"))
        .groupBy(
            "client_id", floor(epoch_minute / gap_minutes).alias("slot"), "product_id"
        )
        .agg(
            F.min("ordered_at").alias("started_at"),
            F.max("ordered_at").alias("ended_at"),
            count("*").alias("rows"),
            F.sum("quantity").alias("units"),
            F.sum("cents").alias("cents"),
        ),
        "purchases",
    )
    time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    client_window = Window.partitionBy("client_id").orderBy("slot")
    is_same_visit = col("started_at") - lag("ended_at").over(
        client_window
    ) <= make_dt_interval(mins=lit(gap_minutes))
    bucket_visits = (
        purchases.groupBy("client_id", "slot")
        .agg(*time_bounds)
        .withColumn("opens", when(is_same_visit, 0).otherwise(1))
        .select(
            "client_id", "slot", F.sum("opens").over(client_window).alias("visit_no")
        )
    )
    return (
        purchases.join(bucket_visits, ["client_id", "slot"])
        .groupBy("client_id", "visit_no")
        .agg(
            *time_bounds,
            F.sum("rows").alias("order_rows"),
            count_distinct("product_id").alias("product_count"),
            zeroifnull(F.sum("units")).alias("units"),
            to_amount(zeroifnull(F.sum("cents"))).alias("amount"),
        )
    )
