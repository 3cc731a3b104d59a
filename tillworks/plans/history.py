"""Client history (SCD Type 2), which keeps past metrics stable when a client record changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, struct

from tillworks.functions.money import to_amount
from tillworks.functions.times import month_label, month_number
from tillworks.operators.as_of import as_of_join
from tillworks.plans.clients import RECORD_FIELDS, client_records, normalize_text
from tillworks.plans.orders import dated_orders


def client_history(clients: DataFrame) -> DataFrame:
    """Return client record versions, from ``valid_from`` (inclusive) to ``valid_until`` (exclusive).

    Unchanged records do not start a new version. Only the greatest record per client and day is kept,
    which bounds each window partition to one row per day. The current version has a null end date.
    """
    daily_records = (
        client_records(clients)
        .groupBy("client_id", col("delivered_on").alias("valid_from"))
        .agg(F.max(struct(*RECORD_FIELDS)).alias("record"))
    )
    client_window = Window.partitionBy("client_id").orderBy("valid_from")
    return (
        daily_records.withColumn("previous", lag("record").over(client_window))
        .filter("NOT record <=> previous")
        .withColumn("valid_until", lead("valid_from").over(client_window))
        .select("client_id", "record.*", "valid_from", "valid_until")
    )


def country_revenue_as_ordered(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Return monthly order counts and revenue by the client's country as of the order date.

    The country is trimmed and lowercased, or null if none was on record at that date.
    """
    daily_totals = (
        dated_orders(orders)
        .groupBy("client_id", col("ordered_at").cast("date").alias("day"))
        .agg(count("*").alias("order_rows"), F.sum("cents").alias("cents"))
    )
    country_history = client_history(clients).select(
        "client_id",
        col("valid_from").alias("day"),
        normalize_text(col("country")).alias("country"),
    )
    monthly_totals = (
        as_of_join(daily_totals, country_history, ["client_id"], "day")
        .groupBy(month_number(col("day")).alias("month"), "country")
        .agg(F.sum("order_rows").alias("order_rows"), F.sum("cents").alias("cents"))
    )
    return monthly_totals.select(
        month_label(col("month")).alias("order_month"),
        "country",
        "order_rows",
        to_amount(col("cents")).alias("revenue"),
    )
