"""Reports on hourly spending, discounts and the distribution of purchases per client."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import isnotnull, when

from tillworks.plans.discounts import DISCOUNT_PERCENT, PERIOD_MONTHS, discount_list
from tillworks.plans.sales import hourly_spending, purchase_histogram
from tillworks.sinks.attempts import Attempt, IfExists
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import ALL_SHARDS_GLOB, read_delivery


def run(
    spark: SparkSession,
    orders: str,
    output: str,
    attempt: int,
    *,
    months: int = PERIOD_MONTHS,
    percent: int = DISCOUNT_PERCENT,
    pattern: str = ALL_SHARDS_GLOB,
    if_exists: IfExists = IfExists.REFUSE,
) -> Attempt:
    """Write hourly spending, the discount list and purchases per client as three CSV reports.

    The discount list takes ``percent`` off the top-selling products of the last ``months`` months.
    """
    raw_orders = read_delivery(spark, orders, schemas.CLIENT_ORDERS, pattern)
    # Blank the ids: they would be the largest column in the copy, and only non-null counts are needed.
    pruned_orders = raw_orders.drop("delivered_on").withColumn(
        "id", when(isnotnull("id"), "")
    )
    with (
        Attempt(spark, output, attempt, if_exists) as reports,
        sound_copy(pruned_orders, reports.folder, "orders") as valid_orders,
    ):
        reports.write(
            "hours", hourly_spending(valid_orders).orderBy("average_spending", "hour")
        )
        discounts = discount_list(valid_orders, months, percent=percent)
        reports.write("discount", discounts.orderBy("total_items_sold", "product_id"))
        histogram = purchase_histogram(valid_orders)
        reports.write(
            "distribution", histogram.orderBy("clients_count", "purchases_count")
        )
    return reports
