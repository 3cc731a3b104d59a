"""Reports on units per product, units per client, and full order records for unknown clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.plans.clients import filter_unknown_client_orders
from tillworks.sinks.attempts import Attempt, IfExists
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import ALL_SHARDS_GLOB, read_delivery


def write_reports(reports: Attempt, orders: DataFrame, clients: DataFrame) -> None:
    """Write the three reports sequentially, skipping any the attempt has already completed."""
    units = F.sum("quantity").alias("quantity")
    reports.write("by_product", orders.groupBy("product_id").agg(units))
    reports.write("by_client", orders.groupBy("client_id").agg(units))
    reports.write("unknown_clients", filter_unknown_client_orders(orders, clients))


def run(
    spark: SparkSession,
    orders: str,
    clients: str,
    output: str,
    attempt: int,
    *,
    pattern: str = ALL_SHARDS_GLOB,
    if_exists: IfExists = IfExists.RESUME,
) -> Attempt:
    """Write units by product and client, and unknown clients' orders; resume an interrupted attempt."""
    raw_orders = read_delivery(spark, orders, schemas.CLIENT_ORDERS, pattern)
    raw_clients = read_delivery(spark, clients, "id string", pattern)
    with (
        Attempt(spark, output, attempt, if_exists) as reports,
        sound_copy(raw_orders, reports.folder, "orders") as valid_orders,
        sound_copy(raw_clients, reports.folder, "clients") as valid_clients,
    ):
        write_reports(reports, valid_orders, valid_clients)
    return reports
