"""Reports on top clients, orders from unknown clients, and units purchased versus units sold."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.ranking import desc_with_tie_breaks
from tillworks.plans.clients import best_clients, unknown_client_orders
from tillworks.plans.stock import product_supply_check
from tillworks.sinks.attempts import Attempt, IfExists
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import ALL_SHARDS_GLOB, read_delivery


def write_reports(
    reports: Attempt, orders: DataFrame, stock: DataFrame, clients: DataFrame
) -> None:
    """Write the three reports sequentially, skipping any the attempt has already completed."""
    sort_order = desc_with_tie_breaks("total_amount", "total_transactions", "client_id")
    reports.write("best_clients", best_clients(orders, clients).orderBy(*sort_order))
    reports.write("invalid_clients", unknown_client_orders(orders, clients))
    reports.write("product_stats", product_supply_check(orders, stock))


def run(
    spark: SparkSession,
    orders: str,
    stock: str,
    clients: str,
    output: str,
    attempt: int,
    *,
    pattern: str = ALL_SHARDS_GLOB,
    if_exists: IfExists = IfExists.REFUSE,
) -> Attempt:
    """Write the top clients, unknown clients' orders and the supply check as three CSV reports."""
    raw_orders = read_delivery(spark, orders, schemas.CLIENT_ORDERS, pattern)
    raw_stock = read_delivery(
        spark, stock, "product_id string, quantity bigint", pattern
    )
    raw_clients = read_delivery(spark, clients, schemas.SHOP_CLIENTS, pattern)
    with (
        Attempt(spark, output, attempt, if_exists) as reports,
        sound_copy(
            raw_orders.drop("ordered_at", "delivered_on"), reports.folder, "orders"
        ) as valid_orders,
        sound_copy(raw_stock, reports.folder, "stock") as valid_stock,
        sound_copy(
            raw_clients.drop("delivered_on"), reports.folder, "clients"
        ) as valid_clients,
    ):
        write_reports(reports, valid_orders, valid_stock, valid_clients)
    return reports
