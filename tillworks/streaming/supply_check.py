"""Reconciliation of units bought and sold per product across the stock and order streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.plans.stock import (
    stock_movements,
    aggregate_supply,
    flag_oversold_products,
)
from tillworks.sinks.store import LoadTransaction, Store, Table
from tillworks.streaming.runner import write_stream_to_store

PRODUCTS = Table(
    "products",
    "product_id string, total_bought bigint, total_sold bigint, is_valid boolean",
    key=("product_id",),
)


def start(
    orders: DataFrame, stock: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track units bought and sold per product, and flag oversold products.

    The streams are unioned rather than joined, so the state holds one row per product regardless of
    how far apart its purchases and sales arrive.
    """
    supply_totals = aggregate_supply(stock_movements(orders, stock))
    return write_stream_to_store(
        supply_totals, output, _upsert, interval, output_mode="update"
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the supply check result for each product seen in both streams."""
    return Store(spark, output).read(PRODUCTS)


def _upsert(load: LoadTransaction, changed: DataFrame) -> None:
    load.add(PRODUCTS, flag_oversold_products(changed))
