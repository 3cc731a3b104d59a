"""Current orders and product totals. Resent orders are deduplicated and corrections are upserted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, zeroifnull

from tillworks.functions.money import CENTS_TYPE, to_amount
from tillworks.plans.orders import PRECEDENCE_COLUMNS, with_cents
from tillworks.sinks.store import LoadTransaction, Store, Table, apply_load
from tillworks.sources import schemas
from tillworks.workspace import columnar_copy

ORDERS = Table(
    "orders",
    f"id string, client_id string, product_id string, quantity bigint, cents {CENTS_TYPE}, "
    "ordered_at string, delivered_on date",
    key=("id",),
)
TOTALS = Table(
    "product_totals",
    f"product_id string, order_count bigint, units bigint, cents {CENTS_TYPE}",
    key=("product_id",),
)
ORDERS_WITHOUT_ID = Table("without_id", schemas.CLIENT_ORDERS)


def add_load(orders: DataFrame, root: str, load_id: str) -> bool:
    """Upsert a batch of orders and update the totals; return False if the load was already applied.

    Only changed orders and totals are written, and both tables are committed atomically.
    """
    return apply_load(orders, root, load_id, _upsert_orders)


def read_product_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the order count, units and revenue of each product that has current orders."""
    totals = Store(spark, root).read(TOTALS).filter(col("order_count") > 0)
    return totals.withColumn("revenue", to_amount(col("cents"))).drop("cents")


def _upsert_orders(load: LoadTransaction, orders: DataFrame) -> None:
    load.add(ORDERS_WITHOUT_ID, orders.filter(isnull("id")))
    incoming = with_cents(orders.dropna(subset="id"))
    record = struct(*PRECEDENCE_COLUMNS)
    latest = incoming.groupBy("id").agg(F.max(record).alias("new"))
    existing = load.read(ORDERS, matching=latest.select("id")).select(
        "id", record.alias("old")
    )
    is_change = isnull("old") | (col("new") > col("old"))

    with columnar_copy(
        latest.join(existing, "id", "left").filter(is_change)
    ) as changes:
        load.add(ORDERS, changes.select("id", "new.*"))
        additions = changes.select(*_signed_measures("new", 1))
        retractions = changes.dropna(subset="old").select(*_signed_measures("old", -1))
        load.accumulate(TOTALS, additions.union(retractions))


def _signed_measures(order_col: str, sign: int) -> list[Column]:
    order = col(order_col)
    return [
        order.product_id.alias("product_id"),
        lit(sign).alias("order_count"),
        (zeroifnull(order.quantity) * sign).alias("units"),
        (zeroifnull(order.cents) * sign).alias("cents"),
    ]
