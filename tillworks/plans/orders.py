"""Typed views of client and stock orders, used as inputs to the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tillworks.functions.evaluation import evaluate_once
from tillworks.functions.money import divide_half_even, to_cents
from tillworks.functions.times import months_before, parse_time, format_time

# Among rows with the same id, the greatest by these columns is the current version. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "delivered_on",
    "quantity",
    "cents",
    "product_id",
    "client_id",
    "ordered_at",
)


def with_cents(orders: DataFrame) -> DataFrame:
    """Add a ``cents`` column holding ``total`` in exact cents."""
    return orders.withColumn("cents", to_cents(col("total")))


def typed_orders(orders: DataFrame) -> DataFrame:
    """Return all orders with ``cents`` added and ``ordered_at`` parsed to a timestamp (null if invalid)."""
    return with_cents(orders).withColumn("ordered_at", parse_time(col("ordered_at")))


def dated_orders(orders: DataFrame) -> DataFrame:
    """Return the :func:`typed_orders` that have a valid timestamp."""
    parsed_orders = orders.withColumn(
        "ordered_at", evaluate_once(parse_time(col("ordered_at")))
    )
    return with_cents(parsed_orders.filter(isnotnull("ordered_at")))


def priced_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a product id and a computable unit price, added as ``unit_cents``."""
    sales = with_cents(orders.filter(isnotnull("product_id") & (col("quantity") > 0)))
    unit_cents = divide_half_even(col("cents"), col("quantity"))
    return sales.withColumn("unit_cents", evaluate_once(unit_cents)).filter(
        isnotnull("unit_cents")
    )


def is_paid() -> Column:
    """Return a predicate for orders with a product id and positive ``quantity`` and ``cents``."""
    return isnotnull("product_id") & (col("quantity") > 0) & (col("cents") > 0)


def latest_order_time(orders: DataFrame) -> Column:
    """Return the latest valid order time as a literal. Trailing periods end at this time, not today."""
    latest_time = (
        typed_orders(orders).agg(F.max("ordered_at").cast("string")).first()[0]
    )
    return lit(latest_time).cast("timestamp_ntz")


def trailing_orders(orders: DataFrame, months: int) -> DataFrame:
    """Return the :func:`dated_orders` within ``months`` calendar months of the latest order, inclusive.

    Valid timestamps sort lexicographically, so the filter is applied to the raw string. Predicate
    pushdown then skips older row groups, and older rows are not parsed a second time.
    """
    period_start = typed_orders(orders).agg(
        format_time(months_before(F.max("ordered_at"), months))
    )
    return dated_orders(orders.filter(col("ordered_at") >= period_start.scalar()))
