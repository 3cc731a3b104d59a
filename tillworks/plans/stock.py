"""Inventory reports that reconcile stock purchases with sales."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    date_sub,
    greatest,
    isnotnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tillworks.functions.money import divide_half_even, to_amount
from tillworks.functions.times import parse_time
from tillworks.plans.orders import dated_orders, typed_orders, with_cents


def stock_movements(orders: DataFrame, stock: DataFrame, *columns: str) -> DataFrame:
    """Union batch or streaming stock and order rows with a product id. ``is_stock`` marks the source."""
    purchases = stock.select(
        "product_id", "quantity", *columns, lit(True).alias("is_stock")
    )
    sales = orders.select(
        "product_id", "quantity", *columns, lit(False).alias("is_stock")
    )
    return purchases.union(sales).filter(isnotnull("product_id"))


def aggregate_supply(movements: DataFrame, **extra_aggregates) -> DataFrame:
    """Total each product's :func:`stock_movements` rows and units by source, plus ``extra_aggregates``."""
    is_stock = col("is_stock")
    return movements.groupBy("product_id").agg(
        count_if(is_stock).alias("stock_rows"),
        count_if(~is_stock).alias("order_rows"),
        F.sum(when(is_stock, col("quantity"))).alias("total_bought"),
        F.sum(when(~is_stock, col("quantity"))).alias("total_sold"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def flag_oversold_products(totals: DataFrame) -> DataFrame:
    """Filter :func:`aggregate_supply` output to products in both sources, and flag oversold ones."""
    return totals.filter((col("stock_rows") > 0) & (col("order_rows") > 0)).select(
        "product_id",
        "total_bought",
        "total_sold",
        (col("total_bought") >= col("total_sold")).alias("is_valid"),
    )


def product_supply_check(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Check whether units bought cover units sold for each product present in both tables."""
    return flag_oversold_products(aggregate_supply(stock_movements(orders, stock)))


def stock_reconciliation(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute the balance, status and value at average cost of every product in either table."""
    is_paid_stock = col("is_stock") & (col("quantity") > 0) & (col("cents") > 0)
    totals = aggregate_supply(
        with_cents(stock_movements(orders, stock, "total")),
        paid_cents=F.sum(when(is_paid_stock, col("cents"))),
        paid_units=F.sum(when(is_paid_stock, col("quantity"))),
    )
    bought = zeroifnull("total_bought")
    sold = zeroifnull("total_sold")
    balance = bought - sold
    status = (
        when(col("stock_rows") == 0, "never_stocked")
        .when(col("order_rows") == 0, "never_sold")
        .when(balance < 0, "oversold")
        .when(balance == 0, "sold_out")
        .otherwise("in_stock")
    )
    unit_cost_cents = divide_half_even(col("paid_cents"), col("paid_units"))
    return totals.select(
        "product_id",
        bought.alias("bought"),
        sold.alias("sold"),
        balance.alias("balance"),
        status.alias("status"),
        to_amount(unit_cost_cents).alias("unit_cost"),
        to_amount(balance.cast("double") * unit_cost_cents).alias("stock_value"),
    )


def stock_shortage_periods(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Find the periods in which a product's running stock balance was negative.

    ``recovered_on`` is the first day back at 0 or more, or null for an ongoing shortage. Movements
    are netted first, so each window partition has at most one row per day, regardless of sales volume.
    """
    signed_quantity = when(col("is_stock"), col("quantity")).otherwise(-col("quantity"))
    daily_changes = (
        dated_orders(
            stock_movements(orders, stock, "total", "ordered_at").dropna(
                subset="quantity"
            )
        )
        .groupBy("product_id", col("ordered_at").cast("date").alias("day"))
        .agg(F.sum(signed_quantity).alias("change"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    is_oversold = col("balance") < 0
    # Gaps and islands: a shortage and its recovery day share the same count of prior non-negative days.
    period_id = count_if(~is_oversold).over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_changes.withColumn("balance", F.sum("change").over(product_window))
        .withColumn("run", period_id)
        .groupBy("product_id", "run")
        .agg(
            F.min("day").alias("short_from"),
            F.min(when(~is_oversold, col("day"))).alias("recovered_on"),
            F.min("balance").alias("worst_balance"),
        )
        .filter(col("worst_balance") < 0)
        .drop("run")
    )


def reorder_advice(
    orders: DataFrame,
    stock: DataFrame,
    history_days: int = 91,
    lead_days: int = 14,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the reorder quantity for each product sold in the last ``history_days`` of the data.

    ``reorder_point`` is the stock that covers ``lead_days`` with probability ``service_level``. It
    assumes independent daily demand with the recent mean and variance, including days without sales.
    """
    history_start = date_sub(F.max("ordered_at").cast("date"), history_days - 1).cast(
        "string"
    )
    is_recent = col("ordered_at") >= typed_orders(orders).agg(history_start).scalar()
    mean = F.sum("units") / history_days
    variance = greatest(F.sum(F.pow("units", 2)) / history_days - mean * mean, lit(0))
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(variance * lead_days)
    quantity = col("quantity")
    balance = col("balance")
    is_demand = ~col("is_stock") & is_recent & (quantity > 0)
    demand_day = when(is_demand, parse_time(col("ordered_at")).cast("date"))
    product_stats = (
        stock_movements(orders, stock, "ordered_at")
        .withColumn("day", demand_day)
        .groupBy("product_id", "day")
        .agg(
            F.sum(when(col("is_stock"), quantity).otherwise(-quantity)).alias("change")
        )
        .withColumn("units", when(isnotnull("day"), -col("change")))
        .groupBy("product_id")
        .agg(
            F.sum("change").alias("balance"),
            mean.alias("daily_units"),
            ceil(mean * lead_days + safety_stock).alias("reorder_point"),
        )
    )
    return product_stats.dropna(subset="daily_units").select(
        "product_id",
        balance,
        "daily_units",
        (greatest(balance, lit(0)) / col("daily_units")).alias("days_of_cover"),
        "reorder_point",
        greatest(col("reorder_point") - balance, lit(0)).alias("units_to_order"),
    )
