"""Cost of goods sold under first-in, first-out (FIFO) inventory costing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, least, zeroifnull

from tillworks.functions.money import divide_half_even, to_amount
from tillworks.functions.times import month_label, month_number
from tillworks.operators.as_of import as_of_join
from tillworks.plans.orders import dated_orders, is_paid


def fifo_gross_margin(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Return monthly revenue, cost of goods and margin per product, from paid orders with a valid time.

    Each day's purchases form one lot. The n-th unit sold is costed as the n-th unit purchased, even
    if it was purchased after the sale. ``uncovered_units`` have no matching purchase and no cost.
    Units are not matched individually: monthly cost is the change in cumulative cost of goods sold.
    """
    day = col("ordered_at").cast("date")
    month = month_number(col("ordered_at"))
    lots = _cumulative_totals(stock, day).selectExpr(
        "product_id",
        "units_so_far - units AS units_before",
        "cents_so_far - cents AS cents_before",
        "units AS lot_units",
        "cents AS lot_cents",
    )
    # A lot becomes active once cumulative units sold reach the total units of all earlier lots.
    lot_starts = lots.withColumn("units_so_far", col("units_before"))
    monthly_sales = as_of_join(
        _cumulative_totals(orders, month), lot_starts, ["product_id"], "units_so_far"
    )
    consumed_units = least(col("units_so_far") - col("units_before"), "lot_units")
    consumed_cents = divide_half_even(
        consumed_units * col("lot_cents"), col("lot_units")
    )

    def compute_monthly_delta(running_total: Column) -> Column:
        previous_total = lag(running_total).over(
            Window.partitionBy("product_id").orderBy("units_so_far")
        )
        return zeroifnull(running_total) - zeroifnull(previous_total)

    cost = compute_monthly_delta(col("cents_before") + consumed_cents)
    return monthly_sales.withColumn("cost", cost).select(
        "product_id",
        month_label(col("period")).alias("order_month"),
        "units",
        (
            col("units") - compute_monthly_delta(col("units_before") + consumed_units)
        ).alias("uncovered_units"),
        to_amount(col("cents")).alias("revenue"),
        to_amount(col("cost")).alias("cost_of_goods"),
        to_amount(col("cents") - col("cost")).alias("gross_margin"),
    )


def _cumulative_totals(orders: DataFrame, period: Column) -> DataFrame:
    """Return units and cents per product and ``period``, with their running totals."""
    product_window = Window.partitionBy("product_id").orderBy("period")
    measures = {"units": "quantity", "cents": "cents"}
    return (
        dated_orders(orders)
        .filter(is_paid())
        .groupBy("product_id", period.alias("period"))
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
        .withColumns(
            {f"{name}_so_far": F.sum(name).over(product_window) for name in measures}
        )
    )
