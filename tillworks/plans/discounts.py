"""Discount reports: the current discount list, its monthly history and a margin check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, sequence, when

from tillworks.functions.money import discounted, divide_half_even, to_amount
from tillworks.functions.times import month_label, month_number, months_before
from tillworks.operators.ranking import desc_with_tie_breaks, top_k, top_k_per_group
from tillworks.plans.orders import dated_orders, is_paid, trailing_orders, with_cents
from tillworks.workspace import checkpoint

# Default discount policy: 10% off the ten best sellers of the last six months.
DISCOUNT_PERCENT = 10
DISCOUNT_LIST_SIZE = 10
PERIOD_MONTHS = 6


def discount_sort_order() -> list[Column]:
    """Return the sort order used to rank products for the discount list."""
    return desc_with_tie_breaks("total_items_sold", "product_id")


def with_discount_prices(products: DataFrame, percent: int) -> DataFrame:
    """Replace summed ``cents`` with the rounded unit price before and after the discount."""
    unit_cents = divide_half_even(col("cents"), col("total_items_sold"))
    # Use a single projection: with two, Spark misses the top-k optimization and sorts all products.
    price_columns = {
        "unit_product_price": to_amount(unit_cents),
        "new_unit_product_price": to_amount(discounted(unit_cents, percent)),
    }
    return products.withColumns(price_columns).drop("cents")


def discount_list(
    orders: DataFrame,
    months: int = PERIOD_MONTHS,
    k: int = DISCOUNT_LIST_SIZE,
    percent: int = DISCOUNT_PERCENT,
) -> DataFrame:
    """Return the ``k`` best sellers of the data's last ``months`` months, with old and new unit prices."""
    product_totals = (
        trailing_orders(orders, months)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_items_sold"),
            count("id").alias("total_registered_sales"),
            F.sum("cents").alias("cents"),
        )
    )
    return with_discount_prices(
        top_k(product_totals, discount_sort_order(), k), percent
    )


def discount_history(
    orders: DataFrame,
    months: int = PERIOD_MONTHS,
    k: int = DISCOUNT_LIST_SIZE,
    percent: int = DISCOUNT_PERCENT,
) -> DataFrame:
    """Return the discount list as of the last order of each month.

    Each trailing period covers ``months`` full calendar months and the end of the preceding month.
    Orders are pre-aggregated by product, month and side of that month's cutoff, so only the
    aggregates are exploded into the periods that include them.
    """
    sales = dated_orders(orders).withColumn("month", month_number(col("ordered_at")))
    # One row per calendar month, so both broadcasts below stay small.
    periods = checkpoint(
        sales.groupBy(col("month").alias("as_of")).agg(
            months_before(F.max("ordered_at"), months).alias("start")
        )
    )
    cutoffs = periods.select((col("as_of") - months).alias("month"), "start")
    max_month_offset = when(col("ordered_at") >= col("start"), months).otherwise(
        months - 1
    )
    product_totals = (
        sales.join(broadcast(cutoffs), "month", "left")
        .groupBy("product_id", "month", max_month_offset.alias("reach"))
        .agg(F.sum("quantity").alias("units"), F.sum("cents").alias("cents"))
        .repartition("product_id")
        .withColumn("as_of", explode(sequence("month", col("month") + col("reach"))))
        .join(broadcast(periods), "as_of", "left_semi")
        .groupBy("product_id", "as_of")
        .agg(F.sum("units").alias("total_items_sold"), F.sum("cents").alias("cents"))
    )
    top_products = top_k_per_group(
        product_totals, ["as_of"], discount_sort_order(), k
    ).select(
        month_label(col("as_of")).alias("as_of_month"),
        "place",
        "product_id",
        "total_items_sold",
        "cents",
    )
    return with_discount_prices(top_products, percent)


def discount_margin_check(
    orders: DataFrame, stock: DataFrame, percent: int = DISCOUNT_PERCENT
) -> DataFrame:
    """Check whether the discounted price covers the cost of each product both purchased and sold."""
    prices = average_unit_cents(orders).withColumnRenamed("unit_cents", "price")
    costs = average_unit_cents(stock).withColumnRenamed("unit_cents", "cost")
    offers = prices.join(costs, "product_id").withColumn(
        "offer", discounted(prices.price, percent)
    )
    margin = col("offer") - col("cost")
    return offers.select(
        "product_id",
        to_amount(col("price")).alias("unit_price"),
        to_amount(col("cost")).alias("unit_cost"),
        to_amount(col("offer")).alias("discounted_price"),
        to_amount(margin).alias("discounted_margin"),
        (margin >= 0).alias("covers_cost"),
    )


def average_unit_cents(orders: DataFrame) -> DataFrame:
    """Return each product's average ``unit_cents`` over orders with a positive quantity and total."""
    return (
        with_cents(orders)
        .filter(is_paid())
        .groupBy("product_id")
        .agg(divide_half_even(F.sum("cents"), F.sum("quantity")).alias("unit_cents"))
    )
