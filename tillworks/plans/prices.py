"""Unit price reports: outliers, weekly price drops and their sales lift, and price elasticity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, regr_slope, when

from tillworks.functions.money import divide_half_even, to_amount
from tillworks.functions.times import week_start
from tillworks.operators.ranking import lower_median
from tillworks.operators.skew import HotKeys, lookup_join
from tillworks.plans.discounts import DISCOUNT_PERCENT
from tillworks.plans.orders import dated_orders, is_paid, priced_orders
from tillworks.workspace import checkpoint


def unit_price_outliers(orders: DataFrame, factor: int = 2) -> DataFrame:
    """Return orders whose unit price is more than ``factor`` times above or below the product median."""
    sales = priced_orders(orders).select("id", "product_id", "unit_cents")
    median_prices = lower_median(sales, ["product_id"], "unit_cents")
    price = col("unit_cents")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        HotKeys.find(orders, "product_id")
        .join(sales, median_prices)
        .filter(direction.isNotNull())
        .select(
            col("id").alias("order_id"),
            "product_id",
            to_amount(price).alias("unit_price"),
            to_amount(median).alias("usual_price"),
            direction.alias("direction"),
        )
    )


def price_drop_weeks(orders: DataFrame, min_drop_percent: int = 5) -> DataFrame:
    """Find weeks when most of a product's paid orders were at least ``min_drop_percent`` below its median price.

    ``lift`` is the week's units divided by the mean of the product's non-drop weeks, or null if it has
    none. Prices are observed only through orders, so weeks without sales are excluded from both groups.
    """
    weekly_sales_by_price = checkpoint(
        priced_orders(dated_orders(orders))
        .filter(is_paid())
        .groupBy(
            "product_id",
            week_start(col("ordered_at")).alias("week_start"),
            "unit_cents",
        )
        .agg(
            count("*").alias("rows"),
            F.sum("quantity").alias("units"),
            F.sum("cents").alias("cents"),
        )
    )
    median_prices = lower_median(
        weekly_sales_by_price, ["product_id"], "unit_cents", weight=col("rows")
    )
    price_drop = col("median") - col("unit_cents")
    is_price_drop = price_drop * 100 >= col("median") * min_drop_percent
    weekly_sales = (
        lookup_join(weekly_sales_by_price, median_prices, "product_id")
        .groupBy("product_id", "week_start")
        .agg(
            to_amount(F.max("median")).alias("usual_price"),
            to_amount(divide_half_even(F.sum("cents"), F.sum("units"))).alias(
                "week_price"
            ),
            F.sum("units").alias("units"),
            (F.sum(when(is_price_drop, 1).otherwise(-1) * col("rows")) > 0).alias(
                "is_drop"
            ),
        )
    )
    baseline_units = avg(when(~col("is_drop"), col("units")))
    lift = col("units") / baseline_units.over(Window.partitionBy("product_id"))
    return weekly_sales.withColumn("lift", lift).filter("is_drop").drop("is_drop")


def discount_response_fit(
    orders: DataFrame,
    percent: int = DISCOUNT_PERCENT,
    min_rows: int = 10,
    min_spread_percent: int = 5,
) -> DataFrame:
    """Estimate each product's price elasticity of order quantity and the discount's implied ``uplift``.

    The elasticity is the least-squares slope of ln(quantity) on ln(unit price). It is null for
    products with too few orders or too little price variation for a reliable fit.
    """
    regression_stats = (
        priced_orders(orders)
        .filter(col("unit_cents") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("order_rows"),
            regr_slope(log("quantity"), log("unit_cents")).alias("slope"),
            F.min("unit_cents").alias("lowest"),
            F.max("unit_cents").alias("highest"),
        )
    )
    has_min_spread = col("highest") * 100 >= col("lowest") * (100 + min_spread_percent)
    elasticity = when((col("order_rows") >= min_rows) & has_min_spread, col("slope"))
    return regression_stats.select(
        "product_id",
        "order_rows",
        elasticity.alias("elasticity"),
        F.pow((100 - percent) / 100, elasticity).alias("uplift"),
    )
