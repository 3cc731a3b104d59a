"""Sales reports: product performance, hourly spending and purchase frequency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tillworks.functions.money import divide_half_even, to_amount
from tillworks.functions.times import hour_label, month_label, month_number
from tillworks.operators.ranking import desc_with_tie_breaks, running_totals
from tillworks.operators.sketches import quantiles_per_group
from tillworks.plans.orders import dated_orders, typed_orders, with_cents

# 2^13 HLL registers count distinct buyers with a standard error of about 1.2%, in at most 4 KB.
_BUYER_SKETCH_LG_K = 13


def product_ranking(orders: DataFrame) -> DataFrame:
    """Sum units sold per product. The column is named ``orders_count`` because consumers expect it."""
    return orders.groupBy("product_id").agg(F.sum("quantity").alias("orders_count"))


def spending_aggregates() -> list[Column]:
    """Return mergeable aggregates of ``cents`` for use with :func:`spending_stats`."""
    return [
        count("cents").alias("priced_rows"),
        F.sum("cents").alias("cents"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
    ]


def spending_stats() -> list[Column]:
    """Derive the average, minimum and maximum order amount from :func:`spending_aggregates`."""
    average = divide_half_even(col("cents"), col("priced_rows"))
    return [
        to_amount(average).alias("average_spending"),
        to_amount(col("min_cents")).alias("min_spending"),
        to_amount(col("max_cents")).alias("max_spending"),
    ]


def hourly_spending(orders: DataFrame) -> DataFrame:
    """Compute spending statistics per hour of day. Orders without a valid timestamp get a null hour."""
    hourly = (
        typed_orders(orders)
        .groupBy(hour("ordered_at").alias("hour"))
        .agg(*spending_aggregates())
    )
    return hourly.select(hour_label(col("hour")).alias("hour"), *spending_stats())


def hourly_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of finite order amounts per hour of day."""
    finite_orders = dated_orders(orders.filter(F.abs("total") < float("inf")))
    amounts = finite_orders.select(hour("ordered_at").alias("hour"), "total")
    percentiles = (50, 90, 99)
    hourly = quantiles_per_group(
        amounts, ["hour"], "total", [p / 100 for p in percentiles]
    )
    return hourly.select(
        hour_label(col("hour")).alias("hour"),
        col("row_count").alias("order_count"),
        *(get("quantiles", i).alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def purchase_histogram(orders: DataFrame) -> DataFrame:
    """Count clients by number of purchases. A purchase is an order row with a non-null id."""
    purchases = orders.groupBy("client_id").agg(count("id").alias("purchases_count"))
    return purchases.groupBy("purchases_count").agg(
        count("client_id").alias("clients_count")
    )


def revenue_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue, and assign ABC classes by cumulative revenue share.

    A product is in class 'A' if higher-ranked products account for less than ``a_percent`` of the
    revenue, in 'B' if they account for less than ``b_percent``, and in 'C' otherwise.
    """
    revenue = (
        with_cents(orders.filter(isnotnull("product_id")))
        .groupBy("product_id")
        .agg(F.sum("cents").alias("cents"))
        .filter(col("cents") > 0)
    )
    measures = {"place": lit(1), "so_far": col("cents")}
    ranked = running_totals(
        revenue, [], desc_with_tie_breaks("cents", "product_id"), measures
    )

    def is_prior_share_below(percent: int) -> Column:
        return (col("so_far") - col("cents")) * 100 < col("so_far_end") * percent

    revenue_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked.select(
        "product_id",
        to_amount(col("cents")).alias("revenue"),
        "place",
        (col("so_far").cast("double") / col("so_far_end")).alias("running_share"),
        revenue_class.otherwise("C").alias("revenue_class"),
    )


def trailing_buyers(orders: DataFrame, months: int = 6) -> DataFrame:
    """Estimate distinct buyers over the trailing ``months`` months, per product and month with sales.

    Orders are pre-aggregated into one HLL sketch per product and month before the shuffle. A rolling
    window then merges each product's sketches, so that a client is counted only once.
    """
    sales = dated_orders(orders.dropna(subset=["client_id", "product_id"]))
    # Hash the id first: the sketch ignores empty strings, but an empty id is a valid client.
    buyer_sketch = hll_sketch_agg(xxhash64("client_id"), _BUYER_SKETCH_LG_K)
    monthly = sales.groupBy(
        "product_id", month_number(col("ordered_at")).alias("month")
    ).agg(count("*").alias("order_rows"), buyer_sketch.alias("buyers"))
    trailing_window = (
        Window.partitionBy("product_id").orderBy("month").rangeBetween(1 - months, 0)
    )
    return monthly.select(
        "product_id",
        month_label(col("month")).alias("order_month"),
        "order_rows",
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window)).alias(
            "buyers"
        ),
    )


def product_returns(orders: DataFrame) -> DataFrame:
    """Compute return volume, return rate and mean days to return for each product with returns.

    A return is an order with a negative quantity. It is matched to the client's latest purchase of
    the product on or before that day, or counted in ``untraced_rows`` if there is none. Orders are
    scanned once and pre-aggregated, so each client-product window partition has at most one row per day.
    """
    quantity = col("quantity")
    return_rows = col("rows")
    daily_totals = (
        dated_orders(orders.dropna(subset="product_id").filter(quantity != 0))
        .groupBy("client_id", "product_id", col("ordered_at").cast("date").alias("day"))
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("sold"),
            F.sum(greatest(-quantity, lit(0))).alias("returned"),
            count_if(quantity < 0).alias("rows"),
        )
    )
    purchase_day = when((col("sold") > 0) & isnotnull("client_id"), col("day"))
    last_purchase_day = F.max(purchase_day).over(
        Window.partitionBy("client_id", "product_id").orderBy("day")
    )
    matched_rows = F.sum(when(isnotnull("days_kept"), return_rows).otherwise(0))
    return (
        daily_totals.withColumn("days_kept", datediff("day", last_purchase_day))
        .groupBy("product_id")
        .agg(
            F.sum("sold").alias("sold_units"),
            F.sum("returned").alias("returned_units"),
            try_divide(F.sum("returned"), F.sum("sold")).alias("return_rate"),
            F.sum(return_rows).alias("return_rows"),
            (F.sum(return_rows) - matched_rows).alias("untraced_rows"),
            try_divide(F.sum(return_rows * col("days_kept")), matched_rows).alias(
                "mean_days_kept"
            ),
        )
        .filter("return_rows > 0")
    )
