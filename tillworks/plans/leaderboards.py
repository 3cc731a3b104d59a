"""Top-k rankings by weekday, month and country, and of co-purchased products."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    lit,
    month,
    posexplode,
    sqrt,
    stack,
    weekday,
    when,
)

from tillworks.functions.money import to_amount
from tillworks.functions.times import MONTHS, WEEKDAYS, month_label, month_number
from tillworks.operators.ranking import desc_with_tie_breaks, top_k, top_k_per_group
from tillworks.operators.skew import lookup_join
from tillworks.plans.clients import client_groups
from tillworks.plans.orders import dated_orders
from tillworks.workspace import checkpoint

# The only measure expressed in cents.
_SPEND_MEASURE = "total_spent"


class Leaderboard(NamedTuple):
    """A top-k ranking of ``key`` by ``measure`` for each calendar bucket."""

    calendar: str
    buckets: tuple[str, ...]
    key: str
    measure: str

    @property
    def name(self) -> str:
        """The leaderboard name, e.g. 'weekday_total_items'."""
        return f"{self.calendar}_{self.measure}"

    def figure(self, measure: Column) -> Column:
        """Alias a :func:`calendar_leaderboards` measure to its name, converting cents to an amount."""
        display_value = (
            to_amount(measure)
            if self.measure == _SPEND_MEASURE
            else measure.cast("bigint")
        )
        return display_value.alias(self.measure)


LEADERBOARDS = (
    Leaderboard("weekday", WEEKDAYS, "product_id", "total_items"),
    Leaderboard("weekday", WEEKDAYS, "product_id", "total_orders"),
    Leaderboard("month", MONTHS, "client_id", "total_orders"),
    Leaderboard("month", MONTHS, "client_id", "total_spent"),
)


def calendar_leaderboards(orders: DataFrame, k: int = 10) -> DataFrame:
    """Compute all :data:`LEADERBOARDS` in one scan and one aggregation, combining all years.

    Returns ``board``, ``bucket``, ``place``, ``entity_id`` and the exact ``measure``: units, non-null
    order id count, or cents. Boards and buckets stay integer-encoded until the end to reduce shuffle size.
    """
    ordered_at = col("ordered_at")
    bucket = col("bucket")
    bucket_names = [*WEEKDAYS, *MONTHS]
    weekday_bucket = weekday(ordered_at)
    month_bucket = month(ordered_at) - 1 + len(WEEKDAYS)
    stacked_buckets = stack(
        lit(2), weekday_bucket, "product_id", month_bucket, "client_id"
    )
    totals = (
        dated_orders(orders)
        .select(stacked_buckets.alias("bucket", "entity_id"), "id", "quantity", "cents")
        .groupBy("bucket", "entity_id")
        .agg(
            F.sum("quantity").alias("total_items"),
            count("id").alias("total_orders"),
            F.sum("cents").alias("total_spent"),
        )
    )
    measures = posexplode(array(*(board.measure for board in LEADERBOARDS))).alias(
        "board", "measure"
    )
    is_monthly_board = get(
        lit([board.buckets == MONTHS for board in LEADERBOARDS]), "board"
    )
    candidates = totals.select("bucket", "entity_id", measures).filter(
        is_monthly_board == (bucket >= len(WEEKDAYS))
    )
    top_entities = top_k_per_group(
        candidates, ["bucket", "board"], desc_with_tie_breaks("measure", "entity_id"), k
    )
    return top_entities.select(
        get(lit([board.name for board in LEADERBOARDS]), "board").alias("board"),
        get(lit(bucket_names), bucket).alias("bucket"),
        "place",
        "entity_id",
        "measure",
    )


def calendar_top_ten(orders: DataFrame) -> DataFrame:
    """Return :func:`calendar_leaderboards` as one report table, with cents converted to amounts."""
    measure = col("measure")
    is_monetary = col("board").endswith(_SPEND_MEASURE)
    display_value = when(is_monetary, to_amount(measure)).otherwise(measure)
    return calendar_leaderboards(orders).withColumn("measure", display_value)


def country_top_products(
    orders: DataFrame, clients: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by units sold per country; unknown clients have a null country."""
    sales = orders.select("client_id", "product_id", "quantity").dropna(
        subset=["product_id", "quantity"]
    )
    client_countries = client_groups(clients).select("client_id", "country")
    country_sales = (
        lookup_join(sales, client_countries, "client_id", "left")
        .groupBy("country", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    top_products = top_k_per_group(
        country_sales, ["country"], desc_with_tie_breaks("units", "product_id"), k
    )
    return top_products.select("country", "place", "product_id", "units")


def monthly_product_movers(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's ``k`` best sellers, with their rank and units in the previous month.

    The previous rank may be outside the top ``k``. It is computed by counting the products that
    sort at or above the product, which avoids ranking any month in full. Each broadcast has at most
    ``k`` rows per calendar month.
    """
    monthly_sales = checkpoint(
        dated_orders(orders.dropna(subset=["product_id", "quantity"]))
        .groupBy(month_number(col("ordered_at")).alias("month"), "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    top_products = checkpoint(
        top_k_per_group(
            monthly_sales, ["month"], desc_with_tie_breaks("units", "product_id"), k
        )
    )

    previous_month_keys = top_products.select(
        (col("month") - 1).alias("month"), "product_id"
    )
    previous_sales = monthly_sales.join(
        broadcast(previous_month_keys), ["month", "product_id"]
    ).select(
        "month", col("product_id").alias("leader"), col("units").alias("previous_units")
    )
    ranks_at_or_above = (col("units") > col("previous_units")) | (
        (col("units") == col("previous_units")) & (col("product_id") <= col("leader"))
    )
    previous_ranks = (
        monthly_sales.join(broadcast(previous_sales), "month")
        .filter(ranks_at_or_above)
        .groupBy(
            (col("month") + 1).alias("month"),
            col("leader").alias("product_id"),
            "previous_units",
        )
        .agg(count("*").alias("previous_place"))
    )
    return top_products.join(
        broadcast(previous_ranks), ["month", "product_id"], "left"
    ).select(
        month_label(col("month")).alias("order_month"),
        "place",
        "product_id",
        "units",
        "previous_place",
        "previous_units",
    )


def bought_with_best_sellers(
    orders: DataFrame, sellers: int = 10, k: int = 10
) -> DataFrame:
    """For each of the top ``sellers`` products, return the ``k`` products with the most shared buyers.

    ``similarity`` is the cosine similarity of the two buyer sets. Each purchase is paired only with
    the best sellers its client bought, so the work is linear in basket size rather than quadratic.
    """
    purchases = checkpoint(
        orders.dropna(subset=["client_id", "product_id"])
        .filter(col("quantity") > 0)
        .groupBy("client_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    product_totals = checkpoint(
        purchases.groupBy("product_id").agg(
            F.sum("units").alias("units"), count("*").alias("buyers")
        )
    )
    best_sellers = top_k(
        product_totals, desc_with_tie_breaks("units", "product_id"), sellers
    )
    best_sellers_by_client = purchases.join(
        broadcast(best_sellers), "product_id"
    ).select(
        "client_id",
        col("product_id").alias("best_seller"),
        col("buyers").alias("its_buyers"),
    )
    shared_buyer_counts = (
        lookup_join(purchases.drop("units"), best_sellers_by_client, "client_id")
        .filter(col("product_id") != col("best_seller"))
        .groupBy("best_seller", "its_buyers", "product_id")
        .agg(count("*").alias("shared_buyers"))
    )
    top_pairs = top_k_per_group(
        shared_buyer_counts,
        ["best_seller"],
        desc_with_tie_breaks("shared_buyers", "product_id"),
        k,
    )
    buyer_count_product = col("its_buyers").cast("double") * col("buyers")
    return product_totals.join(broadcast(top_pairs), "product_id").select(
        "best_seller",
        "place",
        "product_id",
        "shared_buyers",
        (col("shared_buyers") / sqrt(buyer_count_product)).alias("similarity"),
    )
