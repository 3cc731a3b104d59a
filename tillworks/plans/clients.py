"""Reports that join orders to the client table.

A client may have multiple records, and orders may be heavily skewed towards one client. Orders are
therefore either aggregated per client before the join, or joined with salting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
    zeroifnull,
)

from tillworks.functions.money import to_amount
from tillworks.functions.times import month_label, month_number, parse_date
from tillworks.operators.ranking import desc_with_tie_breaks, top_k, top_k_per_group
from tillworks.operators.skew import lookup_join
from tillworks.plans.orders import dated_orders, typed_orders, with_cents

RECORD_FIELDS = ("name", "gender", "country", "registration_date")


def client_records(clients: DataFrame) -> DataFrame:
    """Return client rows with a non-null ``id``, renamed to ``client_id``."""
    return clients.filter(isnotnull("id")).withColumnRenamed("id", "client_id")


def known_client_ids(clients: DataFrame) -> DataFrame:
    """Return the distinct non-null ``client_id`` values in the client table."""
    return client_records(clients).select("client_id").distinct()


def registration_dates(clients: DataFrame) -> DataFrame:
    """Return each client's earliest valid registration date as ``registered_on``, or null."""
    earliest_date = F.min(parse_date(col("registration_date")))
    return (
        client_records(clients)
        .groupBy("client_id")
        .agg(earliest_date.alias("registered_on"))
    )


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def client_groups(clients: DataFrame) -> DataFrame:
    """Return each client's ``country`` and ``gender``, cleaned with :func:`normalize_text`.

    Uses the most recently delivered record, breaking ties by greatest name, gender and country.
    """
    latest_record = F.max(struct("delivered_on", "name", "gender", "country")).alias(
        "latest"
    )
    fields = (
        normalize_text(col("latest")[name]).alias(name)
        for name in ("country", "gender")
    )
    return (
        client_records(clients)
        .groupBy("client_id")
        .agg(latest_record)
        .select("client_id", *fields)
    )


def order_aggregates() -> list[Column]:
    """Return aggregate expressions that count non-null order ids and sum ``cents`` and ``quantity``."""
    return [
        count("id").alias("total_transactions"),
        F.sum("cents").alias("cents"),
        F.sum("quantity").alias("total_products"),
    ]


def best_clients(orders: DataFrame, clients: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` clients by spend with their records, breaking ties by fewest orders.

    Ranking happens before the join to the client table: a client without a record is dropped and
    not replaced, and a client with two records appears twice.
    """
    client_totals = with_cents(orders).groupBy("client_id").agg(*order_aggregates())
    top_spenders = top_k(
        client_totals,
        desc_with_tie_breaks("cents", "total_transactions", "client_id"),
        k,
    )
    return (
        client_records(clients)
        .join(broadcast(top_spenders), "client_id")
        .select(
            "client_id",
            *RECORD_FIELDS,
            "total_transactions",
            to_amount(col("cents")).alias("total_amount"),
            "total_products",
        )
    )


def filter_unknown_client_orders(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the orders whose ``client_id`` is null or missing from the client table."""
    return lookup_join(
        orders, known_client_ids(clients), "client_id", "left_anti"
    ).select(*orders.columns)


def unknown_client_orders(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the client id and order id of each row from :func:`filter_unknown_client_orders`."""
    unmatched_orders = filter_unknown_client_orders(
        orders.select("client_id", "id"), clients
    )
    return unmatched_orders.toDF("invalid_client_id", "order_id")


def country_gender_spending(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Return client, buyer and order counts and spend for known clients, by country and gender."""
    client_totals = with_cents(orders).groupBy("client_id").agg(*order_aggregates())
    return (
        client_groups(clients)
        .join(client_totals, "client_id", "left")
        .groupBy("country", "gender")
        .agg(
            count("*").alias("client_count"),
            count("total_transactions").alias("buyer_count"),
            zeroifnull(F.sum("total_transactions")).alias("total_transactions"),
            to_amount(zeroifnull(F.sum("cents"))).alias("total_amount"),
        )
    )


def client_lifetime_summary(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each known client's totals, first and last order times and most often ordered product."""
    client_totals = (
        typed_orders(orders)
        .groupBy("client_id")
        .agg(
            *order_aggregates(),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )
    order_counts = (
        orders.dropna(subset="product_id").groupBy("client_id", "product_id").count()
    )
    favourite_products = top_k_per_group(
        order_counts, ["client_id"], desc_with_tie_breaks("count", "product_id"), 1
    )
    return (
        known_client_ids(clients)
        .join(client_totals, "client_id", "left")
        .join(favourite_products, "client_id", "left")
        .select(
            "client_id",
            zeroifnull("total_transactions").alias("total_transactions"),
            to_amount(zeroifnull("cents")).alias("total_amount"),
            zeroifnull("total_products").alias("total_products"),
            "first_order_at",
            "last_order_at",
            col("product_id").alias("favourite_product"),
        )
    )


def cohort_retention(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the share of each monthly cohort that orders in each month from registration onwards."""
    client_cohorts = (
        registration_dates(clients)
        .dropna(subset="registered_on")
        .select("client_id", month_number(col("registered_on")).alias("cohort"))
    )
    # Safe to broadcast: one row per calendar month.
    cohort_sizes = client_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    active_counts = (
        dated_orders(orders)
        .select("client_id", month_number(col("ordered_at")).alias("month"))
        .distinct()
        .join(client_cohorts, "client_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_clients"))
    )
    return active_counts.join(broadcast(cohort_sizes), "cohort").select(
        month_label(col("cohort")).alias("cohort"),
        "months_since",
        "cohort_size",
        "active_clients",
        (col("active_clients") / col("cohort_size")).alias("retention"),
    )
