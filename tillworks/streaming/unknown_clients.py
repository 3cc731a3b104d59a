"""Alerts for orders whose client was unknown on the order's arrival date.

A client's ``known_from`` date can only move earlier, so an order that raises no alert on arrival
never will, and only alerts need to be stored. They are kept in a table rather than keyed state
because they can be arbitrarily skewed toward a single unknown client.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.skew import lookup_join
from tillworks.sinks.store import LoadTransaction, Store, Table
from tillworks.streaming.runner import write_stream_to_store
from tillworks.workspace import cached, columnar_copy

KNOWN_CLIENTS = Table(
    "known_clients", "client_id string, known_from date", key=("client_id",)
)
ALERTS = Table(
    "alerts",
    "alert_id string, order_id string, client_id string, raised_on date, resolved_on date, "
    "status string",
    key=("client_id", "alert_id"),
)

# Status of a false positive: the client was known in time, but the client stream lagged.
_WITHDRAWN = "withdrawn"


def start(
    orders: DataFrame, clients: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Alert on each order from an unknown client; resolve the alert when the client record arrives."""
    order_events = orders.selectExpr(
        "true AS is_order", "id AS order_id", "client_id", "delivered_on"
    )
    client_events = clients.dropna(subset="id").selectExpr(
        "false", "NULL", "id", "delivered_on"
    )
    return write_stream_to_store(
        order_events.union(client_events), output, _process_batch, interval
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all open and resolved alerts. ``resolved_on`` is the date the client became known."""
    return (
        Store(spark, output)
        .read(ALERTS)
        .filter(col("status") != _WITHDRAWN)
        .drop("alert_id")
    )


def _process_batch(load: LoadTransaction, batch: DataFrame) -> None:
    with cached(batch) as events, columnar_copy(
        _get_known_clients(load, events)
    ) as known_clients:
        changed_clients = known_clients.filter("NOT known_from <=> was_known_from")
        load.add(KNOWN_CLIENTS, changed_clients)

        orders = events.filter("is_order").withColumnRenamed(
            "delivered_on", "raised_on"
        )
        existing_alerts = load.read(ALERTS, matching=changed_clients).drop(
            "resolved_on", "status"
        )
        alerts = _assign_alert_status(
            orders.unionByName(existing_alerts, allowMissingColumns=True), known_clients
        )
        not_withdrawn = col("status") != _WITHDRAWN
        new_id = concat_ws("-", lit(load.id), monotonically_increasing_id())
        changed_alerts = alerts.filter(not_withdrawn | isnotnull("alert_id"))
        load.add(
            ALERTS,
            changed_alerts.withColumn("alert_id", coalesce("alert_id", new_id)),
            retain=not_withdrawn,
        )


def _get_known_clients(load: LoadTransaction, events: DataFrame) -> DataFrame:
    """Return the batch's known clients with their updated and previous ``known_from`` dates."""
    client_events = events.filter("NOT is_order").selectExpr(
        "client_id", "delivered_on AS known_from"
    )
    return (
        load.read(KNOWN_CLIENTS, matching=events.select("client_id").distinct())
        .withColumn("was_known_from", col("known_from"))
        .unionByName(client_events, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            *(
                F.min(date_column).alias(date_column)
                for date_column in ("known_from", "was_known_from")
            )
        )
    )


def _assign_alert_status(orders: DataFrame, known_clients: DataFrame) -> DataFrame:
    """Set each order's ``status`` and ``resolved_on`` from its client's current ``known_from``."""
    status = (
        when(isnull("resolved_on"), "open")
        .when(col("resolved_on") > col("raised_on"), "resolved")
        .otherwise(_WITHDRAWN)
    )
    resolution_dates = known_clients.selectExpr(
        "client_id", "known_from AS resolved_on"
    )
    return lookup_join(orders, resolution_dates, "client_id", "left").withColumn(
        "status", status
    )
