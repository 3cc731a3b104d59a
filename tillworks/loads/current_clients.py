"""Incrementally maintained table of the latest record for each client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tillworks.plans.clients import RECORD_FIELDS
from tillworks.sinks.store import LoadTransaction, Store, Table, apply_load
from tillworks.sources import schemas

CLIENTS = Table(
    "clients",
    "id string, name string, gender string, country string, registration_date string, "
    "first_delivered_on date, last_delivered_on date",
    key=("id",),
)
CLIENTS_WITHOUT_ID = Table("without_id", schemas.SHOP_CLIENTS)


def add_load(clients: DataFrame, root: str, load_id: str) -> bool:
    """Upsert a batch of client records; return False if the load was already applied.

    The most recently delivered record is kept in full, with ties broken by the greatest name, gender,
    country and registration date. The result is therefore independent of load order and batching.
    """
    return apply_load(clients, root, load_id, _upsert_clients)


def read_clients(spark: SparkSession, root: str) -> DataFrame:
    """Read each client's current record, with its first and last delivery dates."""
    return Store(spark, root).read(CLIENTS)


def _upsert_clients(load: LoadTransaction, clients: DataFrame) -> None:
    load.add(CLIENTS_WITHOUT_ID, clients.filter(isnull("id")))
    delivered_on = col("delivered_on")
    records = clients.dropna(subset="id").select(
        "id",
        *RECORD_FIELDS,
        delivered_on.alias("first_delivered_on"),
        delivered_on.alias("last_delivered_on")
    )
    load.merge(CLIENTS, records, _get_latest_records)


def _get_latest_records(records: DataFrame) -> DataFrame:
    clients = records.groupBy("id").agg(
        F.max(struct("last_delivered_on", *RECORD_FIELDS)).alias("latest"),
        F.min("first_delivered_on").alias("first_delivered_on"),
    )
    return clients.select("id", "latest.*", "first_delivered_on")
