"""Hourly spending aggregates, with past hours updated when late orders arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import CENTS_TYPE
from tillworks.functions.times import hour_start, parse_time
from tillworks.plans.orders import with_cents
from tillworks.plans.sales import spending_stats, spending_aggregates
from tillworks.sinks.store import LoadTransaction, Store, Table
from tillworks.sources import schemas
from tillworks.streaming.runner import write_stream_to_store
from tillworks.workspace import cached

HOURLY_SPENDING = Table(
    "hours",
    f"hour_start timestamp_ntz, order_rows bigint, priced_rows bigint, cents {CENTS_TYPE}, "
    f"min_cents {CENTS_TYPE}, max_cents {CENTS_TYPE}",
    key=("hour_start",),
)
ORDERS_WITHOUT_TIMESTAMP = Table("without_time", schemas.CLIENT_ORDERS)


def start(
    orders: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate spending per clock hour, and quarantine orders without a valid timestamp."""
    orders_with_hour = orders.withColumn(
        "hour_start", hour_start(parse_time(col("ordered_at")))
    )
    return write_stream_to_store(orders_with_hour, output, _process_batch, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the row count and the average, minimum and maximum amount for each hour with orders."""
    return (
        Store(spark, output)
        .read(HOURLY_SPENDING)
        .select("hour_start", "order_rows", *spending_stats())
    )


def _process_batch(load: LoadTransaction, batch: DataFrame) -> None:
    # Only the few quarantined orders need all of their columns cached.
    quarantined_order = when(isnull("hour_start"), struct("*")).alias("order")
    with cached(
        with_cents(batch).select("hour_start", "cents", quarantined_order)
    ) as orders:
        load.add(
            ORDERS_WITHOUT_TIMESTAMP,
            orders.filter(isnull("hour_start")).select("order.*"),
        )
        hourly_aggregates = (
            orders.dropna(subset="hour_start")
            .groupBy("hour_start")
            .agg(count("*").alias("order_rows"), *spending_aggregates())
        )
        load.accumulate(
            HOURLY_SPENDING, hourly_aggregates, min_cents=F.min, max_cents=F.max
        )
