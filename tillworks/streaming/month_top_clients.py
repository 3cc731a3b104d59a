"""Top ten clients by spending for each month of the year.

As long as no top client's total decreases, only clients updated by a batch can enter the
leaderboard, so the cost scales with the batch size. A refund to a top client may let any other
client in, so it triggers a full re-ranking of that month only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import CENTS_TYPE, to_amount
from tillworks.functions.times import month_name
from tillworks.operators.ranking import desc_with_tie_breaks, top_k_per_group
from tillworks.plans.orders import dated_orders
from tillworks.sinks.store import LoadTransaction, Store, Table
from tillworks.sources.files import create_local_dataframe
from tillworks.streaming.runner import write_stream_to_store
from tillworks.workspace import cached

MONTHLY_TOTALS = Table(
    "sums",
    f"month string, client_id string, cents {CENTS_TYPE}",
    key=("month", "client_id"),
)
LEADERBOARD = Table(
    "board",
    f"month string, place int, client_id string, total_spent double, cents {CENTS_TYPE}",
)
LEADERBOARD_SIZE = 10


def start(
    orders: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the monthly top ten clients by spending after each batch."""
    monthly_totals = (
        dated_orders(orders)
        .groupBy(month_name(col("ordered_at")).alias("month"), "client_id")
        .agg(F.sum("cents").alias("cents"))
    )
    return write_stream_to_store(
        monthly_totals, output, _process_batch, interval, output_mode="update"
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published leaderboard."""
    return Store(spark, output).read(LEADERBOARD).drop("cents")


def _process_batch(load: LoadTransaction, batch: DataFrame) -> None:
    leaderboard = load.read(LEADERBOARD).drop("total_spent")
    with cached(batch) as updates:
        load.add(MONTHLY_TOTALS, updates)
        candidates = (
            _get_top_clients(updates)
            .unionByName(leaderboard)
            .groupBy(*MONTHLY_TOTALS.key)
            .agg(F.max("cents").alias("cents"))
        )
        if months := _find_months_with_decreased_totals(leaderboard, updates):
            all_totals = load.read(
                MONTHLY_TOTALS,
                matching=create_local_dataframe(
                    load.spark, zip(months), "month string"
                ),
            )
            candidates = candidates.filter(~col("month").isin(months)).unionByName(
                all_totals
            )
        new_leaderboard = _get_top_clients(candidates)
        load.replace(
            LEADERBOARD,
            new_leaderboard.withColumn("total_spent", to_amount(col("cents"))),
        )


def _get_top_clients(totals: DataFrame) -> DataFrame:
    return top_k_per_group(
        totals, ["month"], desc_with_tie_breaks("cents", "client_id"), LEADERBOARD_SIZE
    )


def _find_months_with_decreased_totals(
    leaderboard: DataFrame, updates: DataFrame
) -> list[str]:
    join_condition = "new.month = old.month AND new.client_id <=> old.client_id AND new.cents < old.cents"
    decreased_totals = updates.alias("new").join(
        broadcast(leaderboard.alias("old")), expr(join_condition), "semi"
    )
    return [row.month for row in decreased_totals.collect()]
