"""Top ten products per weekday and top ten clients per month, each ranked by two measures."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillworks.operators.ranking import desc_with_tie_breaks
from tillworks.plans.leaderboards import LEADERBOARDS, calendar_leaderboards
from tillworks.sinks.attempts import Attempt, IfExists
from tillworks.sinks.files import write_csv_per_bucket
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import ALL_SHARDS_GLOB, read_delivery
from tillworks.workspace import checkpoint


def run(
    spark: SparkSession,
    orders: str,
    output: str,
    attempt: int,
    *,
    pattern: str = ALL_SHARDS_GLOB,
    if_exists: IfExists = IfExists.REFUSE,
) -> Attempt:
    """Write the top ten products per weekday and clients per month to 38 CSV directories.

    Each ``attempt-<n>/<board>/bucket=<name>`` contains the key, bucket name and measure, sorted by
    measure descending. The orders are read once for all leaderboards.
    """
    with Attempt(spark, output, attempt, if_exists) as reports:
        raw_orders = read_delivery(spark, orders, schemas.CLIENT_ORDERS, pattern)
        with sound_copy(
            raw_orders.drop("delivered_on"), reports.folder, "orders"
        ) as valid_orders:
            rankings = checkpoint(calendar_leaderboards(valid_orders))
        for board in LEADERBOARDS:
            board_df = rankings.filter(col("board") == board.name).select(
                col("entity_id").alias(board.key),
                col("bucket").alias(board.calendar),
                board.figure(col("measure")),
            )
            reports.write(
                board.name,
                board_df,
                write_csv_per_bucket,
                column=board.calendar,
                buckets=board.buckets,
                order=desc_with_tie_breaks(board.measure, board.key),
            )
    return reports
