"""Erase long-inactive clients from the stored client and order tables.

Both tables are Parquet, partitioned by ``delivery_month=<yyyy-MM>``. A run first stages the rewritten
partitions in ``<work>/run-<n>/new``, and then writes its ``plan``. Only then does it swap the partition
directories. The swap is idempotent, so rerunning the job resumes an interrupted run.

The replaced partitions are moved to ``<work>/run-<n>/retired`` and still contain the erased clients'
data. This library never deletes files it did not create, so the caller must delete them afterwards.
Nothing else may write to the tables until a run is complete.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillworks import filesystem
from tillworks.functions.times import month_label, month_number
from tillworks.operators.skew import lookup_join
from tillworks.sinks.files import write_parquet
from tillworks.sources import schemas
from tillworks.workspace import columnar_copy

log = logging.getLogger(__name__)

MONTH_COLUMN = "delivery_month"
ORDERS, CLIENTS = "client_orders", "shop_clients"

_SCHEMAS = {ORDERS: schemas.CLIENT_ORDERS, CLIENTS: schemas.SHOP_CLIENTS}


def write_partitioned_by_month(df: DataFrame, table_path: str) -> None:
    """Write orders or client records as a new table partitioned by delivery month."""
    month_df = df.withColumn(
        MONTH_COLUMN, month_label(month_number(col("delivered_on")))
    )
    write_parquet(
        month_df.hint("rebalance", MONTH_COLUMN),
        table_path,
        partition_by=[MONTH_COLUMN],
    )


def run(
    spark: SparkSession,
    orders: str,
    clients: str,
    days: int,
    *,
    work: str | None = None,
) -> DataFrame:
    """Delete inactive clients from the client table and anonymise their orders.

    A client is inactive if its latest row in either table was delivered more than ``days`` days before
    the latest row overall. Partitions without inactive clients are not rewritten. ``work`` must be
    outside the tables but on the same file system, and defaults to ``<orders>-erasures``. The replaced
    files are moved to its ``run-<n>/retired`` directory, which you must delete. Returns ``erased_rows``
    and post-erasure statistics for each table and month.
    """
    if days < 0:
        raise ValueError("the days of inactivity cannot be negative")
    table_paths = {ORDERS: orders.rstrip("/"), CLIENTS: clients.rstrip("/")}
    work = work or f"{table_paths[ORDERS]}-erasures"
    run_numbers = (
        int(name.removeprefix("run-")) for name in filesystem.list_names(spark, work)
    )
    last_run = max(run_numbers, default=0)
    run_dir = f"{work}/run-{last_run}"
    if filesystem.is_complete(spark, run_dir) or not filesystem.is_complete(
        spark, f"{run_dir}/plan"
    ):
        run_dir = f"{work}/run-{last_run + 1}"
        _prepare_erasure_plan(spark, table_paths, days, run_dir)

    plan = spark.read.parquet(f"{run_dir}/plan")
    for name, month, _ in plan.collect():
        partition = f"{MONTH_COLUMN}={month}"
        _swap_directory(
            spark,
            f"{table_paths[name]}/{partition}",
            f"{run_dir}/new/{name}/{partition}",
            f"{run_dir}/retired/{name}/{partition}",
        )
    filesystem.mark_complete(spark, run_dir)
    if filesystem.exists(spark, f"{run_dir}/retired"):
        log.warning(
            "%s/retired holds the erased clients; remove it to complete the erasure",
            run_dir,
        )
    return _build_erasure_report(_read_client_references(spark, table_paths), plan)


def _swap_directory(
    spark: SparkSession, live_dir: str, staging_dir: str, retired_dir: str
) -> None:
    """Replace the live directory with the staged one. A no-op once ``staging_dir`` has been moved."""
    if filesystem.exists(spark, staging_dir):
        if filesystem.exists(spark, live_dir):
            filesystem.move(spark, live_dir, retired_dir)
        filesystem.move(spark, staging_dir, live_dir)


def _read_table(
    spark: SparkSession, table_paths: dict[str, str], name: str
) -> DataFrame:
    """Read a table with schema merging, falling back to the declared schema if it has no files."""
    df = spark.read.schema(f"{_SCHEMAS[name]}, {MONTH_COLUMN} string").parquet(
        table_paths[name]
    )
    return (
        spark.read.parquet(table_paths[name], mergeSchema=True)
        if df.inputFiles()
        else df
    )


def _read_client_references(
    spark: SparkSession, table_paths: dict[str, str]
) -> DataFrame:
    """Return the union of both tables, with the client each row references as ``client_id``."""
    orders, clients = (
        _read_table(spark, table_paths, name).withColumn("table_name", lit(name))
        for name in (ORDERS, CLIENTS)
    )
    common_columns = ("table_name", MONTH_COLUMN, "delivered_on")
    client_records = clients.select(*common_columns, "id", lit(None))
    return orders.select(*common_columns, "client_id", "quantity").union(client_records)


def _prepare_erasure_plan(
    spark: SparkSession, table_paths: dict[str, str], days: int, run_dir: str
) -> None:
    monthly_activity = (
        _read_client_references(spark, table_paths)
        .groupBy("client_id", "table_name", MONTH_COLUMN)
        .agg(count("*").alias("rows"), F.max("delivered_on").alias("last_day"))
    )
    with columnar_copy(monthly_activity) as activity:
        # Each client's window partition has only one row per table and month.
        last_seen = F.max("last_day").over(Window.partitionBy("client_id"))
        days_inactive = datediff(
            activity.agg(F.max("last_day")).scalar(), col("last_seen")
        )
        expired = (
            activity.dropna(subset="client_id")
            .withColumn("last_seen", last_seen)
            .filter(days_inactive > days)
        )
        with columnar_copy(expired) as to_erase:
            plan = to_erase.groupBy("table_name", MONTH_COLUMN).agg(
                F.sum("rows").alias("erased_rows")
            )
            affected_partitions = plan.collect()
            inactive = to_erase.select("client_id").distinct()
            for name, erase in (
                (ORDERS, _anonymise_orders),
                (CLIENTS, _remove_inactive_clients),
            ):
                months = [
                    row[MONTH_COLUMN]
                    for row in affected_partitions
                    if row.table_name == name
                ]
                df = _read_table(spark, table_paths, name).filter(
                    col(MONTH_COLUMN).isin(months)
                )
                cleaned = (
                    erase(df, inactive)
                    .select(*df.columns)
                    .hint("rebalance", MONTH_COLUMN)
                )
                write_parquet(
                    cleaned, f"{run_dir}/new/{name}", partition_by=[MONTH_COLUMN]
                )
                # This also creates the directory for a partition that has no rows left.
                for month in months:
                    filesystem.mark_complete(
                        spark, f"{run_dir}/new/{name}/{MONTH_COLUMN}={month}"
                    )
            write_parquet(plan, f"{run_dir}/plan")
    filesystem.mark_complete(spark, f"{run_dir}/plan")


def _anonymise_orders(orders: DataFrame, inactive: DataFrame) -> DataFrame:
    flagged = lookup_join(
        orders, inactive.withColumn("_is_inactive", lit(True)), "client_id", "left"
    )
    return flagged.withColumn(
        "client_id", when(isnull("_is_inactive"), col("client_id"))
    )


def _remove_inactive_clients(clients: DataFrame, inactive: DataFrame) -> DataFrame:
    return lookup_join(clients, inactive.toDF("id"), "id", "left_anti")


def _build_erasure_report(client_refs: DataFrame, plan: DataFrame) -> DataFrame:
    is_data_row = isnull("erased_rows")
    return (
        client_refs.unionByName(plan, allowMissingColumns=True)
        .groupBy("table_name", MONTH_COLUMN)
        .agg(
            zeroifnull(F.sum("erased_rows")).alias("erased_rows"),
            count_if(is_data_row).alias("row_count"),
            count_distinct("client_id").alias("client_count"),
            count_if(is_data_row & isnull("client_id")).alias("anonymous_rows"),
            when(col("table_name") == ORDERS, zeroifnull(F.sum("quantity"))).alias(
                "units"
            ),
        )
    )
