"""Build a cleaned sales table and its summary cube, with row counts reconciled against the input."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillworks import filesystem
from tillworks.functions.money import to_amount
from tillworks.functions.times import parse_time, format_time
from tillworks.operators.skew import SALT_COLUMN, HotKeys, lookup_join
from tillworks.plans.clients import client_groups
from tillworks.plans.orders import PRECEDENCE_COLUMNS, with_cents
from tillworks.sinks.files import write_parquet
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import ALL_SHARDS_GLOB, read_delivery
from tillworks.workspace import columnar_copy, estimate_file_count

DIMENSIONS = ("order_month", "country", "product_id")

# Maps each subtotal's level offset to its grouping set.
_GROUPING_COLUMNS_BY_LEVEL = {
    0: ("country", "order_month"),
    2: ("order_month",),
    4: ("country",),
    6: (),
}

_ADDITIVE_MEASURES = ("order_count", "units", "cents")


def run(
    spark: SparkSession,
    orders: str,
    clients: str,
    output: str,
    *,
    pattern: str = ALL_SHARDS_GLOB,
) -> DataFrame:
    """Publish deduplicated sales with month and country, their summary, and the rejected orders."""
    raw_orders = read_delivery(spark, orders, schemas.CLIENT_ORDERS, pattern)
    raw_clients = read_delivery(spark, clients, schemas.SHOP_CLIENTS, pattern)
    with (
        sound_copy(raw_orders, output, "orders") as valid_orders,
        sound_copy(raw_clients, output, "clients") as valid_clients,
    ):
        return publish(valid_orders, valid_clients, output)


def publish(orders: DataFrame, clients: DataFrame, output: str) -> DataFrame:
    """Write the ``sales``, ``set_aside`` and ``summary`` tables to a new directory; return the summary.

    A sale is the current record for an order id, if its timestamp is valid. All other rows are rejected
    with the ``reason`` 'no_id', 'superseded' or 'bad_time'. The output is staged and published with a
    single rename, only after the written sales and rejected row counts reconcile with the input.
    """
    spark = orders.sparkSession
    filesystem.prepare_output_path(spark, output)
    staging_dir = f"{output.rstrip('/')}-draft-{uuid.uuid4().hex[:12]}"
    with _classify_orders(orders) as classified:
        sales = _build_sales(
            classified.filter(isnull("reason")).drop("reason"), clients
        )
        write_parquet(
            sales.hint("rebalance", "order_month"),
            f"{staging_dir}/sales",
            partition_by=["order_month"],
        )
        write_parquet(classified.dropna(subset="reason"), f"{staging_dir}/set_aside")

    sales = spark.read.schema(sales.schema).parquet(f"{staging_dir}/sales")
    written_count = (
        sales.count() + spark.read.parquet(f"{staging_dir}/set_aside").count()
    )
    expected_count = orders.count()
    if written_count != expected_count:
        raise RuntimeError(
            f"{staging_dir} accounts for {written_count} of {expected_count} order rows, and is not published"
        )
    write_parquet(summarise(sales), f"{staging_dir}/summary")
    filesystem.mark_complete(spark, staging_dir)
    filesystem.move(spark, staging_dir, output)
    return spark.read.parquet(f"{output}/summary")


def summarise(sales: DataFrame) -> DataFrame:
    """Compute orders, buyers, units and revenue from stored ``sales`` as a cube over ``DIMENSIONS``.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for country and 1 for product.
    A regular product's sales are shuffled once, to a task that computes all its subtotals. To avoid
    skew, hot products and the all-product totals are pre-aggregated and partitioned by buyer instead.
    """
    is_hot = HotKeys.find(sales, "product_id").salt_count() > 1
    num_tasks = max(
        estimate_file_count(sales.count()),
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    regular_sales = _with_measures(
        sales.filter(~is_hot).repartition(num_tasks, "product_id")
    )
    hot_sales = _aggregate_by_buyer(sales.filter(is_hot))
    null_product_id = lit(None).cast(sales.schema["product_id"].dataType)
    all_sales = _aggregate_by_buyer(sales.withColumn("product_id", null_product_id))
    return (
        _compute_subtotals(regular_sales, 0)
        .union(_compute_subtotals(hot_sales, 0))
        .union(_compute_subtotals(all_sales, 1))
    )


def _with_measures(sales: DataFrame) -> DataFrame:
    return with_cents(sales).withColumns(
        {"order_count": lit(1), "units": col("quantity")}
    )


def _aggregate_by_buyer(sales: DataFrame) -> DataFrame:
    grouped = _with_measures(sales).groupBy(*DIMENSIONS, "client_id")
    return grouped.agg(*(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES))


def _compute_subtotals(rows: DataFrame, base_level: int) -> DataFrame:
    """Aggregate each product by month and country at ``base_level``, and roll up either or both.

    One row per buyer is flagged in each group, which makes the buyer count additive like the other
    measures. A distinct count would shuffle every row once per level.
    """

    def build_grouping_struct(
        level_offset: int, group_columns: Sequence[str]
    ) -> Column:
        sort_columns = [
            *group_columns,
            *(
                name
                for name in _GROUPING_COLUMNS_BY_LEVEL[0]
                if name not in group_columns
            ),
        ]
        window = Window.partitionBy("product_id", "client_id").orderBy(*sort_columns)
        matches_previous = (
            lag(name).over(window).eqNullSafe(col(name))
            for name in ("client_id", *group_columns)
        )
        return struct(
            lit(base_level + level_offset).alias("level"),
            *(
                when(lit(name in group_columns), col(name)).alias(name)
                for name in _GROUPING_COLUMNS_BY_LEVEL[0]
            ),
            (isnotnull("client_id") & ~reduce(and_, matches_previous)).alias(
                "is_new_buyer"
            ),
        )

    groups = array(
        *(
            build_grouping_struct(offset, columns)
            for offset, columns in _GROUPING_COLUMNS_BY_LEVEL.items()
        )
    )
    return (
        rows.withColumn("groups", groups)
        .select("product_id", *_ADDITIVE_MEASURES, inline("groups"))
        .groupBy("level", *DIMENSIONS)
        .agg(
            F.sum("order_count").alias("order_count"),
            count_if("is_new_buyer").alias("buyers"),
            zeroifnull(F.sum("units")).alias("units"),
            to_amount(zeroifnull(F.sum("cents"))).alias("revenue"),
        )
    )


@contextmanager
def _classify_orders(orders: DataFrame) -> Iterator[DataFrame]:
    """Yield all orders with a rejection ``reason`` (null for sales), for use inside the ``with`` block.

    Rows with an id are shuffled once. Hot ids are salted so that no single task sorts all their rows,
    and the top row from each salt is then ranked again by id.
    """
    orders_with_id = orders.dropna(subset="id")
    hot_keys = HotKeys.find(orders_with_id, "id")
    reason = when(~col("is_current"), "superseded").when(
        parse_time(col("ordered_at")).isNull(), "bad_time"
    )

    def classify(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            *map(desc_nulls_last, [*PRECEDENCE_COLUMNS, "total"])
        )
        repartitioned = with_cents(rows.repartition(*keys))
        ranked = repartitioned.withColumn("is_current", row_number().over(window) == 1)
        return ranked.withColumn("reason", reason).drop(
            "is_current", "cents", SALT_COLUMN
        )

    with columnar_copy(
        classify(hot_keys.salt(orders_with_id), hot_keys.join_columns)
    ) as classified:
        if hot_keys.salts:
            needs_rerank = (hot_keys.salt_count() > 1) & ~col("reason").eqNullSafe(
                "superseded"
            )
            classified = classified.filter(~needs_rerank).unionByName(
                classify(classified.filter(needs_rerank), ["id"])
            )
        yield classified.unionByName(
            orders.filter(isnull("id")).withColumn("reason", lit("no_id"))
        )


def _build_sales(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Add country and order month. Timestamps are parsed before the join to reduce shuffle size."""
    parsed = orders.withColumn("ordered_at", parse_time(col("ordered_at")))
    enriched = lookup_join(
        parsed, client_groups(clients).drop("gender"), "client_id", "left"
    )
    month = substring(format_time(col("ordered_at")), 1, 7)
    return enriched.select(*orders.columns, "country").withColumn("order_month", month)
