"""Compare partition skew across five layouts, and benchmark write time by output file count."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.layouts.ranges import PRODUCT_MONTH, with_month
from tillworks.layouts.sizes import count_rows_per_file, count_rows_per_partition
from tillworks.layouts.write_times import FILE_COUNTS, timed_write
from tillworks.sinks.attempts import Attempt, IfExists
from tillworks.sources import inference, schemas
from tillworks.sources.deliveries import quarantine_corrupt_records, sound_rows
from tillworks.sources.files import (
    ALL_SHARDS_GLOB,
    read_csv_fields,
    read_delivery,
    read_lines,
    create_local_dataframe,
)
from tillworks.workspace import cached

NUM_PARTITIONS = 15

SUMMARY_SCHEMA = (
    "study string, asked int, total_rows bigint, pieces int, largest bigint, smallest bigint, "
    "millis bigint"
)


def run(
    spark: SparkSession,
    orders: str,
    stock: str,
    output: str,
    attempt: int,
    *,
    file_counts: Sequence[int] = FILE_COUNTS,
    infer_schema: bool = False,
    pattern: str = ALL_SHARDS_GLOB,
    overwrite: bool = False,
) -> Attempt:
    """Report the orders' partition sizes under five layouts, and benchmark writing the stock orders.

    The ``summary`` report has one row per layout and per write, including each write's duration. With
    ``infer_schema``, every field found in the stock files is written, not only the declared ones.
    """
    if_exists = IfExists.OVERWRITE if overwrite else IfExists.REFUSE
    raw_orders = with_month(
        read_delivery(spark, orders, schemas.CLIENT_ORDERS, pattern)
    )
    summary = []
    with Attempt(spark, output, attempt, if_exists) as reports, inference.exact_names(
        spark
    ):
        # Caching preserves the input partitioning, which is the first layout.
        with cached(
            raw_orders.drop("quantity", "total", "ordered_at", "delivered_on")
        ) as order_keys:
            for study, requested, partitioned in generate_layouts(
                sound_rows(order_keys)
            ):
                # Spark skips the shuffle for an empty DataFrame, so report every partition as empty.
                sizes = sorted(count_rows_per_partition(partitioned), reverse=True) or [
                    0
                ] * (requested or 0)
                reports.write(
                    study,
                    create_local_dataframe(
                        spark, zip(sizes), "partition_size bigint"
                    ).coalesce(1),
                )
                summary.append((study, requested, *_summarise_sizes(sizes), None))
            quarantine_corrupt_records(order_keys, reports.folder, "orders")

        if infer_schema:
            lines = read_lines(spark, stock, pattern)
            valid_stock = inference.parse_string_columns(
                lines, inference.collect_field_names(inference.infer_fields(lines))
            )
            quarantine_corrupt_records(
                inference.find_malformed_lines(lines), reports.folder, "stock"
            )
        else:
            raw_stock = read_delivery(spark, stock, schemas.STOCK_ORDERS, pattern)
            valid_stock = sound_rows(raw_stock)
            quarantine_corrupt_records(raw_stock, reports.folder, "stock")
        for requested in file_counts:
            study = f"write_{requested}"
            elapsed_ms = timed_write(valid_stock, reports.path(study), requested)
            sizes = count_rows_per_file(
                read_csv_fields(spark, reports.path(study), len(valid_stock.columns))
            )
            summary.append((study, requested, *_summarise_sizes(sizes), elapsed_ms))
        reports.write(
            "summary",
            create_local_dataframe(spark, summary, SUMMARY_SCHEMA).coalesce(1),
        )
    return reports


def generate_layouts(orders: DataFrame) -> Iterator[tuple[str, int | None, DataFrame]]:
    """Yield each layout's name, requested partition count and partitioned order keys.

    Range partitioning never splits a key, so a hot key causes the skew this study is meant to show.
    """

    def range_partition(num_partitions: int, *key_columns: str) -> DataFrame:
        return orders.select(*key_columns).repartitionByRange(
            num_partitions, *key_columns
        )

    yield "default", None, orders
    yield "id_range_200", 200, range_partition(200, "id")
    yield "even_15", NUM_PARTITIONS, orders.repartition(NUM_PARTITIONS)
    yield "client_range_15", NUM_PARTITIONS, range_partition(
        NUM_PARTITIONS, "client_id"
    )
    yield "product_month_range_15", NUM_PARTITIONS, range_partition(
        NUM_PARTITIONS, *PRODUCT_MONTH
    )


def _summarise_sizes(sizes: list[int]) -> tuple[int, int, int, int]:
    return sum(sizes), len(sizes), max(sizes, default=0), min(sizes, default=0)
