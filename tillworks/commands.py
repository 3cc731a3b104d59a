"""CLI commands. Each takes a SparkSession, followed by paths and simple options."""

import inspect
from collections.abc import Callable
from typing import Literal, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillworks import queries
from tillworks.jobs import (
    attempt_diff,
    calendar_top_ten,
    client_erasure,
    client_stock_audit,
    exports,
    inferred_write_sweep,
    matrix_product,
    partition_study,
    product_ranking,
    profile_images,
    profile_thumbnails,
    sales_mart,
    spending_reports,
    unit_reports,
)
from tillworks.loads import current_clients, current_orders, feeds, month_folders
from tillworks.sinks.files import write_csv, write_json, write_parquet
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import (
    ALL_SHARDS_GLOB,
    read_delivery,
    stream_delivery,
    stream_lines,
)
from tillworks.sources.schemas import CLIENT_ORDERS, SHOP_CLIENTS, STOCK_ORDERS
from tillworks.streaming import (
    discount_list,
    distinct_orders,
    feed_ranking,
    hourly_spending,
    month_top_clients,
    profile_feed,
    supply_check,
    unknown_clients,
)
from tillworks.streaming.runner import run_on_deliveries


class IncrementalJob(NamedTuple):
    """A job's update function, read function and input schemas. A None schema means raw text lines."""

    update: Callable
    read: Callable[[SparkSession, str], DataFrame]
    inputs: tuple[str | None, ...] = (CLIENT_ORDERS,)


LOADS = {
    "month-folders": IncrementalJob(month_folders.add_load, month_folders.read_orders),
    "current-orders": IncrementalJob(
        current_orders.add_load, current_orders.read_product_totals
    ),
    "current-clients": IncrementalJob(
        current_clients.add_load, current_clients.read_clients, (SHOP_CLIENTS,)
    ),
}

STREAMS = {
    "feed-ranking": IncrementalJob(feed_ranking.start, feed_ranking.read, (None,)),
    "hourly-spending": IncrementalJob(hourly_spending.start, hourly_spending.read),
    "month-top-clients": IncrementalJob(
        month_top_clients.start, month_top_clients.read
    ),
    "discount-list": IncrementalJob(discount_list.start, discount_list.read),
    "distinct-orders": IncrementalJob(distinct_orders.start, distinct_orders.read),
    "supply-check": IncrementalJob(
        supply_check.start, supply_check.read, (CLIENT_ORDERS, STOCK_ORDERS)
    ),
    "unknown-clients": IncrementalJob(
        unknown_clients.start, unknown_clients.read, (CLIENT_ORDERS, SHOP_CLIENTS)
    ),
    "profile-feed": IncrementalJob(profile_feed.start, profile_feed.read, (None,)),
}

REPORTS = {
    name: query
    for name, query in vars(queries).items()
    if inspect.getmodule(query) is queries and not name.startswith("_")
}

WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}


def report(
    spark: SparkSession,
    name: Literal[*REPORTS],
    data_dir: str,
    *,
    output: str | None = None,
    file_format: Literal[*WRITERS] = "parquet",
    store: str | None = None,
    overwrite: bool = False,
    explain: bool = False,
) -> None:
    """Compute a report from a directory of Parquet tables, and write it or show its first rows.

    Reports that produce intermediate data, such as a table layout or an export, write it to ``store``.
    ``explain`` prints the physical plan first.
    """
    query = REPORTS[name]
    if store is not None and "output" not in inspect.signature(query).parameters:
        raise ValueError(f"{name} has nothing to store")
    report_df = (
        query(spark, data_dir) if store is None else query(spark, data_dir, store)
    )
    if explain:
        report_df.explain("formatted")
    _show_or_write(report_df, output, file_format, overwrite)


def load(
    spark: SparkSession,
    table: Literal[*LOADS],
    delivery: str,
    root: str,
    load_id: str,
    *,
    pattern: str = ALL_SHARDS_GLOB,
) -> None:
    """Load a directory of input files into a table, unless the load ID is already committed."""
    (schema,) = LOADS[table].inputs
    raw_df = read_delivery(spark, delivery, schema, pattern)
    with sound_copy(raw_df, root, f"load-{quote(load_id, safe='')}") as valid_df:
        is_new = LOADS[table].update(valid_df, root, load_id)
    print(f"{load_id}: {'loaded' if is_new else 'loaded before, nothing to do'}")


def stream(
    spark: SparkSession,
    name: Literal[*STREAMS],
    folders: list[str],
    output: str,
    *,
    pattern: str = ALL_SHARDS_GLOB,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Stream files from the input directories (list orders first) and update a report incrementally.

    With a trigger ``interval``, such as '5 minutes', the query runs until stopped. Without one, it
    processes all available data and exits, and the next run resumes from the checkpoint. Malformed
    lines are retained but excluded from the report.
    """
    start, _, schemas = STREAMS[name]
    if len(folders) != len(schemas):
        raise ValueError(f"{name} watches {len(schemas)} folder(s), not {len(folders)}")
    if schemas == (None,):
        lines_df = stream_lines(spark, folders[0], pattern, files_per_batch)
        start(lines_df, output, interval).awaitTermination()
    else:
        input_streams = [
            stream_delivery(spark, folder, schema, pattern, files_per_batch)
            for folder, schema in zip(folders, schemas)
        ]
        run_on_deliveries(start, input_streams, output, interval)


def read(
    spark: SparkSession,
    name: Literal[*LOADS, *STREAMS],
    root: str,
    *,
    output: str | None = None,
    file_format: Literal[*WRITERS] = "parquet",
    overwrite: bool = False,
) -> None:
    """Export the current result of a load or stream to files, or show its first rows."""
    _show_or_write(
        (LOADS | STREAMS)[name].read(spark, root), output, file_format, overwrite
    )


def _show_or_write(
    df: DataFrame, output: str | None, file_format: str, overwrite: bool
) -> None:
    if output is None:
        df.show(truncate=40)
    else:
        WRITERS[file_format](df, output, overwrite=overwrite)


COMMANDS: dict[str, Callable] = {
    "product-ranking": product_ranking.run,
    "ranking-preview": product_ranking.run_preview,
    "calendar-top-ten": calendar_top_ten.run,
    "spending-reports": spending_reports.run,
    "client-stock-audit": client_stock_audit.run,
    "audit-diff": attempt_diff.run,
    "sales-mart": sales_mart.run,
    "unit-reports": unit_reports.run,
    "partition-study": partition_study.run,
    "inferred-write-sweep": inferred_write_sweep.run,
    "matrix-product": matrix_product.run,
    "profile-images": profile_images.run,
    "profile-thumbnails": profile_thumbnails.run,
    "erase-clients": client_erasure.run,
    "export-clients": exports.run_client_export,
    "compact-stock": exports.run_stock_compaction,
    "load-order-feed": feeds.load_order_files,
    "load-profile-feed": feeds.load_profile_files,
    "load": load,
    "stream": stream,
    "read": read,
    "report": report,
}

# For commands that take a name, map each choice to the function whose docstring supplies its help.
COMMAND_GROUPS: dict[str, dict[str, Callable]] = {
    "load": {name: job.update for name, job in LOADS.items()},
    "stream": {name: job.update for name, job in STREAMS.items()},
    "report": REPORTS,
}
