"""Maintain the discount list over a sliding window that ends at the latest order time seen.

Each micro-batch adds its sales to the product totals, then adjusts the totals for stored sales between
the old and new window start. The start can also move backward: six months before 30 August 23:00 and
31 August 05:00 are 23:00 and 05:00 on the last day of February. The start date never moves backward,
so all sales from that date onward are retained.

The list is computed from a larger stored set of top candidates plus the products that changed. All
totals are reranked only when too few candidates remain, so the cost of a batch scales with the data
it changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import CENTS_TYPE
from tillworks.functions.times import months_before
from tillworks.operators.ranking import top_k
from tillworks.plans import discounts
from tillworks.plans.orders import dated_orders
from tillworks.sinks.store import LoadTransaction, Store, Table
from tillworks.sources.files import create_local_dataframe
from tillworks.streaming.runner import write_stream_to_store
from tillworks.workspace import cached

SHORTLIST_LENGTH = 100

SALES = Table(
    "sales",
    f"product_id string, quantity bigint, cents {CENTS_TYPE}, ordered_at timestamp_ntz, day date",
    index="day",
)
# A sum with no non-null inputs must be null, so each sum is stored with its non-null count.
TOTALS = Table(
    "product_totals",
    "product_id string, order_rows bigint, units bigint, unit_rows bigint, "
    f"cents {CENTS_TYPE}, priced_rows bigint",
    key=("product_id",),
)
# If the last row has ``is_bound`` set, it is the cutoff and no omitted product ranks above it.
# Otherwise, no products are omitted.
TOP_CANDIDATES = Table(
    "shortlist",
    f"product_id string, total_items_sold bigint, cents {CENTS_TYPE}, is_bound boolean",
)
DISCOUNT_LIST = Table(
    "list",
    "product_id string, total_items_sold bigint, unit_product_price double, "
    "new_unit_product_price double, period_end timestamp_ntz",
)


def start(
    orders: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that publishes the rolling six-month discount list after each micro-batch."""
    sales = dated_orders(orders).select("product_id", "quantity", "cents", "ordered_at")
    return write_stream_to_store(sales, output, _process_batch, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the most recently published discount list."""
    return Store(spark, output).read(DISCOUNT_LIST).drop("period_end")


def _process_batch(load: LoadTransaction, batch: DataFrame) -> None:
    ordered_at = col("ordered_at")
    with cached(batch) as sales:
        old_end, new_end = _get_period_ends(load.read(DISCOUNT_LIST), sales)
        old_start, new_start = (
            months_before(end, discounts.PERIOD_MONTHS) for end in (old_end, new_end)
        )
        old_start_date = old_start.cast("date")
        new_start_date = new_start.cast("date")
        boundary_days = load.spark.range(1).select(
            explode(sequence(old_start_date, new_start_date)).alias("day")
        )
        boundary_sales = load.read(SALES, matching=boundary_days).filter(
            (ordered_at >= least(old_start, new_start))
            & (ordered_at < greatest(old_start, new_start))
        )
        adjustments = _signed_measures(
            boundary_sales, sign=when(ordered_at >= new_start, 1).otherwise(-1)
        )
        load.accumulate(
            TOTALS,
            _signed_measures(sales.filter(ordered_at >= new_start), lit(1)).union(
                adjustments
            ),
        )
        within_retention = col("day") >= new_start_date
        new_sales = sales.withColumn("day", ordered_at.cast("date")).filter(
            within_retention
        )
        load.add(SALES, new_sales.sortWithinPartitions("day"), retain=within_retention)

    candidates = create_local_dataframe(
        load.spark, _compute_top_candidates(load), TOP_CANDIDATES.schema
    ).coalesce(1)
    load.replace(TOP_CANDIDATES, candidates)
    top_products = top_k(
        candidates.filter("NOT is_bound"),
        discounts.discount_sort_order(),
        discounts.DISCOUNT_LIST_SIZE,
    )
    discounted_products = discounts.with_discount_prices(
        top_products, discounts.DISCOUNT_PERCENT
    )
    load.replace(DISCOUNT_LIST, discounted_products.withColumn("period_end", new_end))


def _get_period_ends(published_list: DataFrame, sales: DataFrame) -> list[Column]:
    """Return the latest order timestamps before and after this batch, as literal columns."""
    timestamps = published_list.select("period_end").unionByName(
        sales.select("ordered_at"), allowMissingColumns=True
    )
    period_ends = F.max("period_end"), F.max(coalesce("period_end", "ordered_at"))
    end_strings = timestamps.agg(*(end.cast("string") for end in period_ends)).first()
    return [lit(value).cast("timestamp_ntz") for value in end_strings]


def _signed_measures(sales: DataFrame, sign: Column) -> DataFrame:
    measures = {
        "order_rows": lit(1),
        "units": col("quantity"),
        "unit_rows": isnotnull("quantity").cast("int"),
        "cents": col("cents"),
        "priced_rows": isnotnull("cents").cast("int"),
    }
    return sales.select(
        "product_id", *((value * sign).alias(name) for name, value in measures.items())
    )


def _compute_top_candidates(load: LoadTransaction) -> list[tuple]:
    old_candidates = load.read(TOP_CANDIDATES)
    updated_totals = load.added(TOTALS)
    is_stale = (
        old_candidates.product_id.eqNullSafe(updated_totals.product_id)
        & ~old_candidates.is_bound
    )
    rows = _collect_to_cutoff(
        old_candidates.join(updated_totals, is_stale, "left_anti").union(
            _eligible_products(updated_totals)
        )
    )
    if len(rows) <= discounts.DISCOUNT_LIST_SIZE or not old_candidates.inputFiles():
        return _collect_to_cutoff(_eligible_products(load.read(TOTALS)))
    return rows


def _eligible_products(totals: DataFrame) -> DataFrame:
    return totals.filter("order_rows > 0").selectExpr(
        "product_id",
        "if(unit_rows > 0, units, NULL) AS total_items_sold",
        "if(priced_rows > 0, cents, NULL) AS cents",
        "false AS is_bound",
    )


def _collect_to_cutoff(candidates: DataFrame) -> list[tuple]:
    """Collect the top-ranked rows up to and including the previous cutoff.

    If there are more than ``SHORTLIST_LENGTH``, the first row past that limit is the new cutoff.
    """
    rows = []
    for *values, is_bound in top_k(
        candidates, discounts.discount_sort_order(), SHORTLIST_LENGTH + 1
    ).collect():
        rows.append((*values, is_bound or len(rows) == SHORTLIST_LENGTH))
        if is_bound:
            break
    return rows
