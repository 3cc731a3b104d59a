"""Data quality reports: rule violations, misspelt keys, late-arriving orders and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnull,
    last_day,
    lit,
    stack,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillworks.functions.money import to_amount
from tillworks.functions.times import month_label, month_number, parse_time
from tillworks.plans.clients import client_records, registration_dates, normalize_text
from tillworks.plans.orders import dated_orders, with_cents
from tillworks.sources.inference import infer_fields

ORDER_RULES = (
    "no_id",
    "shared_id",
    "unknown_client",
    "unstocked_product",
    "bad_quantity",
    "bad_total",
    "bad_time",
    "delivered_late",
    "before_registration",
)


def order_quality_report(
    orders: DataFrame, stock: DataFrame, clients: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Count order rows and violations of each rule per delivery date.

    Orders are scanned twice: once for the id checks and once for the other rules. The delivery date
    is the only column that both scans read.
    """
    counts = _count_id_violations(orders).unionByName(
        _count_other_violations(orders, stock, clients, late_after_days),
        allowMissingColumns=True,
    )
    return counts.groupBy("delivered_on").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("row_count", *ORDER_RULES))
    )


def _count_id_violations(orders: DataFrame) -> DataFrame:
    """Count null ids, and emit negative ``shared_id`` counts for rows with a null or unique id.

    ``shared_id`` starts as the total row count, so adding these leaves the rows with duplicate ids.
    Each emitted group has a single delivery date, which avoids a join back to the orders.
    """
    is_null_id = isnull("id")
    id_count = col("copies")
    return (
        orders.groupBy("id", when(is_null_id, col("delivered_on")))
        .agg(count("*").alias("copies"), F.min("delivered_on").alias("delivered_on"))
        .filter(is_null_id | (id_count == 1))
        .select(
            "delivered_on",
            when(is_null_id, id_count).alias("no_id"),
            (-id_count).alias("shared_id"),
        )
    )


def _count_other_violations(
    orders: DataFrame, stock: DataFrame, clients: DataFrame, late_after_days: int
) -> DataFrame:
    """Evaluate the remaining rules on daily order counts per client and per product.

    Known client and product keys are unioned with the counts and matched with a window function.
    Pre-aggregating makes each key's window partition grow with dates rather than orders.
    """
    is_client = col("is_client")
    ordered_on = col("ordered_on")
    row_count = col("rows")
    order_date = parse_time(col("ordered_at")).cast("date")
    stacked_keys = stack(
        lit(2), lit(True), "client_id", order_date, lit(False), "product_id", lit(None)
    )
    is_valid_total = (col("total") > 0) & (col("total") < float("inf"))
    daily_counts = (
        orders.select(
            stacked_keys.alias("is_client", "key", "ordered_on"),
            "delivered_on",
            "quantity",
            "total",
        )
        .groupBy("is_client", "key", "ordered_on", "delivered_on")
        .agg(
            count("*").alias("rows"),
            count_if(~is_client & (zeroifnull("quantity") <= 0)).alias("bad_quantity"),
            count_if(~is_client & (isnull("total") | ~is_valid_total)).alias(
                "bad_total"
            ),
        )
    )
    client_keys = registration_dates(clients).selectExpr(
        "true AS is_client", "client_id AS key", "registered_on"
    )
    known_keys = client_keys.union(
        stock.dropna(subset="product_id")
        .selectExpr("false", "product_id", "NULL")
        .distinct()
    )
    key_window = Window.partitionBy("is_client", "key")
    is_unknown = bool_and(row_count.isNotNull()).over(key_window)
    rules = {
        "row_count": is_client,
        "shared_id": is_client,
        "unknown_client": is_client & is_unknown,
        "unstocked_product": ~is_client & is_unknown,
        "bad_time": is_client & ordered_on.isNull(),
        "delivered_late": datediff("delivered_on", ordered_on) > late_after_days,
        "before_registration": ordered_on < F.min("registered_on").over(key_window),
    }
    rule_counts = daily_counts.unionByName(
        known_keys, allowMissingColumns=True
    ).withColumns(
        {name: when(condition, row_count) for name, condition in rules.items()}
    )
    return rule_counts.filter(row_count.isNotNull())


def key_spelling_repairs(
    orders: DataFrame, stock: DataFrame, clients: DataFrame
) -> DataFrame:
    """Suggest repairs for unknown client and product ids that match a known id once normalized.

    Matching ignores case and surrounding spaces. Ids that match several known ids are skipped.
    ``order_rows`` and ``revenue`` are what the repair would reassign to the correct client or product.
    """
    return _find_key_repairs(orders, client_records(clients), "client_id").union(
        _find_key_repairs(orders, stock, "product_id")
    )


def _find_key_repairs(orders: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    normalized_key = normalize_text(col(key)).alias("plain")
    unambiguous_keys = (
        reference.select(key)
        .distinct()
        .groupBy(normalized_key)
        .agg(F.min(key).alias("repaired_value"), count("*").alias("spellings"))
        .filter(col("spellings") == 1)
    )
    return (
        with_cents(orders)
        .groupBy(key)
        .agg(count("*").alias("order_rows"), to_amount(F.sum("cents")).alias("revenue"))
        .select(
            lit(key).alias("key_column"),
            col(key).alias("found_value"),
            normalized_key,
            "*",
        )
        .join(unambiguous_keys, "plain")
        .filter("found_value != repaired_value")
        .select("key_column", "found_value", "repaired_value", "order_rows", "revenue")
    )


def month_close_restatement(
    orders: DataFrame, close_after_days: int = 3, settled_percent: int = 99
) -> DataFrame:
    """Report each month's order rows and revenue, and how much arrived after the month-end close.

    ``settled_on`` is the first date by which ``settled_percent`` of the month's rows had arrived. It
    indicates how long to wait before closing, and may still change for recent months.
    """
    delivered_on = col("delivered_on")
    closed_on = date_add("month_end", close_after_days)
    window = Window.partitionBy("month_end")
    cumulative_rows = F.sum("rows").over(window.orderBy(delivered_on))
    total_rows = F.sum("rows").over(window)

    def sum_late_arrivals(column: str) -> Column:
        return F.sum(when(delivered_on > closed_on, col(column)).otherwise(0))

    return (
        dated_orders(orders)
        .groupBy(last_day("ordered_at").alias("month_end"), delivered_on)
        .agg(count("*").alias("rows"), zeroifnull(F.sum("cents")).alias("cents"))
        .withColumn("is_settled", cumulative_rows * 100 >= total_rows * settled_percent)
        .groupBy(
            month_label(month_number(col("month_end"))).alias("order_month"),
            closed_on.alias("closed_on"),
        )
        .agg(
            F.sum("rows").alias("order_rows"),
            sum_late_arrivals("rows").alias("late_rows"),
            to_amount(F.sum("cents")).alias("revenue"),
            to_amount(sum_late_arrivals("cents")).alias("late_revenue"),
            F.min(when(col("is_settled"), delivered_on)).alias("settled_on"),
        )
    )


def infer_feed_schema(lines: DataFrame, expected_schema: str) -> DataFrame:
    """Infer the fields of all raw lines, and flag whether each is in ``expected_schema``."""
    is_expected = col("field_name").isin(StructType.fromDDL(expected_schema).names)
    return infer_fields(lines).withColumn("is_expected", is_expected)
