"""Report entry points over a directory of Parquet tables: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains ``client_orders.parquet``, ``stock_orders.parquet`` and so on. Queries that write
data also take an ``output`` directory, which defaults to a new path under the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.jobs import profile_thumbnails, sales_mart
from tillworks.jobs.exports import export_csv
from tillworks.layouts import balanced, ranges, write_times
from tillworks.loads.feeds import load_profile_lines
from tillworks.matrices import (
    blocks,
    dense,
    iteration,
    lines,
    low_rank,
    product_flow,
    sparse,
)
from tillworks.models import demand, recommendations, repeat_purchase, segments
from tillworks.plans import (
    clients,
    costing,
    discounts,
    history,
    keys,
    leaderboards,
    prices,
    profiles,
    quality,
    sales,
    stock,
    visits,
)
from tillworks.sinks.files import write_parquet
from tillworks.sources import schemas
from tillworks.sources.files import ALL_SHARDS_GLOB, read_parquet_table
from tillworks.workspace import checkpoint, make_unique_dir_path

# Column counts of the tall matrix in matrix_left and the right-hand operand in matrix_right.
MATRIX_WIDTHS = {"left": 32, "right": 16}


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "client_orders")


def _read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "stock_orders")


def _read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "shop_clients")


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "person_profiles")


def _read_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse.to_cells(read_parquet_table(spark, data_dir, "matrix_entries"))


def _read_matrix_file(
    spark: SparkSession, data_dir: str, side: str
) -> lines.MatrixFile:
    parsed = lines.parse_lines(read_parquet_table(spark, data_dir, f"matrix_{side}"))
    return lines.MatrixFile(parsed, MATRIX_WIDTHS[side])


def _read_tall_matrix(spark: SparkSession, data_dir: str) -> dense.DenseMatrix:
    return _read_matrix_file(spark, data_dir, "left").matrix()


# Sales


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total units sold per product."""
    return sales.product_ranking(_read_orders(spark, data_dir))


def calendar_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per weekday and clients per month, each ranked by two metrics."""
    return leaderboards.calendar_top_ten(_read_orders(spark, data_dir))


def hour_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum and maximum order amount per hour of day."""
    return sales.hourly_spending(_read_orders(spark, data_dir))


def approx_hour_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order amounts per hour of day."""
    return sales.hourly_percentiles(_read_orders(spark, data_dir))


def purchase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by number of purchases."""
    return sales.purchase_histogram(_read_orders(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return sales.revenue_classes(_read_orders(spark, data_dir))


def approx_trailing_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product and month over a trailing six-month window."""
    return sales.trailing_buyers(_read_orders(spark, data_dir))


def country_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country."""
    return leaderboards.country_top_products(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir)
    )


def monthly_product_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten best sellers with their rank in the previous month."""
    return leaderboards.monthly_product_movers(_read_orders(spark, data_dir))


def bought_with_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the largest buyer overlap with each of the ten best sellers."""
    return leaderboards.bought_with_best_sellers(_read_orders(spark, data_dir))


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return rate, mean days to return and returns with no prior purchase, per product."""
    return sales.product_returns(_read_orders(spark, data_dir))


def sales_mart_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish cleaned sales and a sales cube by month, country and product, and return the cube."""
    output = output or make_unique_dir_path(spark, "sales-mart")
    return sales_mart.publish(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir), output
    )


# Discounts and prices


def discount_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best sellers of the last six months with original and discounted prices."""
    return discounts.discount_list(_read_orders(spark, data_dir))


def discount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount list as of each past month end."""
    return discounts.discount_history(_read_orders(spark, data_dir))


def discount_margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each product's discounted price still covers its cost."""
    return discounts.discount_margin_check(
        _read_orders(spark, data_dir), _read_stock(spark, data_dir)
    )


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity and the expected uplift from the discount."""
    return prices.discount_response_fit(_read_orders(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced at over twice or under half their product's median unit price."""
    return prices.unit_price_outliers(_read_orders(spark, data_dir))


def price_drop_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a product sold below its baseline price, with the sales uplift."""
    return prices.price_drop_weeks(_read_orders(spark, data_dir))


# Clients


def best_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by spending, with their client records."""
    return clients.best_clients(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir)
    )


def unknown_client_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching client record."""
    return clients.unknown_client_orders(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir)
    )


def country_gender_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clients, buyers, orders and spending by country and gender."""
    return clients.country_gender_spending(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir)
    )


def client_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known client's lifetime totals, first and last order, and favourite product."""
    return clients.client_lifetime_summary(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir)
    )


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's orders into visits, splitting on gaps of over 30 minutes."""
    return visits.client_visits(_read_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort that orders in each subsequent month."""
    return clients.cohort_retention(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir)
    )


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each client record with its validity period (SCD Type 2)."""
    return history.client_history(_read_clients(spark, data_dir))


def country_revenue_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the client's country as of the order date."""
    return history.country_revenue_as_ordered(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir)
    )


def client_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the client table as four CSV files and read it back."""
    return export_csv(
        _read_clients(spark, data_dir),
        output or make_unique_dir_path(spark, "clients"),
        files=4,
    )


# Stock


def product_supply_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether units bought cover units sold for each product."""
    return stock.product_supply_check(
        _read_orders(spark, data_dir), _read_stock(spark, data_dir)
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance, status and stock value of every product bought or sold."""
    return stock.stock_reconciliation(
        _read_orders(spark, data_dir), _read_stock(spark, data_dir)
    )


def stock_shortage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each product was oversold."""
    return stock.stock_shortage_periods(
        _read_orders(spark, data_dir), _read_stock(spark, data_dir)
    )


def fifo_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly gross margin using FIFO costing."""
    return costing.fifo_gross_margin(
        _read_orders(spark, data_dir), _read_stock(spark, data_dir)
    )


def reorder_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's days of cover and recommended reorder quantity."""
    return stock.reorder_advice(
        _read_orders(spark, data_dir), _read_stock(spark, data_dir)
    )


# Data quality


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that violate each data quality rule, per delivery date."""
    return quality.order_quality_report(
        _read_orders(spark, data_dir),
        _read_stock(spark, data_dir),
        _read_clients(spark, data_dir),
    )


def key_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown client and product ids that match a known id, ignoring case and surrounding spaces."""
    return quality.key_spelling_repairs(
        _read_orders(spark, data_dir),
        _read_stock(spark, data_dir),
        _read_clients(spark, data_dir),
    )


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and revenue that arrived after each month-end close."""
    return quality.month_close_restatement(_read_orders(spark, data_dir))


def order_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in completed order files, and flag which fields are expected."""
    feed = read_parquet_table(spark, data_dir, "order_feed")
    completed = feed.filter(
        col("file_name").endswith(ALL_SHARDS_GLOB.removeprefix("*"))
    )
    return quality.infer_feed_schema(completed, schemas.ORDER_FEED)


# Layouts


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each candidate partition key for the orders."""
    return keys.key_skew_report(_read_orders(spark, data_dir))


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounds that split the orders into 15 equal range partitions per candidate key."""
    return keys.range_bounds(_read_orders(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot client and product keys that could skew a partitioned layout or a join."""
    return keys.heavy_keys(_read_orders(spark, data_dir))


def product_month_range_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders in 15 range partitions, and report the products and months in each."""
    output = output or make_unique_dir_path(spark, "product-month-ranges")
    ranges.write_product_month_ranges(_read_orders(spark, data_dir), output)
    return ranges.keys_per_piece(spark, output)


def balanced_client_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders by client in 15 balanced partitions, and count rows per partition and client."""
    output = output or make_unique_dir_path(spark, "client-pieces")
    balanced.write_balanced(_read_orders(spark, data_dir), output)
    return balanced.count_rows_by_partition_and_key(spark, output)


def write_partition_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark writing the stock orders with several file counts, and recommend one."""
    return write_times.recommend_file_count(_read_stock(spark, data_dir))


# Matrices


def matrix_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and errors of both matrix files, and whether they can be multiplied."""
    left, right = (
        read_parquet_table(spark, data_dir, f"matrix_{side}") for side in MATRIX_WIDTHS
    )
    return lines.check_files(left, right)


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the left matrix by the right matrix, returning one row per index."""
    return lines.multiply(
        *(_read_matrix_file(spark, data_dir, side) for side in MATRIX_WIDTHS)
    ).to_columns()


def sparse_matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse matrix by itself, returning one row per cell."""
    cells = checkpoint(_read_sparse_matrix(spark, data_dir))
    return sparse.multiply(cells, cells)


def sparse_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse matrix by the tall matrix, returning dense rows."""
    cells = checkpoint(_read_sparse_matrix(spark, data_dir))
    return sparse.multiply_dense(cells, _read_tall_matrix(spark, data_dir)).rows


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product and cosine similarity of each pair of columns in the tall matrix."""
    return dense.column_similarities(_read_tall_matrix(spark, data_dir))


def matrix_low_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tall matrix's top four singular vectors, and project its rows onto them."""
    tall_matrix = _read_tall_matrix(spark, data_dir)
    matrix = dense.DenseMatrix(checkpoint(tall_matrix.rows), tall_matrix.width)
    svd = low_rank.truncated_svd(matrix, rank=4)
    write_parquet(
        svd.to_table(spark), output or make_unique_dir_path(spark, "directions")
    )
    return low_rank.project(matrix, svd)


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sparse matrix's dominant eigenvector and growth factor with 20 power iterations."""
    return iteration.power_iteration(_read_sparse_matrix(spark, data_dir))


def matrix_independent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each index of the sparse matrix to its independent block."""
    return blocks.find_independent_blocks(_read_sparse_matrix(spark, data_dir))


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by the transitions in clients' purchase sequences."""
    return product_flow.product_flow_rank(_read_orders(spark, data_dir))


# Profiles


def profile_feed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load or quarantine each raw profile line, and return its status and main fields."""
    feed = read_parquet_table(spark, data_dir, "profile_feed")
    load_result = load_profile_lines(
        feed, output or make_unique_dir_path(spark, "profiles")
    )
    return load_result.all_lines().selectExpr(
        "line_id",
        "status",
        "firstName AS first_name",
        "lastName AS last_name",
        "isAlive AS is_alive",
        "age",
        "address.city",
        "address.postalCode AS postal_code",
        "array_size(phoneNumbers) AS phone_count",
        "length(image.data) AS data_length",
    )


def profile_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each profile's null fields, including nested fields."""
    return profiles.find_missing_fields(_read_profiles(spark, data_dir))


def profile_phone_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a CSV contact list with one row per phone entry, and read it back."""
    contacts = profiles.explode_phones(_read_profiles(spark, data_dir))
    return export_csv(contacts, output or make_unique_dir_path(spark, "contacts"))


def image_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile image's header metadata or parse error."""
    parsed = profiles.with_image_metadata(_read_profiles(spark, data_dir))
    return parsed.select("record_id", "image.metadata.*", "parse_error")


def image_format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profile image counts and sizes by state and format."""
    return profiles.image_format_summary(_read_profiles(spark, data_dir))


def image_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each binary image's payload size matches its header."""
    return profiles.image_payload_check(_read_profiles(spark, data_dir))


def profile_thumbnail_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write profiles with greyscale thumbnails, and return each status, brightness and thumbnail."""
    output = output or make_unique_dir_path(spark, "thumbnails")
    written = profile_thumbnails.write_thumbnails(
        _read_profiles(spark, data_dir), output
    )
    return written.select("record_id", "status", "brightness", "thumbnail")


# Models


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.client_segments(_read_orders(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per client, holding out the last six months from training."""
    return recommendations.held_out_recommendations(_read_orders(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's probability of ordering in the last six months, with the actual outcome."""
    return repeat_purchase.repeat_purchase_model(_read_orders(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last month."""
    return demand.product_demand_forecast(_read_orders(spark, data_dir))
