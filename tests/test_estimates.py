"""Approximate queries stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.brute_force import read_orders_with_valid_time, group_by, month_of
from tests.support import read_records
from tillworks import queries


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    """Use the large dataset instead of the small one, since sketches are exact on small tables."""
    return request.getfixturevalue(f"{request.param}_dir")


def assert_rank_within_error(value, sorted_values, target_rank, tolerance):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank, f"{value} does not occur"
    assert (
        lower_rank <= target_rank + tolerance and upper_rank >= target_rank - tolerance
    )


def test_range_bounds_are_within_one_percent_rank_error(spark, data_dir):
    orders = read_records(data_dir, "client_orders")
    bounds_by_column = group_by(
        sorted(queries.approx_range_bounds(spark, data_dir).collect()),
        lambda row: row[0],
    )
    for column in ("id", "client_id", "product_id"):
        values = sorted(row[column] for row in orders if row[column] is not None)
        assert [row.cut_no for row in bounds_by_column[column]] == (
            list(range(1, 15)) if values else []
        )
        for _, bound_number, bound in bounds_by_column[column]:
            assert_rank_within_error(
                bound, values, bound_number * len(values) / 15, 0.01 * len(values) + 1
            )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    orders = read_records(data_dir, "client_orders")
    exact_counts = Counter(
        (column, row[column])
        for row in orders
        for column in ("client_id", "product_id")
    )
    estimates = {
        row[:2]: row for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(orders)
    } <= estimates.keys()
    for key, row in estimates.items():
        assert exact_counts[key] >= 0.003 * len(orders)
        assert abs(row.estimated_rows - exact_counts[key]) <= math.ceil(
            0.001 * len(orders)
        )
        assert row.table_rows == len(orders)


def test_hourly_percentiles_are_within_rank_error_bound(spark, data_dir):
    valid_orders = [
        row
        for row in read_orders_with_valid_time(data_dir, "total")
        if math.isfinite(row["total"])
    ]
    orders_by_hour = group_by(valid_orders, lambda row: f"{row['time']:%H}")
    estimates = queries.approx_hour_percentiles(spark, data_dir).collect()
    assert sorted(row.hour for row in estimates) == sorted(orders_by_hour)
    for hour, count, *percentiles in estimates:
        totals = sorted(row["total"] for row in orders_by_hour[hour])
        assert count == len(totals)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert_rank_within_error(value, totals, quantile * count, 0.001 * count + 1)


def test_trailing_buyers_approximate_distinct_client_count(spark, data_dir):
    orders = read_orders_with_valid_time(data_dir, "client_id", "product_id")
    monthly_orders = dict(
        group_by(orders, lambda row: (row["product_id"], month_of(row)))
    )
    estimates = queries.approx_trailing_buyers(spark, data_dir).collect()
    assert len(estimates) == len(monthly_orders)
    outlier_count = 0
    for product, year_month, order_rows, estimated_buyers in estimates:
        month = int(year_month[:4]) * 12 + int(year_month[5:])
        window_orders = (
            row
            for lag in range(6)
            for row in monthly_orders.get((product, month - lag), [])
        )
        exact_buyers = len({row["client_id"] for row in window_orders})
        assert order_rows == len(monthly_orders[product, month])
        assert estimated_buyers >= 1 and abs(estimated_buyers - exact_buyers) <= max(
            0.25 * exact_buyers, 3
        )
        outlier_count += abs(estimated_buyers - exact_buyers) > max(
            0.05 * exact_buyers, 2
        )
    assert outlier_count <= 0.01 * len(estimates)
