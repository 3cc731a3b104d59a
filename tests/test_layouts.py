"""Partition layouts preserve every row and stay balanced, even with a hot key."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.brute_force import group_by, parse_timestamp
from tests.support import assert_same_rows, plan, read_records
from tillworks import queries
from tillworks.functions.times import MONTHS
from tillworks.jobs import partition_study
from tillworks.layouts import sizes, write_times
from tillworks.sources import schemas
from tillworks.workspace import get_shared_dir


def assert_contains_all_orders(spark, output_dir, orders):
    stored_df = (
        spark.read.schema(schemas.CLIENT_ORDERS).parquet(output_dir).drop("piece")
    )
    assert_same_rows(stored_df, (row.values() for row in orders))


def test_range_partitions_are_ordered_and_balanced(spark, data_dir, tmp_path):
    def get_partition_key(row):
        timestamp = parse_timestamp(row["ordered_at"])
        return row["product_id"], timestamp and MONTHS[timestamp.month - 1]

    orders = read_records(data_dir, "client_orders")
    layout = queries.product_month_range_layout(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert_contains_all_orders(spark, f"{tmp_path}/out", orders)
    assert_same_rows(
        ((row[:2], row.row_count) for row in layout),
        Counter(map(get_partition_key, orders)).items(),
    )

    layout.sort(key=lambda row: [(value is not None, value) for value in row[:2]])
    partition_ids = [row.piece for row in layout]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) <= set(
        range(15)
    )
    for entries in group_by(layout, lambda row: row.piece).values():
        counts = [entry.row_count for entry in entries]
        assert sum(counts) <= 1.5 * len(orders) / 15 + max(counts)


def test_partitions_are_balanced_without_splitting_small_clients(
    spark, data_dir, tmp_path
):
    orders = read_records(data_dir, "client_orders")
    layout = queries.balanced_client_layout(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert_contains_all_orders(spark, f"{tmp_path}/out", orders)

    entries_by_client = group_by(layout, lambda row: row.client_id)
    for client_id, count in Counter(row["client_id"] for row in orders).items():
        entries = entries_by_client[client_id]
        assert (
            {entry.client_rows for entry in entries}
            == {count}
            == {sum(entry.row_count for entry in entries)}
        )
        assert len(entries) == 1 or count > len(orders) / 150
    for partition_id, entries in group_by(layout, lambda row: row.piece).items():
        assert 0 <= partition_id < 15
        assert sum(entry.row_count for entry in entries) <= math.ceil(
            1.25 * len(orders) / 15
        )


def test_empty_partitions_have_size_zero(spark):
    single_key_df = spark.range(200).repartition(15, col("id") < 0)
    assert sorted(sizes.count_rows_per_partition(single_key_df)) == [0] * 14 + [200]


def test_partition_study_uses_range_partitioning_without_splitting_keys(spark):
    hot_key_expr = "string(if(id < 300, 0, 1))"
    orders_df = spark.range(400).selectExpr(
        "id", f"{hot_key_expr} AS client_id", "id < 0 AS product_id", "id % 2 AS month"
    )
    layouts = {
        name: df
        for name, _, df in partition_study.generate_layouts(orders_df)
        if "range" in name
    }
    assert [
        f"rangepartitioning({key}" in plan(df)
        for key, df in zip(orders_df.columns, layouts.values())
    ] == [True] * 3
    non_empty_sizes = [
        [size for size in sizes.count_rows_per_partition(df) if size]
        for df in layouts.values()
    ]
    assert non_empty_sizes == [[2] * 200, [300, 100], [200, 200]]
    assert len(sizes.count_rows_per_partition(layouts["client_range_15"])) <= 3


@pytest.mark.parametrize(
    ("medians", "wanted"),
    [({2: 300, 8: 105, 16: 100}, 8), ({2: 300, 8: 120, 16: 100}, 16)],
)
def test_choose_file_count_prefers_fewer_files_within_tolerance(medians, wanted):
    assert write_times.choose_file_count(medians, tolerance=0.1) == wanted


def test_min_file_count_scales_with_table_size_and_cores():
    assert write_times.min_file_count(table_bytes=10**6, cores=8) == 2
    assert write_times.min_file_count(table_bytes=10**9, cores=4000) == 1000
    assert write_times.min_file_count(table_bytes=10**14, cores=4000) > 90_000


@pytest.mark.parametrize(
    ("timings", "writes", "chosen"),
    [
        (
            {2: 400, 4: 200, 8: 105, 16: 100, 32: 160},
            [2, 4, 8, 16, 32, 16, 8, 8, 16],
            8,
        ),
        ({2: 100, 4: 150}, [2, 4, 2], 2),
        ({2: 100, 4: 99, 8: 101}, [2, 4, 8, 8, 4, 2, 2, 4, 8], 2),
    ],
)
def test_file_count_search_stops_early_and_reruns_only_close_candidates(
    timings, writes, chosen
):
    calls = []
    durations_ms = write_times.search_file_counts(
        lambda count: calls.append(count) or timings[count], 2, 3, 0.1
    )
    assert calls == writes
    assert (
        write_times.choose_file_count(
            {count: times[0] for count, times in durations_ms.items()}, 0.1
        )
        == chosen
    )


def test_partition_advice_recommends_one_file_count_and_cleans_up(spark, small_dir):
    advice = queries.write_partition_advice(spark, small_dir).collect()
    (recommended,) = (row for row in advice if row.recommended)
    assert len(advice) > 1 and recommended.trials > 1
    assert all(
        0 < row.fastest_millis <= row.median_millis <= row.slowest_millis
        for row in advice
    )
    assert not list(Path(get_shared_dir(spark)).glob("write-trial-*"))
