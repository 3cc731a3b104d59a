"""Check the physical plan properties that report performance depends on at scale."""

import re

import pytest

from tests.support import plan
from tillworks import queries
from tillworks.definitions import load_sql_definitions
from tillworks.plans.leaderboards import calendar_leaderboards
from tillworks.sources.files import read_parquet_table


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", load_sql_definitions(["tillworks.plans"]))
def test_plan_has_no_cross_join_global_sort_or_python_udf(
    spark, small_dir, as_if_large, name
):
    plan_text = plan(getattr(queries, name)(spark, small_dir))
    assert not re.search(
        "Cartesian|NestedLoop|rangepartitioning|EvalPython|InPandas|InArrow", plan_text
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.hour_spending, 1),
        (queries.best_clients, 1),
        (queries.product_supply_check, 1),
        (queries.stock_reconciliation, 1),
        (queries.stock_shortage_periods, 2),
        (queries.client_history, 2),
        (queries.image_payload_check, 0),
        (queries.profile_required_fields, 0),
    ],
)
def test_number_of_shuffles(spark, small_dir, as_if_large, query, shuffles):
    assert count("Exchange", plan(query(spark, small_dir))) == shuffles


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (queries.product_returns, 1),
        (queries.order_quality_report, 2),
        (queries.approx_range_bounds, 2),
        (queries.reorder_advice, 2),
    ],
)
def test_number_of_orders_table_scans(spark, small_dir, query, scans):
    plan_text = plan(query(spark, small_dir))
    assert len(re.findall("Location: .*client_orders", plan_text)) == scans
    assert "Broadcast" not in plan_text


def test_unused_columns_are_pruned(spark, small_dir):
    assert "struct<id:string,client_id:string>" in plan(
        queries.purchase_histogram(spark, small_dir)
    )
    nested_schema = "struct<address:struct<state:string>,image:struct<data:string>>"
    assert nested_schema in plan(queries.image_format_summary(spark, small_dir))


def test_discount_period_filter_is_pushed_down(spark, small_dir):
    plan_text = plan(queries.discount_list(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ordered_at", plan_text)
    assert count("TakeOrderedAndProject", plan_text) == 1


def test_leaderboards_scan_once_and_apply_group_limit_before_shuffle(spark, small_dir):
    plan_text = plan(
        calendar_leaderboards(read_parquet_table(spark, small_dir, "client_orders"))
    )
    assert (
        count("Scan", plan_text),
        count("Exchange", plan_text),
        count("WindowGroupLimit", plan_text),
    ) == (1, 2, 2)
