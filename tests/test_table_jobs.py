"""Tests for the sales mart, client erasure, inferred write sweep and attempt diff jobs."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id, lit

from tests.support import (
    assert_same_rows,
    make_client,
    clients_table,
    read_csv_records,
    make_order,
    orders_table,
    count_shuffled_rows,
    snapshot,
    write_lines,
)
from tillworks import filesystem
from tillworks.jobs import (
    attempt_diff,
    client_erasure,
    client_stock_audit,
    inferred_write_sweep,
    sales_mart,
)
from tillworks.operators.skew import HotKeys
from tillworks.sinks.attempts import Attempt

LATER_DATE = date(2024, 2, 1)


def test_mart_accounts_for_every_order_row(spark, tmp_path):
    corrected_orders = [
        make_order(),
        make_order(),
        *[make_order(quantity=2, delivered_on=LATER_DATE)] * 2,
    ]
    invalidated_orders = [
        make_order(id="o2"),
        make_order(id="o2", ordered_at="soon", delivered_on=LATER_DATE),
    ]
    orders_df = orders_table(
        spark,
        *corrected_orders,
        *invalidated_orders,
        make_order(id=None),
        make_order(id="o3", client_id=None),
    )
    summary_df = sales_mart.publish(
        orders_df, clients_table(spark, make_client()), f"{tmp_path}/mart"
    )

    sales_df = spark.read.parquet(f"{tmp_path}/mart/sales")
    ordered_at = datetime(2024, 1, 1, 10)
    expected_sales = [
        ("o1", 2, ordered_at, "2024-01", "peru"),
        ("o3", 1, ordered_at, "2024-01", None),
    ]
    assert_same_rows(
        sales_df.select("id", "quantity", "ordered_at", "order_month", "country"),
        expected_sales,
    )
    expected_rejects = [
        *[("o1", "superseded")] * 3,
        ("o2", "superseded"),
        ("o2", "bad_time"),
        (None, "no_id"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/mart/set_aside").select("id", "reason"),
        expected_rejects,
    )
    assert_same_rows(
        summary_df.filter("level IN (5, 7)").drop("order_month", "product_id"),
        [(5, "peru", 1, 1, 2, 1.0), (5, None, 1, 0, 1, 1.0), (7, None, 2, 1, 3, 2.0)],
    )


def test_mart_is_not_published_when_join_duplicates_sales(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sales_mart,
        "client_groups",
        lambda df: df.selectExpr("id AS client_id", "country"),
    )
    with pytest.raises(RuntimeError, match="2 of 1 order rows"):
        sales_mart.publish(
            orders_table(spark, make_order()),
            clients_table(spark, make_client(), make_client()),
            f"{tmp_path}/mart",
        )
    assert not (tmp_path / "mart").exists()


def test_summary_does_not_shuffle_each_sale_per_grouping_set(spark):
    sales_df = spark.range(2000).selectExpr(
        "'2024-01' AS order_month",
        "'peru' AS country",
        "string(id % 100) AS product_id",
        "string(id div 100) AS client_id",
        "1L AS quantity",
        "1D AS total",
    )
    assert 0 < count_shuffled_rows(sales_mart.summarise(sales_df)) < 2 * 2000


def test_summary_matches_builtin_cube_with_hot_key_and_nulls(spark):
    sales_df = spark.range(40_000).selectExpr(
        "string(nullif(id % 7, 0)) AS order_month",
        "string(nullif(id % 3, 0)) AS country",
        "if(id % 2 = 0, 'best', string(nullif(id % 11, 0))) AS product_id",
        "string(nullif(pmod(hash(id), 2000), 0)) AS client_id",
        "nullif(id % 5, 0) - 2 AS quantity",
        "id % 13 / 4 AS total",
    )
    assert list(HotKeys.find(sales_df, "product_id").salts) == ["best"]
    aggregations = [
        F.count("*"),
        count_distinct("client_id"),
        F.sum("quantity"),
        F.sum("total"),
    ]
    expected_df = sales_df.cube(*sales_mart.DIMENSIONS).agg(
        *aggregations, grouping_id()
    )
    summary_df = sales_mart.summarise(sales_df)
    assert_same_rows(summary_df.select(*summary_df.columns[1:], "level"), expected_df)


def test_mart_deduplicates_skewed_order_id(spark, tmp_path):
    versions_df = spark.range(20_000).selectExpr("id % 500 AS quantity")
    orders_df = versions_df.crossJoin(
        orders_table(spark, make_order()).drop("quantity")
    )
    assert HotKeys.find(orders_df, "id").salts
    summary_df = sales_mart.publish(
        orders_df, clients_table(spark, make_client()), f"{tmp_path}/mart"
    )
    assert_same_rows(
        summary_df.filter("level = 7"), [(7, None, None, None, 1, 1, 499, 1.0)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/mart/set_aside")
    assert_same_rows(rejected_df.groupBy("reason").count(), [("superseded", 19_999)])


@pytest.fixture
def tables(spark, tmp_path):
    """Write order and client tables whose latest delivery date is 730 days after 2022-02-01."""
    expired_date = date(2022, 1, 31)
    cutoff_date = date(2022, 2, 1)
    order_deliveries = [
        ("gone", expired_date),
        ("gone", expired_date),
        ("unlisted", expired_date),
        (None, expired_date),
        ("c1", expired_date),
        ("edge", cutoff_date),
    ]
    client_deliveries = [
        ("gone", date(2021, 12, 1)),
        ("idle", expired_date),
        (None, expired_date),
        ("c1", LATER_DATE),
    ]
    orders_df = orders_table(
        spark,
        *(
            make_order(client_id=client_id, delivered_on=day)
            for client_id, day in order_deliveries
        ),
    )
    clients_df = clients_table(
        spark,
        *(
            make_client(id=client_id, delivered_on=day)
            for client_id, day in client_deliveries
        ),
    )
    client_erasure.write_partitioned_by_month(
        orders_df.withColumn("note", lit("kept")), f"{tmp_path}/orders"
    )
    client_erasure.write_partitioned_by_month(clients_df, f"{tmp_path}/clients")
    return f"{tmp_path}/orders", f"{tmp_path}/clients"


def assert_erased(spark, tables, report_df):
    orders_df, clients_df = (
        spark.read.option("recursiveFileLookup", True).parquet(path) for path in tables
    )
    assert_same_rows(
        orders_df.select("client_id", "note"),
        ((client_id, "kept") for client_id in [None] * 4 + ["c1", "edge"]),
    )
    assert_same_rows(clients_df.select("id"), [(None,), ("c1",)])
    assert_same_rows(
        report_df,
        [
            ("client_orders", "2022-01", 3, 5, 1, 4, 5),
            ("client_orders", "2022-02", 0, 1, 1, 0, 1),
            ("shop_clients", "2021-12", 1, 0, 0, 0, None),
            ("shop_clients", "2022-01", 1, 1, 0, 1, None),
            ("shop_clients", "2024-02", 0, 1, 1, 0, None),
        ],
    )


def test_erasure_rewrites_only_affected_partitions(spark, tables):
    unaffected_partitions = [
        f"{tables[0]}/delivery_month=2022-02",
        f"{tables[1]}/delivery_month=2024-02",
    ]
    before = list(map(snapshot, unaffected_partitions))
    assert_erased(spark, tables, client_erasure.run(spark, *tables, days=730))
    assert list(map(snapshot, unaffected_partitions)) == before

    before = list(map(snapshot, tables))
    assert (
        client_erasure.run(spark, *tables, days=730).filter("erased_rows > 0").isEmpty()
    )
    assert list(map(snapshot, tables)) == before


def test_erasure_resumes_when_interrupted_after_each_move(spark, tables, monkeypatch):
    original_move = filesystem.move
    call_counter = count(1)

    def interrupt_every_other_move(*args):
        if next(call_counter) % 2:
            raise InterruptedError
        original_move(*args)

    monkeypatch.setattr(filesystem, "move", interrupt_every_other_move)
    for _ in range(6):
        with pytest.raises(InterruptedError):
            client_erasure.run(spark, *tables, days=730)
    assert_erased(spark, tables, client_erasure.run(spark, *tables, days=730))


def test_sweep_preserves_all_fields_and_values(spark, tmp_path):
    lines = [
        '{"id": "a,\\n", "ID": 1.50}',
        '{"id": 12345678901234567890123, "box": {"n": [1e2]}, "no": null}',
        "{}",
        "[1]",
    ]
    feed_dir = write_lines(tmp_path / "in" / "a.jsonl.gz", lines)
    attempt = inferred_write_sweep.run(
        spark, feed_dir, f"{tmp_path}/out", 1, file_counts=[2]
    )
    written_rows = [
        [row[name] for name in ("id", "ID", "box", "no")]
        for row in read_csv_records(attempt.path("write_2"))
    ]
    assert_same_rows(
        written_rows,
        [
            ("a,\n", "1.50", "", ""),
            ("12345678901234567890123", "", '{"n":[1e2]}', ""),
            [""] * 4,
        ],
    )
    assert [
        row["inferred_type"] for row in read_csv_records(attempt.path("schema"))
    ] == ["double", "struct", "string", "string"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    with pytest.raises(FileExistsError):
        inferred_write_sweep.run(spark, feed_dir, f"{tmp_path}/out", 1)


def test_sweep_keeps_records_whose_only_field_is_null(spark, tmp_path):
    feed_dir = write_lines(
        tmp_path / "in" / "a.jsonl.gz", ['{"a": null}', '{"a": ""}', "{}"]
    )
    attempt = inferred_write_sweep.run(
        spark, feed_dir, f"{tmp_path}/out", 1, file_counts=[1]
    )
    (row,) = read_csv_records(attempt.path("summary"))
    assert [*row.values()][:6] == ["1", "a", "3", "1", "1", "3"]


def test_attempt_diff_detects_row_count_and_value_changes(spark, tmp_path):
    stock_df = orders_table(spark, make_order(), make_order(product_id="p2"))
    old_orders = [
        make_order(client_id="new", quantity=None),
        make_order(client_id=None, id=None, product_id="p2"),
    ]
    new_orders = [
        *old_orders,
        make_order(client_id=None, id=None, quantity=0),
        make_order(client_id="", product_id=None),
    ]
    for attempt_number, orders, clients in (
        (1, old_orders, []),
        (2, new_orders, [make_client(id="new")]),
    ):
        with Attempt(spark, str(tmp_path), attempt_number) as attempt:
            client_stock_audit.write_reports(
                attempt,
                orders_table(spark, *orders),
                stock_df,
                clients_table(spark, *clients),
            )
    before = snapshot(tmp_path)
    assert_same_rows(
        attempt_diff.compare_attempts(spark, str(tmp_path), 1, 2),
        [
            ("product_stats", "p1", None, None, "changed", 1, 1, 1, 1, None, 0),
            ("invalid_clients", None, "new", "o1", "removed", 1, 0, *[None] * 4),
            ("invalid_clients", None, None, None, "changed", 1, 2, *[None] * 4),
            ("invalid_clients", None, "", "o1", "added", 0, 1, *[None] * 4),
        ],
    )
    assert snapshot(tmp_path) == before
    with pytest.raises(FileNotFoundError, match="attempt-3"):
        attempt_diff.compare_attempts(spark, str(tmp_path), 2, 3)
