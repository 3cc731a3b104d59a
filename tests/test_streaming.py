"""Streaming job tests that check the output after each micro-batch and restart between batches."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_client,
    write_json_shards,
    write_feed_files,
    make_order,
    read_records,
    write_lines,
)
from tillworks.sinks import store
from tillworks.sinks.store import LoadTransaction, Store, Table
from tillworks.sources.files import stream_lines, stream_records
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


class StreamHarness:
    """Manage a streaming job's input directories and restart the query for each delivery."""

    def __init__(self, spark, base_dir, stream, *schemas):
        self.spark = spark
        self.stream = stream
        self.output = f"{base_dir}/out"
        self.inputs = {
            base_dir / f"in-{index}": schema for index, schema in enumerate(schemas)
        }
        self.deliveries = 0

    def send(self, *batches):
        """Write one batch of rows to each input, process them, and return the current result."""
        self.deliveries += 1
        for input_dir, rows in zip(self.inputs, batches, strict=True):
            write_json_shards(input_dir, rows, f"drop{self.deliveries}")
        return self.catch_up()

    def catch_up(self):
        sources = (
            stream_records(self.spark, str(path), schema)
            for path, schema in self.inputs.items()
        )
        self.stream.start(*sources, self.output).awaitTermination()
        return self.stream.read(self.spark, self.output)


@pytest.fixture(params=["young", "old"])
def table_age(request, monkeypatch):
    """Simulate long-lived tables in the "old" case by forcing bucketing and per-batch compaction."""
    if request.param == "old":
        monkeypatch.setattr(store, "BUCKET_BYTES", 1500)
        for stream in (discount_list, month_top_clients, unknown_clients):
            for name, table in list(vars(stream).items()):
                if isinstance(table, Table):
                    monkeypatch.setattr(stream, name, replace(table, max_versions=1))


def test_late_orders_update_past_hourly_aggregates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, hourly_spending, CLIENT_ORDERS)
    first_hour = datetime(2024, 1, 1, 10)
    later_hour = datetime(2025, 3, 9, 2)
    hourly_df = harness.send(
        [
            make_order(total=2.34),
            make_order(total=None, ordered_at="2025-03-09T02:59:59.9"),
        ]
    )
    assert_same_rows(
        hourly_df,
        [(first_hour, 1, 2.34, 2.34, 2.34), (later_hour, 1, None, None, None)],
    )
    invalid_time_order = make_order(ordered_at="never")
    hourly_df = harness.send([make_order(total=2.35), invalid_time_order])
    assert_same_rows(
        hourly_df,
        [(first_hour, 2, 2.34, 2.34, 2.35), (later_hour, 1, None, None, None)],
    )
    assert_same_rows(
        Store(spark, harness.output).read(hourly_spending.ORDERS_WITHOUT_TIMESTAMP),
        [invalid_time_order.values()],
    )


def test_refund_restores_displaced_client_to_top_ten(spark, tmp_path, table_age):
    def get_january_clients(ranking_df):
        return [
            row.client_id
            for row in sorted(ranking_df.filter("month = 'January'").collect())
        ]

    harness = StreamHarness(spark, tmp_path, month_top_clients, CLIENT_ORDERS)
    january_orders = [
        make_order(client_id=client_id, total=50.0 - i)
        for i, client_id in enumerate([None, *"bcdefghijkl"])
    ]
    may_order = make_order(total=None, ordered_at="2023-05-01T00:00:00")
    assert get_january_clients(harness.send([*january_orders, may_order])) == [
        None,
        *"bcdefghij",
    ]
    new_orders = [
        make_order(client_id="l", total=100.0),
        make_order(client_id="c", total=1.5),
    ]
    assert get_january_clients(harness.send(new_orders)) == ["l", None, *"cbdefghi"]
    ranking_df = harness.send(
        [make_order(client_id=None, total=-50.0), may_order | {"total": -1.0}]
    )
    assert get_january_clients(ranking_df) == [*"lcbdefghij"]
    assert_same_rows(ranking_df.filter("month = 'May'"), [("May", 1, "c1", -1.0)])


def test_orders_expire_from_discount_window(spark, tmp_path, table_age):
    harness = StreamHarness(spark, tmp_path, discount_list, CLIENT_ORDERS)
    assert harness.send([make_order(ordered_at=None)]).isEmpty()

    at_cutoff = make_order(
        product_id="edge", total=2.5, ordered_at="2024-02-29T05:00:00"
    )
    before_cutoff = at_cutoff | {
        "quantity": 7,
        "total": 1.5,
        "ordered_at": "2024-02-29T04:59:59.999999",
    }
    unpriced_order = make_order(
        quantity=None, total=None, ordered_at="2024-04-01T00:00:00"
    )
    products_df = harness.send(
        [
            make_order(),
            make_order(product_id="old"),
            at_cutoff,
            before_cutoff,
            unpriced_order,
        ]
    )
    assert_same_rows(
        products_df, [("edge", 8, 0.5, 0.45), ("p1", 1, 1.0, 0.9), ("old", 1, 1.0, 0.9)]
    )

    latest_order = make_order(product_id=None, ordered_at="2024-08-31T05:00:00")
    products_df = harness.send([latest_order, at_cutoff, before_cutoff])
    assert_same_rows(
        products_df,
        [("edge", 2, 2.5, 2.25), (None, 1, 1.0, 0.9), ("p1", None, None, None)],
    )


def test_discount_window_start_can_move_backward(spark, tmp_path, table_age):
    def send_and_get_units_sold(*sales):
        orders = [
            make_order(
                product_id=product_id,
                quantity=quantity,
                ordered_at=f"2024-{date_hour}:00:00",
            )
            for product_id, quantity, date_hour in sales
        ]
        return harness.send(orders).filter("product_id = 'p'").first().total_items_sold

    harness = StreamHarness(spark, tmp_path, discount_list, CLIENT_ORDERS)
    assert (
        send_and_get_units_sold(
            ("p", 100, "02-29T12"), ("p", 10, "06-01T12"), ("other", 1, "08-30T23")
        )
        == 10
    )
    assert send_and_get_units_sold(("p", 1000, "02-29T06"), ("p", 5, "02-29T04")) == 10
    assert send_and_get_units_sold(("other", 1, "08-31T05")) == 1110
    assert send_and_get_units_sold(("other", 1, "09-01T05")) == 10


def test_deduplicates_resent_orders_regardless_of_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, distinct_orders, CLIENT_ORDERS)
    null_client_order = make_order(client_id=None, total=0.0)
    null_id_order = make_order(id=None)
    harness.send([make_order(), null_client_order, null_id_order] * 2)
    corrections = [make_order(quantity=2), null_client_order | {"client_id": ""}]
    duplicates = [
        make_order(delivered_on=date(2030, 1, 1)),
        null_client_order | {"total": -0.0},
    ]
    deduplicated_df = harness.send([*duplicates, *corrections, null_id_order])
    expected = [make_order(), null_client_order, *corrections, *[null_id_order] * 3]
    assert_same_rows(deduplicated_df, ([*row.values()][:6] for row in expected))


def test_supply_check_counts_previously_unmatched_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, supply_check, CLIENT_ORDERS, STOCK_ORDERS)
    null_product_order = make_order(product_id=None)
    null_quantity_order = make_order(product_id="p2", quantity=None)
    assert harness.send(
        [make_order(quantity=5), null_product_order],
        [null_quantity_order, null_product_order],
    ).isEmpty()
    products_df = harness.send([make_order(product_id="p2")], [make_order(quantity=4)])
    assert_same_rows(products_df, [("p1", 4, 5, False), ("p2", None, 1, None)])
    products_df = harness.send([make_order(quantity=-1)], [])
    assert_same_rows(products_df, [("p1", 4, 4, True), ("p2", None, 1, None)])


def test_alerts_are_raised_resolved_and_retracted(spark, tmp_path, table_age):
    def make_alert(client_id, resolved_on=None):
        return (
            "o1",
            client_id,
            date(2024, 1, 2),
            resolved_on,
            "resolved" if resolved_on else "open",
        )

    harness = StreamHarness(
        spark, tmp_path, unknown_clients, CLIENT_ORDERS, SHOP_CLIENTS
    )
    same_day = date(2024, 1, 2)
    march = date(2024, 3, 1)
    april = date(2024, 4, 1)
    unknown_ids = ["late", "late", "lagging", None]
    orders = [make_order(client_id=client_id) for client_id in ("c1", *unknown_ids)]
    assert_same_rows(
        harness.send(orders, [make_client(), make_client(id=None)]),
        map(make_alert, unknown_ids),
    )

    new_clients = [
        make_client(id="late", delivered_on=april),
        make_client(id="lagging", delivered_on=same_day),
    ]
    assert_same_rows(
        harness.send([make_order()], new_clients),
        [make_alert(None), *[make_alert("late", april)] * 2],
    )

    resent_clients = [
        make_client(id="late", delivered_on=march),
        make_client(delivered_on=april),
    ]
    alerts_df = harness.send(
        [make_order(), make_order(client_id="late")], resent_clients
    )
    assert_same_rows(alerts_df, [make_alert(None), *[make_alert("late", march)] * 3])


@pytest.mark.parametrize("is_committed", [False, True])
@pytest.mark.parametrize(
    ("stream", "figure"),
    [(hourly_spending, "order_rows"), (month_top_clients, "total_spent")],
)
def test_interrupted_batch_is_counted_exactly_once(
    spark, tmp_path, monkeypatch, stream, figure, is_committed
):
    original_commit = LoadTransaction.commit

    def interrupt_commit(transaction):
        if is_committed:
            original_commit(transaction)
        raise InterruptedError

    harness = StreamHarness(spark, tmp_path, stream, CLIENT_ORDERS)
    harness.send([make_order()])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LoadTransaction, "commit", interrupt_commit)
        harness.send([make_order()])
    assert harness.catch_up().select(figure).collect() == [(2,)]
    assert harness.send([make_order()]).select(figure).collect() == [(3,)]


def test_feed_ranking_processes_one_file_per_batch(spark, odd_dir, tmp_path):
    feed = read_records(odd_dir, "order_feed")
    output = f"{tmp_path}/out"
    lines_df = stream_lines(
        spark, write_feed_files(tmp_path / "in", feed), files_per_batch=1
    )
    query = feed_ranking.start(lines_df, output)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    expected_totals = brute_force.expected_feed_totals(feed, ".jsonl.gz")
    assert_same_rows(
        feed_ranking.read(spark, output), (row[:3] for row in expected_totals)
    )
    expected_rejects = [
        row
        for row in brute_force.expected_order_lines(feed)
        if row[1] not in ("ok", "bad_time")
    ]
    quarantine_df = Store(spark, output).read(feed_ranking.QUARANTINE)
    assert_same_rows(quarantine_df, ((*row[:2], row[-1]) for row in expected_rejects))


def test_profile_stream_tolerates_malformed_lines(spark, data_dir, tmp_path):
    feed = read_records(data_dir, "profile_feed")
    output = f"{tmp_path}/out"
    for batch in range(2):
        input_dir = write_lines(
            tmp_path / "in" / f"{batch}.jsonl.gz", map(json.dumps, feed[batch::2])
        )
        lines_df = stream_records(spark, input_dir, "line_id bigint, raw_line string")
        profile_feed.start(lines_df, output).awaitTermination()
    profiles_df = profile_feed.read(spark, output, origin="line_id bigint")
    actual_df = profiles_df.select("line_id", "image.metadata.*", "parse_error")
    assert_same_rows(actual_df, brute_force.expected_feed_images(feed))


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    input_dir = write_json_shards(tmp_path / "in", [make_order()])
    output = f"{tmp_path}/out"
    query = hourly_spending.start(
        stream_records(spark, input_dir, CLIENT_ORDERS), output, "1 second"
    )
    try:
        query.processAllAvailable()
        Path(write_json_shards(tmp_path / "upload", [make_order()])).rename(
            tmp_path / "in" / "later"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert hourly_spending.read(spark, output).first().order_rows == 2
