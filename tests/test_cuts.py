"""Streams and incremental loads match a Python reference after each batch, however the input is split."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import (
    amount_to_cents,
    group_by,
    nulls_first_key,
    parse_timestamp,
    sum_or_null,
)
from tests.support import (
    assert_same_rows,
    make_client,
    clients_table,
    write_feed_files,
    make_order,
    orders_table,
    read_records,
)
from tests.test_streaming import StreamHarness
from tillworks.functions.times import MONTHS
from tillworks.loads import current_clients, current_orders, month_folders
from tillworks.sources.files import read_parquet_table, stream_lines, stream_records
from tillworks.sources.schemas import CLIENT_ORDERS, SHOP_CLIENTS, STOCK_ORDERS
from tillworks.streaming import (
    discount_list,
    distinct_orders,
    feed_ranking,
    hourly_spending,
    month_top_clients,
    supply_check,
    unknown_clients,
)

# August 29-31 minus six months all clamp to February 29, so the window start can move backwards.
DAYS = [date(2024, 8, 29) + timedelta(offset) for offset in range(4)]


def make_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)

    def make_random_order(day: date) -> dict:
        ordered_on = rng.choice(
            [day, day, date(2024, 2, 29), date(2024, 2, 29), date(2024, 3, 1)]
        )
        hour = rng.randrange(8 if ordered_on.day == 31 else 24)
        timestamp = f"{ordered_on}T{hour:02d}:30:00"
        return make_order(
            id=rng.choice([None, *(f"o{i}" for i in range(150))]),
            client_id=rng.choice([None, *(f"c{i}" for i in range(20))]),
            product_id=rng.choice([None, *(f"p{i}" for i in range(40))]),
            quantity=rng.choice([None, *range(-6, 9)]),
            total=rng.choice([None, *(cents / 100 for cents in range(-900, 1200, 77))]),
            ordered_at=rng.choice([None, *[timestamp] * 15]),
            delivered_on=day,
        )

    orders = [make_random_order(day) for day in DAYS for _ in range(60)]
    redelivered = [row | {"delivered_on": DAYS[-1]} for row in orders[::9]]
    listings = [
        make_client(
            id=f"c{rng.randrange(16)}",
            name=rng.choice([None, "Ada", "Bo"]),
            delivered_on=day,
        )
        for day in DAYS * 6
    ]
    return {
        CLIENT_ORDERS: orders + redelivered,
        STOCK_ORDERS: list(map(make_random_order, DAYS * 15)),
        SHOP_CLIENTS: listings,
    }


@pytest.fixture(params=["daily", "random"])
def batches(request):
    """Split each table into daily batches by delivery date, or into uneven, out-of-order random batches."""
    rng, tables = random.Random(12), make_tables()

    def assign_batch(row):
        return (
            row["delivered_on"]
            if request.param == "daily"
            else rng.choices(DAYS, [1, 20, 1, 10])[0]
        )

    batches_by_schema = {
        schema: group_by(rows, assign_batch) for schema, rows in tables.items()
    }
    return [
        {schema: batches_by_schema[schema][day] for schema in tables} for day in DAYS
    ]


def filter_valid_times(orders):
    parsed_orders = (
        row
        | {
            "time": parse_timestamp(row["ordered_at"]),
            "cents": amount_to_cents(row["total"]),
        }
        for row in orders
    )
    return [row for row in parsed_orders if row["time"]]


def sum_by_key(rows, key_column, value_column):
    return {
        key: sum_or_null(row[value_column] for row in group)
        for key, group in group_by(rows, lambda row: row[key_column]).items()
    }


def top_ten_keys(totals):
    return sorted(
        totals,
        key=lambda key: (
            totals[key] is None,
            -(totals[key] or 0),
            nulls_first_key(key),
        ),
    )[:10]


def amount(cents):
    return None if cents is None else cents / 100


def plain_discount_list(orders):
    sales = filter_valid_times(orders)
    window_start = max(
        (row["time"] for row in sales), default=datetime(2000, 1, 1)
    ) - pd.DateOffset(months=6)
    recent = [row for row in sales if row["time"] >= window_start]
    units = sum_by_key(recent, "product_id", "quantity")
    cents = sum_by_key(recent, "product_id", "cents")
    for product in top_ten_keys(units):
        if units[product] and cents[product] is not None:
            price = round(Fraction(cents[product], units[product]))
            yield product, units[product], price / 100, round(
                Fraction(9 * price, 10)
            ) / 100
        else:
            yield product, units[product], None, None


def plain_hours(orders):
    for hour, rows in group_by(
        filter_valid_times(orders), lambda row: row["time"].replace(minute=0)
    ).items():
        cents = [row["cents"] for row in rows if row["cents"] is not None]
        stats = (
            (round(Fraction(sum(cents), len(cents))), min(cents), max(cents))
            if cents
            else [None] * 3
        )
        yield hour, len(rows), *map(amount, stats)


def plain_board(orders):
    for month, rows in group_by(
        filter_valid_times(orders), lambda row: MONTHS[row["time"].month - 1]
    ).items():
        spent = sum_by_key(rows, "client_id", "cents")
        yield from (
            (month, rank, client_id, amount(spent[client_id]))
            for rank, client_id in enumerate(top_ten_keys(spent), 1)
        )


def plain_distinct(orders):
    rows = [(*row.values(),)[:6] for row in orders]
    return [*{row for row in rows if row[0]}, *(row for row in rows if not row[0])]


def plain_supply(orders, stock):
    sold = sum_by_key(orders, "product_id", "quantity")
    bought = sum_by_key(stock, "product_id", "quantity")
    for product in (sold.keys() & bought.keys()) - {None}:
        units = bought[product], sold[product]
        yield product, *units, None if None in units else units[0] >= units[1]


def plain_alerts(orders, listings):
    for row in orders:
        first_seen = min(
            (
                client["delivered_on"]
                for client in listings
                if client["id"] == row["client_id"]
            ),
            default=None,
        )
        if not first_seen or first_seen > row["delivered_on"]:
            yield row["id"], row["client_id"], row["delivered_on"], first_seen, (
                "resolved" if first_seen else "open"
            )


def plain_current_totals(orders):
    def precedence_key(row):
        return nulls_first_key(
            row["delivered_on"],
            row["quantity"],
            amount_to_cents(row["total"]),
            row["product_id"],
        )

    latest_orders = [
        max(rows, key=precedence_key)
        for order_id, rows in group_by(orders, lambda row: row["id"]).items()
        if order_id
    ]
    for product, rows in group_by(latest_orders, lambda row: row["product_id"]).items():
        cents = sum(amount_to_cents(row["total"]) or 0 for row in rows)
        yield product, len(rows), sum(row["quantity"] or 0 for row in rows), cents / 100


def plain_current_clients(listings):
    for rows in group_by(listings, lambda row: row["id"]).values():
        *record, last_seen = max(
            rows, key=lambda row: nulls_first_key(row["delivered_on"], row["name"])
        ).values()
        yield *record, min(row["delivered_on"] for row in rows), last_seen


def plain_month_folders(orders):
    return ((*row.values(), (row["ordered_at"] or "unknown")[:7]) for row in orders)


@pytest.mark.parametrize(
    ("stream", "schemas", "plain"),
    [
        (discount_list, [CLIENT_ORDERS], plain_discount_list),
        (hourly_spending, [CLIENT_ORDERS], plain_hours),
        (month_top_clients, [CLIENT_ORDERS], plain_board),
        (distinct_orders, [CLIENT_ORDERS], plain_distinct),
        (supply_check, [CLIENT_ORDERS, STOCK_ORDERS], plain_supply),
        (unknown_clients, [CLIENT_ORDERS, SHOP_CLIENTS], plain_alerts),
    ],
)
def test_stream_matches_reference_after_each_batch(
    spark, tmp_path, monkeypatch, batches, stream, schemas, plain
):
    monkeypatch.setattr(discount_list, "SHORTLIST_LENGTH", 11)
    harness, seen = StreamHarness(spark, tmp_path, stream, *schemas), {
        schema: [] for schema in schemas
    }
    for batch in batches:
        seen = {schema: rows + batch[schema] for schema, rows in seen.items()}
        assert_same_rows(
            harness.send(*(batch[schema] for schema in schemas)), plain(*seen.values())
        )


@pytest.mark.parametrize(
    ("table", "read", "schema", "plain"),
    [
        (
            current_orders,
            current_orders.read_product_totals,
            CLIENT_ORDERS,
            plain_current_totals,
        ),
        (
            current_clients,
            current_clients.read_clients,
            SHOP_CLIENTS,
            plain_current_clients,
        ),
        (month_folders, month_folders.read_orders, CLIENT_ORDERS, plain_month_folders),
    ],
    ids=["orders", "clients", "months"],
)
def test_incremental_load_matches_reference_after_each_batch(
    spark, tmp_path, batches, table, read, schema, plain
):
    create_df = clients_table if schema == SHOP_CLIENTS else orders_table
    seen = []
    for batch_id, batch in enumerate(batches):
        seen += batch[schema]
        table.add_load(create_df(spark, *batch[schema]), str(tmp_path), str(batch_id))
        assert_same_rows(read(spark, str(tmp_path)).drop("load"), plain(seen))


def test_feed_ranking_handles_out_of_order_lines(spark, odd_dir, tmp_path):
    feed, seen, output_dir = read_records(odd_dir, "order_feed"), [], f"{tmp_path}/out"
    random.Random(13).shuffle(feed)
    for end in (3, 100, 101, len(feed)):
        batch = [
            line | {"file_name": f"{end}-{line['file_name']}"}
            for line in feed[len(seen) : end]
        ]
        seen += batch
        feed_ranking.start(
            stream_lines(spark, write_feed_files(tmp_path / "in", batch)), output_dir
        ).awaitTermination()
        expected = (
            row[:3] for row in brute_force.expected_feed_totals(seen, ".jsonl.gz")
        )
        assert_same_rows(feed_ranking.read(spark, output_dir), expected)


def test_product_outside_shortlist_can_enter_top_ten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(discount_list, "SHORTLIST_LENGTH", 11)
    sales = [
        make_order(product_id=f"p{units}", quantity=units) for units in range(1, 30)
    ]
    harness = StreamHarness(spark, tmp_path, discount_list, CLIENT_ORDERS)
    seen = []
    for batch in (
        sales,
        [make_order(product_id="p29", quantity=-29)],
        [row | {"quantity": -20} for row in sales[20:]],
    ):
        seen += batch
        assert_same_rows(harness.send(batch), plain_discount_list(seen))


def test_discount_list_matches_reference_when_split_at_end_of_august(
    spark, large_dir, tmp_path
):
    orders_df = read_parquet_table(spark, large_dir, "client_orders")
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    for comparison in ("<=", ">"):
        orders_df.where(f"delivered_on {comparison} '2024-08-31'").write.parquet(
            input_dir, mode="append"
        )
        discount_list.start(
            stream_records(spark, input_dir, CLIENT_ORDERS, "*.parquet"), output_dir
        ).awaitTermination()
    assert_same_rows(
        discount_list.read(spark, output_dir),
        plain_discount_list(read_records(large_dir, "client_orders")),
    )
