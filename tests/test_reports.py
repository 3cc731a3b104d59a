"""Test the reports on small inputs with hand-calculated expected results."""

from datetime import date, datetime

from tests.support import (
    assert_same_rows,
    make_client,
    clients_table,
    make_order,
    orders_table,
)
from tillworks.plans import (
    clients,
    costing,
    discounts,
    history,
    keys,
    leaderboards,
    prices,
    quality,
    sales,
    stock,
    visits,
)


def make_order_on(month_day: str, **overrides) -> dict:
    """Build an order placed at noon on the given ``MM-dd`` date in 2024."""
    return make_order(ordered_at=f"2024-{month_day}T12:00:00", **overrides)


def test_top_clients_drops_unmatched_client_without_replacement(spark):
    spending = {"unlisted": 9.0, "c1": 5.0, "c2": 1.0}
    orders_df = orders_table(
        spark,
        *(
            make_order(client_id=client, total=total)
            for client, total in spending.items()
        ),
    )
    clients_df = clients_table(
        spark, make_client(), make_client(name="Ada again"), make_client(id="c2")
    )
    top_df = clients.best_clients(orders_df, clients_df, k=2)
    assert_same_rows(
        top_df.select("name", "total_amount"), [("Ada", 5.0), ("Ada again", 5.0)]
    )


def test_revenue_class_b_starts_at_exactly_80_percent(spark):
    revenues = {"a": 80.0, "b": 15.0, "c": 5.0, "refunded": -1.0}
    rows = (
        make_order(product_id=product, total=total)
        for product, total in revenues.items()
    )
    classes_df = sales.revenue_classes(orders_table(spark, *rows)).drop("revenue")
    assert_same_rows(
        classes_df, [("a", 1, 0.8, "A"), ("b", 2, 0.95, "B"), ("c", 3, 1.0, "C")]
    )


def test_shortages_end_at_zero_balance(spark):
    sales_df = orders_table(
        spark,
        make_order_on("01-01"),
        make_order_on("01-03", quantity=2),
        make_order_on("01-09"),
        make_order_on("01-20"),
    )
    purchases_df = orders_table(
        spark, make_order_on("01-05", quantity=3), make_order_on("01-09")
    )
    assert_same_rows(
        stock.stock_shortage_periods(sales_df, purchases_df),
        [
            ("p1", date(2024, 1, 1), date(2024, 1, 5), -3),
            ("p1", date(2024, 1, 20), None, -1),
        ],
    )


def test_gross_margin_uses_fifo_costing(spark):
    purchases_df = orders_table(
        spark,
        make_order_on("01-01", quantity=3, total=1.0),
        make_order_on("03-15", quantity=2, total=4.0),
    )
    sales_df = orders_table(
        spark,
        make_order_on("01-10", total=5.0),
        make_order_on("02-10", quantity=3, total=15.0),
        make_order_on("04-10", quantity=3, total=15.0),
        make_order_on("04-10", product_id="never bought"),
    )
    assert_same_rows(
        costing.fifo_gross_margin(sales_df, purchases_df),
        [
            ("p1", "2024-01", 1, 0, 5.0, 0.33, 4.67),
            ("p1", "2024-02", 3, 0, 15.0, 2.67, 12.33),
            ("p1", "2024-04", 3, 2, 15.0, 2.0, 13.0),
            ("never bought", "2024-04", 1, 1, 1.0, 0.0, 1.0),
        ],
    )


def test_demand_variability_raises_reorder_point(spark):
    steady_orders = [
        make_order_on(day, quantity=2) for day in ("01-01", "05-01", "05-02")
    ]
    sales_df = orders_table(
        spark, *steady_orders, make_order_on("05-02", product_id="uneven", quantity=4)
    )
    purchases_df = orders_table(spark, make_order(quantity=16))
    advice_df = stock.reorder_advice(
        sales_df, purchases_df, history_days=2, lead_days=4
    )
    assert_same_rows(
        advice_df, [("p1", 10, 2.0, 5.0, 8, 0), ("uneven", -4, 2.0, 0.0, 15, 19)]
    )


def test_returns_match_only_earlier_purchases_by_same_client(spark):
    purchases = [
        make_order_on("01-01"),
        make_order_on("01-10", quantity=4),
        make_order_on("02-01", client_id="c2"),
    ]
    returns = [
        make_order_on("01-13", quantity=-2),
        make_order_on("01-13", quantity=-1, client_id="c2"),
    ]
    report_df = sales.product_returns(
        orders_table(spark, *purchases, *returns, make_order(product_id="kept"))
    )
    assert_same_rows(report_df, [("p1", 6, 3, 0.5, 2, 1, 3.0)])


def test_price_drop_week_requires_majority_of_orders_discounted(spark):
    regular_orders = [
        make_order_on(day, total=10.0) for day in ("01-01", "01-07", "01-08")
    ]
    discounted_orders = [
        make_order_on("01-09", total=5.0),
        make_order_on("01-21", quantity=6, total=57.0),
    ]
    weeks_df = prices.price_drop_weeks(
        orders_table(spark, *regular_orders, *discounted_orders)
    )
    assert_same_rows(weeks_df, [("p1", date(2024, 1, 15), 10.0, 9.5, 6, 3.0)])


def test_revenue_is_attributed_to_country_as_of_order_date(spark):
    dates = [date(2024, month, 1) for month in (2, 3, 4, 5)]
    country_history = zip(dates, ("Peru", "Peru", "Chile", "Peru"))
    clients_df = clients_table(
        spark,
        *(
            make_client(delivered_on=day, country=country)
            for day, country in country_history
        ),
    )
    assert_same_rows(
        history.client_history(clients_df).select(
            "country", "valid_from", "valid_until"
        ),
        [
            ("Peru", dates[0], dates[2]),
            ("Chile", dates[2], dates[3]),
            ("Peru", dates[3], None),
        ],
    )
    orders_df = orders_table(
        spark, make_order_on("01-31"), make_order_on("03-31"), make_order_on("04-01")
    )
    assert_same_rows(
        history.country_revenue_as_ordered(orders_df, clients_df).select(
            "order_month", "country"
        ),
        [("2024-01", None), ("2024-03", "peru"), ("2024-04", "chile")],
    )


def test_only_unambiguous_key_spellings_are_repaired(spark):
    rows = [
        make_order(client_id=client) for client in ("c1", " C1", " C1", "Ab", "other")
    ]
    orders_df = orders_table(spark, *rows, make_order(product_id="P1"))
    clients_df = clients_table(
        spark, make_client(), make_client(), make_client(id="ab"), make_client(id="AB")
    )
    assert_same_rows(
        quality.key_spelling_repairs(
            orders_df, orders_table(spark, make_order()), clients_df
        ),
        [("client_id", " C1", "c1", 2, 2.0), ("product_id", "P1", "p1", 1, 1.0)],
    )


def test_late_arriving_orders_restate_closed_month(spark):
    close_date = date(2024, 2, 3)
    late_order = make_order(total=7.5, delivered_on=date(2024, 2, 4))
    orders_df = orders_table(
        spark, *[make_order()] * 98, make_order(delivered_on=close_date), late_order
    )
    expected = ("2024-01", close_date, 100, 1, 106.5, 7.5, close_date)
    assert_same_rows(quality.month_close_restatement(orders_df), [expected])


def test_large_amounts_aggregate_without_precision_loss(spark):
    rows = [
        make_order(total=2e16),
        make_order(total=1.0),
        *[make_order(total=9e15, ordered_at=None)] * 11,
    ]
    assert sorted(
        sales.hourly_spending(orders_table(spark, *rows)).drop("hour").collect()
    ) == [
        (9e15, 9e15, 9e15),
        (1e16 + 0.5, 1.0, 2e16),
    ]
    with_refund_df = orders_table(
        spark, *rows, make_order(total=-1.19e17), make_order(total=0.01)
    )
    assert (
        clients.best_clients(with_refund_df, clients_table(spark, make_client()))
        .first()
        .total_amount
        == 1.01
    )


def test_discount_history_clamps_each_window_start_to_month_end(spark):
    orders_df = orders_table(
        spark,
        make_order_on("02-29", total=0.25),
        make_order(quantity=3, total=0.25, ordered_at="2024-02-29T11:59:59.999999"),
        make_order_on("08-31", product_id=None),
        make_order_on("08-01", product_id="q"),
        make_order_on("09-01", product_id="r", quantity=None),
        make_order_on("09-01", product_id=None, quantity=-1),
    )
    assert_same_rows(
        discounts.discount_history(orders_df, k=2),
        [
            ("2024-02", 1, "p1", 4, 0.12, 0.11),
            ("2024-08", 1, None, 1, 1.0, 0.9),
            ("2024-08", 2, "p1", 1, 0.25, 0.22),
            ("2024-09", 1, "q", 1, 1.0, 0.9),
            ("2024-09", 2, None, 0, None, None),
        ],
    )


def test_break_even_discounted_price_covers_cost(spark):
    invalid_orders = [
        make_order(quantity=-1),
        make_order(total=0.004),
        make_order(product_id=None),
    ]
    sales_df = orders_table(
        spark,
        make_order(quantity=2, total=2.11),
        make_order(product_id="p2"),
        make_order(product_id="p3"),
        *invalid_orders,
    )
    purchases_df = orders_table(
        spark,
        make_order(total=0.95),
        make_order(product_id="p2", total=0.91),
        *invalid_orders,
    )
    assert_same_rows(
        discounts.discount_margin_check(sales_df, purchases_df),
        [("p1", 1.06, 0.95, 0.95, 0.0, True), ("p2", 1.0, 0.91, 0.9, -0.01, False)],
    )


def test_elasticity_fit_requires_ten_orders_and_five_percent_price_spread(spark):
    def make_orders(product, *price_points):
        return [
            make_order(product_id=product, quantity=units, total=units * price)
            for units, price in price_points
        ] * 5

    rows = [
        *make_orders("elastic", (4, 1.0), (1, 2.0)),
        *make_orders("few", (4, 1.0), (1, 2.0))[1:],
        *make_orders("just apart", (1, 1.0), (1, 1.05)),
        *make_orders("too close", (2, 1.0), (1, 1.04)),
        make_order(product_id="few", total=0.0),
    ]
    assert_same_rows(
        prices.discount_response_fit(orders_table(spark, *rows)),
        [
            ("elastic", 10, -2.0, 1 / 0.81),
            ("few", 9, None, None),
            ("just apart", 10, 0.0, 1.0),
            ("too close", 10, None, None),
        ],
    )


def test_prices_at_twice_or_half_the_lower_median_are_not_outliers(spark):
    rows = [
        make_order(id=str(total), total=total)
        for total in (0.99, 1.0, 2.0, 3.0, 4.0, 4.01)
    ]
    outliers_df = prices.unit_price_outliers(
        orders_table(spark, *rows, make_order(quantity=0), make_order(total=None))
    )
    assert_same_rows(
        outliers_df,
        [("0.99", "p1", 0.99, 2.0, "low"), ("4.01", "p1", 4.01, 2.0, "high")],
    )


def test_country_reports_use_normalized_country_from_latest_client_record(spark):
    latest_date = date(2023, 5, 5)
    clients_df = clients_table(
        spark,
        make_client(country="Zambia"),
        make_client(
            country=" CHILE ", gender="Female", name="Zoe", delivered_on=latest_date
        ),
        make_client(country="Peru", delivered_on=latest_date),
        make_client(id="idle", country="chile", gender="female "),
        make_client(id="blank", country=" ", gender=None),
        make_client(id=None),
    )
    orders_df = orders_table(
        spark,
        *(make_order(product_id=product, total=1.005) for product in ("b", "a", "B")),
        make_order(id=None, product_id=None, quantity=9),
        make_order(client_id="unlisted", quantity=2),
        make_order(client_id="blank", quantity=-3, total=None),
    )
    assert_same_rows(
        leaderboards.country_top_products(orders_df, clients_df, k=2),
        [("chile", 1, "B", 1), ("chile", 2, "a", 1), (None, 1, "p1", -1)],
    )
    assert_same_rows(
        clients.country_gender_spending(orders_df, clients_df),
        [("chile", "female", 2, 1, 3, 4.03), (None, None, 1, 1, 1, 0.0)],
    )


def test_product_movers_use_full_ranking_of_previous_calendar_month(spark):
    december_orders = [
        make_order(product_id=product, ordered_at="2023-12-31T23:59:59")
        for product in "abc"
    ]
    orders_df = orders_table(
        spark,
        *december_orders,
        make_order_on("01-01", product_id="c"),
        make_order_on("03-01", product_id="c"),
    )
    assert_same_rows(
        leaderboards.monthly_product_movers(orders_df, k=1),
        [
            ("2023-12", 1, "a", 1, None, None),
            ("2024-01", 1, "c", 1, 3, 1),
            ("2024-03", 1, "c", 1, None, None),
        ],
    )


def test_lifetime_summary_includes_only_known_clients(spark):
    orders_df = orders_table(
        spark,
        make_order_on("03-01", product_id="b"),
        make_order_on("01-01", product_id="a", id=None, quantity=None),
        *[make_order(product_id=None, ordered_at="2020-02-30T00:00:00", total=None)]
        * 2,
        make_order(client_id="unlisted"),
    )
    assert_same_rows(
        clients.client_lifetime_summary(
            orders_df,
            clients_table(spark, make_client(), make_client(), make_client(id="idle")),
        ),
        [
            ("c1", 3, 2.0, 3, datetime(2024, 1, 1, 12), datetime(2024, 3, 1, 12), "a"),
            ("idle", 0, 0.0, 0, None, None, None),
        ],
    )


def test_cohort_is_month_of_earliest_valid_registration(spark):
    registrations = [
        ("c1", "2024-02-01"),
        ("c1", "2023-12-31"),
        ("c1", "2023-02-30"),
        ("c2", "2023-12-01"),
        ("c3", None),
    ]
    clients_df = clients_table(
        spark,
        *(
            make_client(id=client, registration_date=day)
            for client, day in registrations
        ),
    )
    early_orders = [
        make_order(ordered_at=f"2023-{month}-01T00:00:00") for month in (11, 12, 12)
    ]
    orders_df = orders_table(
        spark,
        *early_orders,
        *(make_order_on("02-29", client_id=client) for client in ("c1", "c2", "c3")),
    )
    assert_same_rows(
        clients.cohort_retention(orders_df, clients_df),
        [("2023-12", 0, 2, 1, 0.5), ("2023-12", 2, 2, 2, 1.0)],
    )


def test_co_purchase_counts_deduplicate_buyers_and_exclude_returns(spark):
    baskets = {
        "c1": "aabc",
        "c2": "acd",
        "c3": "a",
        "c4": "a",
        "c5": "bzzzzz",
        None: "add",
    }
    rows = [
        make_order(client_id=client, product_id=product)
        for client, basket in baskets.items()
        for product in basket
    ]
    orders_df = orders_table(
        spark, *rows, make_order(client_id="c3", product_id="d", quantity=-1)
    )
    assert_same_rows(
        leaderboards.bought_with_best_sellers(orders_df, sellers=1, k=2),
        [("a", 1, "c", 2, 2 / 8**0.5), ("a", 2, "b", 1, 1 / 8**0.5)],
    )


def test_key_at_exact_partition_size_is_not_oversized(spark):
    rows = [
        make_order_on("01-01", id=None),
        make_order_on("02-01", id=None),
        make_order(id="a", ordered_at="2023-01-01T00:00:00"),
    ]
    orders_df = orders_table(
        spark, *rows, make_order(id="b", client_id=None, ordered_at=None)
    )
    assert_same_rows(
        keys.key_skew_report(orders_df, pieces=2),
        [
            ("id", 3, 2, 1, 0.5, 0),
            ("client_id", 2, 3, 1, 0.75, 1),
            ("product_id", 1, 4, 4, 1.0, 1),
            ("product_month", 3, 2, 1, 0.5, 0),
        ],
    )


def test_quality_report_counts_violations_per_rule(spark):
    first_date = date(2024, 1, 8)
    second_date = date(2024, 1, 9)
    orders_df = orders_table(
        spark,
        make_order(delivered_on=first_date),
        make_order(
            id="early", ordered_at="2023-12-31T23:59:59", delivered_on=first_date
        ),
        make_order(
            delivered_on=second_date,
            quantity=0,
            total=float("nan"),
            client_id="C1",
            product_id="P1",
        ),
        *[dict.fromkeys(make_order()) | {"delivered_on": second_date}] * 2,
    )
    registration_dates = ("2024-01-01", "2024-05-01", "2019-13-01")
    clients_df = clients_table(
        spark,
        *(make_client(registration_date=day) for day in registration_dates),
        make_client(id=None),
    )
    report_df = quality.order_quality_report(
        orders_df,
        orders_table(spark, make_order(), make_order(product_id=None)),
        clients_df,
    )
    assert_same_rows(
        report_df,
        [
            (first_date, 2, 0, 1, 0, 0, 0, 0, 0, 1, 1),
            (second_date, 3, 2, 1, 3, 3, 3, 3, 2, 1, 0),
        ],
    )


def test_reconciliation_assigns_stock_status_to_every_product(spark):
    def make_orders_df(**quantities):
        rows = (
            make_order(product_id=product, quantity=units, total=0.05)
            for product, units in quantities.items()
        )
        return orders_table(spark, *rows, make_order(product_id=None))

    assert_same_rows(
        stock.stock_reconciliation(
            make_orders_df(a=1, c=3, d=2, e=None), make_orders_df(b=-1, c=2, d=2, e=2)
        ),
        [
            ("a", 0, 1, -1, "never_stocked", None, None),
            ("b", -1, 0, -1, "never_sold", None, None),
            ("c", 2, 3, -1, "oversold", 0.02, -0.02),
            ("d", 2, 2, 0, "sold_out", 0.02, 0.0),
            ("e", 2, 0, 2, "in_stock", 0.02, 0.04),
        ],
    )


def test_visit_ends_only_when_inactivity_exceeds_thirty_minutes(spark):
    times = [
        "01T23:15:00",
        "01T23:45:00",
        "01T23:45:00",
        "02T00:15:00",
        "02T00:45:00.000001",
    ]
    products = ["a", "b", None, "a", None]
    rows = [
        make_order(ordered_at=f"2024-01-{time}", product_id=product)
        for time, product in zip(times, products)
    ]
    last_order_time = datetime(2024, 1, 2, 0, 45, 0, 1)
    assert_same_rows(
        visits.client_visits(
            orders_table(
                spark, *rows, make_order(client_id=None), make_order(ordered_at=None)
            )
        ),
        [
            (
                "c1",
                1,
                datetime(2024, 1, 1, 23, 15),
                datetime(2024, 1, 2, 0, 15),
                4,
                2,
                4,
                4.0,
            ),
            ("c1", 2, last_order_time, last_order_time, 1, 0, 1, 1.0),
        ],
    )
