"""Compare the models with simple baselines and check for leakage from held-out data."""

import math
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.brute_force import (
    amount_to_cents,
    read_orders_with_valid_time,
    group_by,
    month_of,
)
from tests.support import assert_same_rows, make_order, orders_table
from tillworks import queries
from tillworks.models import demand, recommendations, repeat_purchase, segments
from tillworks.sources.files import read_parquet_table, create_local_dataframe

MODELS = (
    segments.client_segments,
    recommendations.held_out_recommendations,
    repeat_purchase.repeat_purchase_model,
    demand.product_demand_forecast,
)


@pytest.fixture(params=["medium", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def get_six_month_cutoff(data_dir):
    return max(
        row["time"] for row in read_orders_with_valid_time(data_dir)
    ) - pd.DateOffset(months=6)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_segments_have_lower_inertia_than_spending_quintiles(spark, data_dir):
    last_order_date = max(
        row["time"] for row in read_orders_with_valid_time(data_dir)
    ).date()
    orders_by_client = group_by(
        read_orders_with_valid_time(data_dir, "client_id"), lambda row: row["client_id"]
    )
    expected_features = [
        (
            client,
            len(rows),
            max(sum(amount_to_cents(row["total"]) or 0 for row in rows), 0) / 100,
            (last_order_date - max(row["time"] for row in rows).date()).days,
        )
        for client, rows in orders_by_client.items()
    ]
    results = sorted(
        queries.client_segments(spark, data_dir).collect(), key=lambda row: row[2::-2]
    )
    assert_same_rows((row[:4] for row in results), expected_features)

    log_features = np.log1p([row[1:4] for row in results])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    clusters = np.array([row.segment for row in results])
    quintiles = np.arange(len(results)) * 5 // len(results)

    def squared_distances(labels):
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(clusters) == set(range(5))
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() >= 0.9
    assert (
        clusters.choose(squared_distances(clusters).T).sum()
        < quintiles.choose(squared_distances(quintiles).T).sum()
    )


def test_recommendations_exclude_past_purchases_and_approach_popularity_baseline(
    spark, data_dir
):
    cutoff = get_six_month_cutoff(data_dir)
    rows = read_orders_with_valid_time(data_dir, "client_id", "product_id", "quantity")
    splits = group_by(
        (row for row in rows if row["quantity"] > 0), lambda row: row["time"] < cutoff
    )
    train_pairs, test_pairs = (
        {(row["client_id"], row["product_id"]) for row in splits[is_train]}
        for is_train in (1, 0)
    )
    buyer_counts = Counter(product for _, product in train_pairs)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    results = sorted(queries.product_recommendations(spark, data_dir).collect())
    recs_by_client = group_by(results, lambda row: row.client_id)
    assert recs_by_client.keys() == {client for client, _ in train_pairs}

    hits = baseline_hits = 0
    for client, recs in recs_by_client.items():
        _, ranks, products, scores = zip(*recs)
        baseline = list(
            islice(
                (
                    product
                    for product in popular_products
                    if (client, product) not in train_pairs
                ),
                10,
            )
        )
        assert list(ranks) == list(range(1, len(baseline) + 1))
        assert len(set(products) & buyer_counts.keys()) == len(products)
        assert not any((client, product) in train_pairs for product in products)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
        hits += sum((client, product) in test_pairs for product in products)
        baseline_hits += sum((client, product) in test_pairs for product in baseline)
    assert hits >= 0.7 * baseline_hits


def test_recommendations_match_preferred_category(spark):
    purchases = [
        (f"{category}-fan-{client}", f"{category}-{item}")
        for category in ("books", "tools")
        for client in range(20)
        for item in range(6)
        if item != 1 + client % 5
    ]
    purchases_df = create_local_dataframe(
        spark, purchases, "client_id string, product_id string"
    )
    recs = recommendations.recommend(purchases_df, k=1).collect()
    assert len(recs) == 40
    assert all(rec.product_id[:5] == rec.client_id[:5] for rec in recs)


def test_repeat_purchase_model_is_comparable_to_recency_baseline(spark, data_dir):
    cutoff = get_six_month_cutoff(data_dir)
    orders = read_orders_with_valid_time(data_dir, "client_id")
    history_by_client = group_by(
        (row for row in orders if row["time"] < cutoff), lambda row: row["client_id"]
    )
    held_out_buyers = {row["client_id"] for row in orders if row["time"] >= cutoff}
    results = queries.repeat_purchase_model(spark, data_dir).collect()
    expected = [
        (client, len(rows), client in held_out_buyers)
        for client, rows in history_by_client.items()
    ]
    assert_same_rows((row[:3] for row in results), expected)

    clients, _, labels, probabilities = map(np.array, zip(*results))
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if len(results) >= 500:
        recency = [
            max(row["time"] for row in history_by_client[client]) for client in clients
        ]
        assert (
            area_under_curve(probabilities, labels)
            >= area_under_curve(recency, labels) - 0.03
        )
        assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_forecast_beats_previous_month_baseline(spark, data_dir):
    orders = [
        row
        for row in read_orders_with_valid_time(data_dir, "product_id", "quantity")
        if row["quantity"] > 0
    ]
    test_month = max(map(month_of, orders))
    units = Counter()
    for row in orders:
        units[row["product_id"], test_month - month_of(row)] += row["quantity"]
    train_products = {product for product, lag in units if lag > 0}
    results = queries.product_demand_forecast(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in results),
        [(product, units[product, 1], units[product, 0]) for product in train_products],
    )

    _, previous, actual, forecast = map(np.array, zip(*results))
    assert (np.isfinite(forecast) & (forecast >= 0)).all()
    if len(results) >= 200:
        assert abs(forecast - actual).sum() < abs(previous - actual).sum()


@pytest.mark.parametrize(
    ("model", "held_out_from", "prediction"),
    [
        (MODELS[1], "2024-03", ["client_id", "place", "score"]),
        (MODELS[2], "2024-03", ["client_id", "probability"]),
        (MODELS[3], "2024-08", ["product_id", "forecast_units"]),
    ],
)
def test_held_out_orders_do_not_leak_into_predictions(
    spark, small_dir, model, held_out_from, prediction
):
    orders_df = read_parquet_table(spark, small_dir, "client_orders")
    held_out_df = orders_df.where(
        (col("ordered_at") >= held_out_from) & (col("quantity") > 1)
    )
    other_client_id = orders_df.agg(F.max("client_id")).first()[0]
    augmented_df = orders_df.union(
        held_out_df.withColumn("client_id", lit(other_client_id))
    )
    assert_same_rows(
        model(augmented_df).select(prediction),
        model(orders_df).select(prediction),
        1e-6,
    )


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_predictions(spark, model):
    assert model(orders_table(spark)).collect() == []


def test_clients_with_identical_features_share_a_segment(spark):
    orders_df = orders_table(spark, *(make_order(client_id=client) for client in "abc"))
    assert_same_rows(
        segments.client_segments(orders_df),
        [(client, 1, 1.0, 0, 0) for client in "abc"],
    )


def test_next_month_forecast_matches_backtest(spark, small_dir):
    orders_df = read_parquet_table(spark, small_dir, "client_orders")
    forecast_df = demand.product_demand_forecast(
        orders_df.where("ordered_at < '2024-08'"), hold_out=False
    )
    assert_same_rows(
        forecast_df, demand.product_demand_forecast(orders_df).drop("actual_units")
    )


def test_repeat_purchase_inference_covers_all_buyers_and_favours_recent_ones(
    spark, medium_dir
):
    orders_df = read_parquet_table(spark, medium_dir, "client_orders")
    results = repeat_purchase.repeat_purchase_model(orders_df, hold_out=False).collect()
    orders_by_client = group_by(
        read_orders_with_valid_time(medium_dir, "client_id"),
        lambda row: row["client_id"],
    )
    assert_same_rows(
        (row[:2] for row in results),
        [(client, len(rows)) for client, rows in orders_by_client.items()],
    )
    is_recent = np.array(
        [
            any(order["time"].year == 2024 for order in orders_by_client[row[0]])
            for row in results
        ]
    )
    assert area_under_curve([row.probability for row in results], is_recent) > 0.9
