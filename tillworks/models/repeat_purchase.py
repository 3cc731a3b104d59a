"""Repeat purchase prediction for each client."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    log1p,
    sqrt,
    struct,
    timestamp_diff,
    when,
)

from tillworks.functions.times import months_before
from tillworks.plans.orders import dated_orders, latest_order_time
from tillworks.workspace import checkpoint


def repeat_purchase_model(
    orders: DataFrame, months: int = 6, hold_out: bool = True
) -> DataFrame:
    """Predict which clients order again in a holdout period covering the last ``months`` months.

    A logistic regression is trained with a cutoff another ``months`` months earlier, so no holdout
    data leaks into its features or labels. ``ordered_again`` is the observed outcome.
    If ``hold_out`` is false, predict the ``months`` months after the data ends and omit the outcome.
    """
    latest_time = latest_order_time(orders)
    cutoff = (
        months_before(latest_time, months)
        if hold_out
        else latest_time + expr("INTERVAL 1 SECOND")
    )
    training_cutoff = months_before(cutoff, months)
    ordered_at = col("ordered_at")
    clients = checkpoint(
        dated_orders(orders.dropna(subset="client_id"))
        .groupBy("client_id")
        .agg(
            _aggregate_history(training_cutoff, months).alias("then"),
            bool_or((ordered_at >= training_cutoff) & (ordered_at < cutoff))
            .cast("double")
            .alias("label"),
            _aggregate_history(cutoff, months).alias("now"),
            bool_or(ordered_at >= cutoff).alias("ordered_again"),
        )
    )
    train_df = clients.filter("then.rows > 0").select(
        _build_features(col("then")), "label"
    )
    scoring_df = clients.filter("now.rows > 0").select("*", _build_features(col("now")))

    train_count, positive_count = train_df.agg(
        count("*"), count_if(train_df.label == 1)
    ).first()
    if 0 < positive_count < train_count:
        scoring_df = (
            LogisticRegression(regParam=0.001, tol=1e-5)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        probability = lit((positive_count + 1) / (train_count + 2))
    predictions = scoring_df.select(
        "client_id",
        col("now.rows").alias("earlier_rows"),
        "ordered_again",
        probability.alias("probability"),
    )
    return predictions if hold_out else predictions.drop("ordered_again")


def _aggregate_history(cutoff: Column, months: int) -> Column:
    """Aggregate a client's order history strictly before ``cutoff``."""
    prior_order_time = when(col("ordered_at") < cutoff, col("ordered_at"))

    def days_since(timestamp: Column) -> Column:
        return timestamp_diff("SECOND", timestamp, cutoff) / 86_400

    return struct(
        count(prior_order_time).alias("rows"),
        count_if(prior_order_time >= months_before(cutoff, months)).alias(
            "recent_rows"
        ),
        days_since(F.max(prior_order_time)).alias("idle_days"),
        days_since(F.min(prior_order_time)).alias("known_days"),
    )


def _build_features(history: Column) -> Column:
    # Expected number of orders since the last one, given the client's historical order rate.
    missed_orders = history.rows * history.idle_days / (history.known_days + 1)
    raw_features = (
        history.rows,
        history.recent_rows,
        history.idle_days,
        history.known_days,
    )
    log_features = (log1p(feature) for feature in (*raw_features, missed_orders))
    return array_to_vector(array(*log_features, sqrt(history.idle_days))).alias(
        "features"
    )
