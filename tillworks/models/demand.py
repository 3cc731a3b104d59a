"""Next-month demand forecasts per product, in units.

A forecast is the product's exponentially smoothed share of the shop's order volume, times the month's
expected volume, which captures seasonality. It is then shrunk from a mean towards a median, since the
median minimises absolute error. Smoothing and shrinkage parameters are selected by backtesting.
"""

import itertools
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tillworks.functions.times import month_number
from tillworks.plans.orders import dated_orders
from tillworks.sources.files import create_local_dataframe
from tillworks.workspace import checkpoint

_DECAYS = (0.9, 0.7, 0.3)
_SCALES = (0.9, 1.0, 0.8)
_OFFSETS = (0.5, 0.0, 1.0)
_BACKTEST_MONTHS = 3
_TREND_MONTHS = 3


class _ForecastParams(NamedTuple):
    decay: float
    scale: float
    offset: float

    def forecast(self) -> Column:
        mean_expr = f"means[{_DECAYS.index(self.decay)}]"
        return expr(f"greatest({mean_expr} * {self.scale}D - {self.offset}D, 0D)")


def product_demand_forecast(orders: DataFrame, hold_out: bool = True) -> DataFrame:
    """Forecast the last month in the data from earlier months, and return it alongside actual sales.

    If ``hold_out`` is false, forecast the following month instead and omit ``actual_units``. In that
    case the data should end with a complete month.
    """
    monthly_sales = checkpoint(
        dated_orders(orders.filter(isnotnull("product_id") & (col("quantity") > 0)))
        .groupBy("product_id", month_number(col("ordered_at")).alias("month"))
        .agg(F.sum("quantity").alias("units"), count("*").alias("order_rows"))
    )
    # Collects only one row per calendar month.
    volumes = Counter(
        dict(monthly_sales.groupBy("month").agg(F.sum("order_rows")).collect())
    )
    month = max(volumes, default=0) + (0 if hold_out else 1)
    volumes.pop(month, None)

    candidates = checkpoint(
        _build_candidate_forecasts(
            monthly_sales, volumes, range(month - _BACKTEST_MONTHS, month + 1)
        )
    )
    best_params = _select_best_params(candidates.filter(col("target") < month))
    forecasts = candidates.filter(col("target") == month).select(
        "product_id",
        "previous_units",
        "actual_units",
        best_params.forecast().alias("forecast_units"),
    )
    return forecasts if hold_out else forecasts.drop("actual_units")


def _forecast_order_volume(volumes: Counter, month: int) -> float:
    """Scale the month's prior-year volume by year-over-year growth, or fall back to last month's volume."""
    recent_total = sum(volumes[month - lag] for lag in range(1, _TREND_MONTHS + 1))
    prior_year_volumes = [
        volumes[month - 12 - lag] for lag in range(1, _TREND_MONTHS + 1)
    ]
    if volumes[month - 12] and all(prior_year_volumes):
        return volumes[month - 12] * recent_total / sum(prior_year_volumes)
    return float(volumes[month - 1])


def _build_candidate_forecasts(
    monthly_sales: DataFrame, volumes: Counter, target_months: range
) -> DataFrame:
    """Return the mean forecast for each decay, plus actual units, per product and target month."""
    spark = monthly_sales.sparkSession
    volumes_df = create_local_dataframe(
        spark, volumes.items(), "month int, volume bigint"
    )
    volume_forecasts = [
        (target, _forecast_order_volume(volumes, target)) for target in target_months
    ]
    volume_by_target = create_map(
        *(lit(value) for pair in volume_forecasts for value in pair)
    )

    age = col("target") - col("month")
    share = when(age > 0, col("units") / col("volume"))

    def forecast_mean(decay: float) -> Column:
        # Sum the weights of all months since the product's first sale, including months with no sales.
        total_weight = (1 - F.pow(decay, F.max(age))) / (1 - decay)
        return try_divide(F.sum(share * F.pow(decay, age - 1)), total_weight) * col(
            "expected"
        )

    return (
        monthly_sales.join(broadcast(volumes_df), "month", "left")
        .repartition("product_id")
        .select("*", explode(volume_by_target).alias("target", "expected"))
        .groupBy("product_id", "target", "expected")
        .agg(
            array(*map(forecast_mean, _DECAYS)).alias("means"),
            F.sum(when(age == 1, col("units")).otherwise(0)).alias("previous_units"),
            F.sum(when(age == 0, col("units")).otherwise(0)).alias("actual_units"),
            F.max(age).alias("months_known"),
        )
        .filter(col("months_known") > 0)
    )


def _select_best_params(backtests: DataFrame) -> _ForecastParams:
    """Return the parameters with the lowest absolute error, breaking ties by grid order."""
    param_grid = [
        _ForecastParams(*values)
        for values in itertools.product(_DECAYS, _SCALES, _OFFSETS)
    ]
    actual = col("actual_units")
    errors = backtests.agg(
        *(F.sum(F.abs(params.forecast() - actual)) for params in param_grid)
    ).first()
    return min(zip(param_grid, errors), key=lambda pair: round(pair[1] or 0.0, 6))[0]
