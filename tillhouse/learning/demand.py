"""Daily demand forecasting per store.

A single store's daily sales are too noisy to estimate weekly seasonality or trend, but chain-wide sales show both.
Units are therefore modelled as store size times a daily index shared by all stores, and only that index is forecast.
The full history is used, with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import PREDICT_FROM
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe

_HALF_WEIGHT_RATIO = 10
_FITTING_STEPS = 50


def store_demand_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = PREDICT_FROM,
    days: int = 28,
    half_life_days: float = 120.0,
    level_half_life_days: float = 14.0,
) -> DataFrame:
    """Return daily forecast and actual units starting at ``first_day``, for every store with earlier sales.

    ``half_life_days`` controls the time decay for store sizes and weekly seasonality, and ``level_half_life_days``
    for the current chain-wide level. Actual units allow backtesting with a past ``first_day`` and are zero for future
    dates.
    """
    daily_units = materialize(
        Sales.open(spark, folder)
        .orders()
        .dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", F.to_date("order_date").alias("day"))
        .agg(F.sum("units").alias("units"))
    )
    history = _build_robust_history(daily_units, first_day)
    decayed_units = F.expr(
        f"sum(units * pow(0.5, age / double({half_life_days}))) AS units"
    )
    stores = history.groupBy("store_id").agg(decayed_units, F.expr("max(age) AS age"))
    chain_units = _units_by_age(history)
    ages = np.arange(len(chain_units))
    weights = 0.5 ** (ages / half_life_days)
    open_sizes = _fit_open_sizes(chain_units, _units_by_age(stores), weights)
    daily_index = _safe_divide(chain_units, open_sizes)

    level = _weighted_median(
        daily_index.reshape(-1, 7).sum(axis=1),
        0.5 ** (ages[::7] / level_half_life_days),
    )
    seasonality = _safe_divide(
        *(
            np.bincount(ages % 7, weights * values)
            for values in (chain_units, open_sizes)
        )
    )[::-1]
    next_week = F.lit((level * seasonality / (seasonality.sum() or 1)).tolist())
    exposures = create_small_dataframe(
        spark,
        enumerate(np.cumsum(weights * daily_index).tolist()),
        "age int, exposure double",
    )
    forecasts = (
        stores.join(F.broadcast(exposures), "age")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .select(
            "store_id",
            F.expr(f"date_add(DATE '{first_day}', ahead) AS day"),
            (
                F.expr("coalesce(try_divide(units, exposure), 0)")
                * F.get(next_week, F.col("ahead") % 7)
            ).alias("guess"),
        )
    )
    return forecasts.join(daily_units, ["store_id", "day"], "left").selectExpr(
        "store_id",
        "day AS forecast_day",
        "coalesce(units, 0) AS actual_units",
        "guess AS forecast_units",
    )


def _build_robust_history(daily_units: DataFrame, first_day: date) -> DataFrame:
    """Return units by store and ``age`` in days (0 is the day before ``first_day``), damping data entry outliers.

    Each value is shrunk towards its store's geometric mean, more strongly the further it lies above that mean.
    """
    geometric_mean = F.exp(F.avg(F.log("units")).over(Window.partitionBy("store_id")))
    weight = 1 / (1 + (F.col("units") / geometric_mean / _HALF_WEIGHT_RATIO) ** 4)
    return daily_units.filter(f"day < DATE '{first_day}'").select(
        "store_id",
        F.expr(f"datediff(DATE '{first_day}', day) - 1 AS age"),
        (weight * F.col("units") + (1 - weight) * geometric_mean).alias("units"),
    )


def _units_by_age(df: DataFrame) -> np.ndarray:
    """Collect total units by age, zero-padded to whole weeks. Only one row per day reaches the driver."""
    totals_by_age = dict(df.groupBy("age").sum("units").collect())
    totals = np.zeros(max(totals_by_age, default=0) // 7 * 7 + 7)
    totals[list(totals_by_age)] = list(totals_by_age.values())
    return totals


def _fit_open_sizes(
    chain_units: np.ndarray, cohort_units: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate the total size of the stores that had opened by each day, indexed by age.

    ``cohort_units`` holds weighted units grouped by store age. Sizes and the daily index are fitted alternately, so
    that a store opening is not mistaken for growth in existing stores.
    """
    open_sizes = np.ones_like(chain_units)
    for _ in range(_FITTING_STEPS):
        cohort_sizes = _safe_divide(
            cohort_units, np.cumsum(weights * _safe_divide(chain_units, open_sizes))
        )
        open_sizes = np.cumsum(cohort_sizes[::-1])[::-1]
    return open_sizes


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = values.argsort()
    return values[order][weights[order].cumsum().searchsorted(weights.sum() / 2)]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 1e-200
    )
