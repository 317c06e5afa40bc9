"""Weekly demand forecast per product: an exponentially weighted level times the category's yearly seasonality.

The half-life and whether to apply seasonality are selected by backtesting on the last weeks of the history.
Weeks are indexed relative to the first forecast week, which is week 0.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product
from math import tau
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    nested_literal,
    zero_if_null,
    all_not_null,
    sum_columns,
)
from tillhouse.operators.lookup import lookup

HORIZON_WEEKS = 8
WEEKS_PER_YEAR = 365.25 / 7
MIN_WEEKS_FOR_SEASONALITY = 48
MIN_SEASON_FACTOR = 0.2
MIN_HISTORY_WEEKS = 8
"""Minimum weeks to average a new product's sales over, so that a single order doesn't inflate its weekly level."""


class ForecastMethod(NamedTuple):
    """Forecast hyperparameters. An observation's weight halves every ``half_life`` weeks."""

    half_life: int
    seasonal: bool


METHODS = tuple(
    ForecastMethod(*params) for params in product((6, 16, 48), (False, True))
)
METHODS_SCHEMA = "array<struct<half_life: int, seasonal: boolean>>"


def aggregate_weekly_demand(
    sales: DataFrame, products: DataFrame, first_week: date
) -> DataFrame:
    """Sum the ``units`` sold per product and ``week``, and attach one category per product."""
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {first_week} is none")
    categories = products.groupBy("product_id").agg(
        F.min("category_id").alias("category_id")
    )
    return (
        sales.filter(all_not_null("product_id", "sales_date") & (F.col("quantity") > 0))
        .groupBy(
            "product_id",
            F.floor(F.datediff("sales_date", F.lit(first_week)) / 7).alias("week"),
        )
        .agg(F.sum("quantity").alias("units"))
        .join(categories, "product_id", "left")
    )


def select_best_method(demand: DataFrame) -> ForecastMethod:
    """Return the method with the lowest squared error in a backtest on the last weeks before week 0."""
    history = demand.filter("week < 0")
    errors = (
        _predict_demand(history, -HORIZON_WEEKS, METHODS)
        .join(history, ["product_id", "week"], "left")
        .groupBy(*ForecastMethod._fields)
        .agg(_sum_squared_error("forecast_units", zero_if_null("units")).alias("error"))
        .collect()
    )
    return min(
        ((row.error, ForecastMethod(row.half_life, row.seasonal)) for row in errors),
        default=(0, METHODS[0]),
    )[1]


def forecast(demand: DataFrame, first_week: date, method: ForecastMethod) -> DataFrame:
    """Forecast demand for each product with sales history, alongside actuals and a naive last-week baseline."""
    actuals = demand.filter(F.col("week").between(0, HORIZON_WEEKS - 1))
    last_week = demand.filter("week = -1").select(
        "product_id", F.col("units").alias("last_units")
    )
    return (
        _predict_demand(demand, 0, [method])
        .join(actuals, ["product_id", "week"], "left")
        .join(last_week, "product_id", "left")
        .select(
            "product_id",
            F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
            zero_if_null("units").alias("actual_units"),
            zero_if_null("last_units").alias("baseline_units"),
            "forecast_units",
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Compute the squared error of the forecast and the naive baseline, plus total forecast and actual units."""
    return forecasts.agg(
        _sum_squared_error("forecast_units", F.col("actual_units")).alias(
            "squared_error"
        ),
        _sum_squared_error("baseline_units", F.col("actual_units")).alias(
            "baseline_squared_error"
        ),
        *sum_columns("forecast_units", "actual_units"),
    )


def _sum_squared_error(predicted: str, actual: Column) -> Column:
    return F.sum((F.col(predicted) - actual) ** 2)


def _fourier_terms() -> tuple[Column, Column]:
    angle = F.col("week") * (tau / WEEKS_PER_YEAR)
    return F.cos(angle), F.sin(angle)


def _fit_seasonality(history: DataFrame, origin: int) -> DataFrame:
    """Fit the first harmonic of last year's demand, relative to its mean, per category with sales in most weeks."""
    units = F.col("units")
    cos_coef, sin_coef = (
        2 * F.sum(units * term) / F.sum(units) for term in _fourier_terms()
    )
    return (
        history.filter(F.col("week") >= origin - int(WEEKS_PER_YEAR))
        .groupBy("category_id")
        .agg(
            F.count_distinct("week").alias("weeks"),
            cos_coef.alias("wave_cos"),
            sin_coef.alias("wave_sin"),
        )
        .filter(F.col("weeks") >= MIN_WEEKS_FOR_SEASONALITY)
    )


def _predict_demand(
    demand: DataFrame, origin: int, methods: Sequence[ForecastMethod]
) -> DataFrame:
    """Forecast the horizon starting at week ``origin`` with each method, using only earlier weeks."""
    history = demand.filter(F.col("week") < origin)
    cos, sin = _fourier_terms()
    seasonality = F.greatest(
        F.lit(MIN_SEASON_FACTOR),
        1 + zero_if_null(F.col("wave_cos") * cos + F.col("wave_sin") * sin),
    )
    season_factor = F.when(F.col("seasonal"), seasonality).otherwise(1.0)
    decay = 0.5 ** (1 / F.col("half_life"))
    # Weeks without sales have no row. They add nothing to the numerator, but their weights count in the denominator.
    total_weight = (
        1 - decay ** F.greatest(origin - F.min("week"), F.lit(MIN_HISTORY_WEEKS))
    ) / (1 - decay)
    level = (
        F.sum(F.col("units") / season_factor * decay ** (origin - 1 - F.col("week")))
        / total_weight
    )
    return (
        lookup(history, _fit_seasonality(history, origin), "category_id")
        .select(
            "*",
            F.inline(
                nested_literal([method._asdict() for method in methods], METHODS_SCHEMA)
            ),
        )
        .groupBy("product_id", *ForecastMethod._fields, "wave_cos", "wave_sin")
        .agg(level.alias("level"))
        .withColumn(
            "week", F.explode(F.lit(list(range(origin, origin + HORIZON_WEEKS))))
        )
        .select(
            "product_id",
            "week",
            *ForecastMethod._fields,
            (F.col("level") * season_factor).alias("forecast_units"),
        )
    )
