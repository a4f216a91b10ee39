"""Seasonal baseline forecast of weekly sporadic cases.

The mean is an annual seasonal component with two harmonics, multiplied by an exponential trend. The growth rate
is estimated from the first and last years of history, so seasonality cancels out. The seasonal component is the
Fourier series of the detrended counts. Prediction intervals assume Poisson counts, adjusted for overdispersion.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    datediff,
    greatest,
    lit,
    sin,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from surveil.plans.models.classifier import FIRST_TEST_YEAR
from surveil.plans.outbreaks.weekly import weekly_epidemic_curve

WEEKS_PER_YEAR = 52
HARMONICS = (1, 2)
Z_90 = 1.645

# Pseudocount added to both yearly totals so that small counts don't produce extreme growth rates.
_GROWTH_PRIOR = 50
_PARAMETERS = 2 + 2 * len(HARMONICS)


def forecast_curves(
    curves: DataFrame, start: date = date(FIRST_TEST_YEAR, 1, 1)
) -> DataFrame:
    """Forecast weekly counts from ``start`` onward. Requires gap-free curves with whole years of prior history."""
    # Each window partition holds one row per week.
    window = Window.partitionBy("condition_name")
    t, history = col("t"), col("past")
    weekly = curves.withColumn("t", datediff("week_start", lit(start)) / 7)
    weekly = weekly.withColumns(
        {"past": when(t < 0, col("sporadic_count")), "first_t": F.min(t).over(window)}
    )

    def smoothed_total(predicate: Column) -> Column:
        return zeroifnull(F.sum(when(predicate, history)).over(window)) + _GROWTH_PRIOR

    growth_ratio = smoothed_total(t >= -WEEKS_PER_YEAR) / smoothed_total(
        t < col("first_t") + WEEKS_PER_YEAR
    )
    weeks_apart = greatest(-col("first_t") - WEEKS_PER_YEAR, lit(WEEKS_PER_YEAR))
    weekly = weekly.withColumn("growth", F.pow(growth_ratio, t / weeks_apart))

    detrended = history / col("growth")
    angle = t * (2 * math.pi * 7 / 365.25)
    fourier_terms = [
        trig_fn(harmonic * angle) for harmonic in HARMONICS for trig_fn in (sin, cos)
    ]
    seasonal = avg(detrended).over(window) + sum(
        2 * avg(detrended * term).over(window) * term for term in fourier_terms
    )
    weekly = weekly.withColumn("forecast", greatest(seasonal * col("growth"), lit(0.0)))

    forecast = col("forecast")
    dispersion = try_divide(
        F.sum((history - forecast) ** 2).over(window), F.sum(history).over(window)
    )
    # In-sample residuals underestimate the variance, and parameter uncertainty adds to the forecast error.
    inflation = 1 + 2 * _PARAMETERS / greatest(count(history).over(window), lit(1))
    # On Anscombe's square-root scale a Poisson count has a standard deviation of one half.
    sqrt_forecast = sqrt(forecast + 3 / 8)
    margin = Z_90 / 2 * sqrt(greatest(dispersion, lit(1.0)) * inflation)
    bounds = {
        "lower_90": greatest(
            greatest(sqrt_forecast - margin, lit(0.0)) ** 2 - 3 / 8, lit(0.0)
        ),
        "upper_90": (sqrt_forecast + margin) ** 2 - 3 / 8,
    }
    forecast_weeks = weekly.withColumns(bounds).filter(t >= 0)
    return forecast_weeks.select(
        "condition_name", "week_start", "sporadic_count", "forecast", *bounds
    )


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last study year's weekly sporadic cases per condition, with 90% prediction intervals."""
    return forecast_curves(weekly_epidemic_curve(spark, data_dir))
