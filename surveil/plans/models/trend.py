"""Fit a Poisson incidence trend for every county and condition in parallel, using column expressions.

For counts with mean ``population * exp(a + b * t)``, the likelihood is maximized when the fitted and observed
counts have the same total and the same mean ``t``. The fitted mean of ``t`` increases monotonically with ``b``,
so bisection is guaranteed to converge on ``b``. The intercept ``a`` is then derived from the total.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    lit,
    sequence,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
)

from surveil.functions.numbers import PER_100K
from surveil.plans.rates.zero_filled import read_reportable_grid

BASE_YEAR = 2020

# The slope bound covers all 64-bit counts and populations; the iterations are enough to reach double precision.
_MAX_SLOPE = 128.0
_BISECTION_ITERATIONS = 60


def _fitted_sum(slope: Column, weight=lambda point: 1.0) -> Column:
    """Sum ``weight * population * exp(slope * (t - peak))``. Subtracting the peak time keeps exponents non-positive."""
    return aggregate(
        "points",
        lit(0.0),
        lambda acc, point: acc
        + weight(point) * point.population * exp(slope * (point.t - _peak_time(slope))),
    )


def _peak_time(slope: Column) -> Column:
    return when(slope > 0, col("last_t")).otherwise(col("first_t"))


def _bisection_step(slope: Column, step: Column) -> Column:
    residual = _fitted_sum(slope, lambda point: point.t - col("mean_t"))
    return slope - signum(residual) * _MAX_SLOPE / F.pow(2, step)


def fit_trends(grid: DataFrame) -> DataFrame:
    """Fit a trend per county and condition from zero-filled counts. Estimates are null if no finite fit exists."""
    t = col("year").cast("double") - BASE_YEAR
    count = col("case_count")
    t_with_cases = when(count > 0, t)
    point = struct(t.alias("t"), col("population_total").alias("population"))
    series = grid.groupBy("county_fips", "condition_name").agg(
        F.count("*").alias("n_years"),
        F.sum(count).alias("total_cases"),
        # The collected array holds only one point per year.
        sort_array(collect_list(point)).alias("points"),
        F.min(t).alias("first_t"),
        F.max(t).alias("last_t"),
        try_divide(F.sum(t * count), F.sum(count)).alias("mean_t"),
        ((F.max(t_with_cases) > F.min(t)) & (F.min(t_with_cases) < F.max(t))).alias(
            "has_fit"
        ),
    )
    fitted_slope = aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), _bisection_step
    )
    slope = col("slope")
    return series.withColumn("slope", when(col("has_fit"), fitted_slope)).select(
        "county_fips",
        "condition_name",
        "n_years",
        "total_cases",
        (
            col("total_cases")
            / _fitted_sum(slope)
            * exp(-slope * _peak_time(slope))
            * PER_100K
        ).alias("rate_2020_100k"),
        exp(slope).alias("yearly_rate_ratio"),
    )


def incidence_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2020 incidence and yearly rate ratio for each county and listed condition."""
    return fit_trends(read_reportable_grid(spark, data_dir))
