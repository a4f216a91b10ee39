"""Confidence intervals and missing-data bounds for hospitalization and fatality rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide

from surveil.plans.ingest.registry import read_cases
from surveil.plans.rates.master import select_countable_cases
from surveil.plans.rates.strata import Z_95

OUTCOMES = ("hospitalized", "died")


def _wilson_limit(events: Column, trials: Column, z: float) -> Column:
    adjusted_stddev = sqrt(try_divide(events, trials) * (trials - events) + z**2 / 4)
    return (events + z**2 / 2 + z * adjusted_stddev) / (trials + z**2)


def compute_outcome_intervals(cases: DataFrame) -> DataFrame:
    """Compute each outcome's percentage among cases with a known outcome, per condition, with two intervals.

    ``lower_95`` and ``upper_95`` give the Wilson score interval for sampling error. ``pct_if_none`` and ``pct_if_all``
    bound the percentage over all cases, assuming that none or all of the unknown cases had the outcome.
    """
    flags = [col(f"{outcome}_bin").alias(outcome) for outcome in OUTCOMES]
    countable = select_countable_cases(
        cases, *[f"{outcome}_bin" for outcome in OUTCOMES]
    )
    counts = (
        countable.unpivot("condition_name", flags, "outcome", "flag")
        .groupBy("condition_name", "outcome")
        .agg(
            count("*").alias("n_cases"),
            count("flag").alias("n_known"),
            count_if(col("flag") == 1).alias("n_events"),
        )
    )
    n_cases = col("n_cases")
    n_known = col("n_known")
    n_events = col("n_events")
    proportions = {
        "pct_of_known": try_divide(n_events, n_known),
        "lower_95": _wilson_limit(n_events, n_known, -Z_95),
        "upper_95": _wilson_limit(n_events, n_known, Z_95),
        "pct_if_none": n_events / n_cases,
        "pct_if_all": (n_events + n_cases - n_known) / n_cases,
    }
    return counts.withColumns(
        {name: 100 * proportion for name, proportion in proportions.items()}
    )


def outcome_rate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify uncertainty from small samples and unknown outcomes in each condition's hospitalization and fatality rates."""
    return compute_outcome_intervals(read_cases(spark, data_dir))
