"""Build weekly epidemic curves and alerts. All window functions run on data pre-aggregated to one row per week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    unix_date,
    zeroifnull,
)

from surveil.functions.dates import week_start
from surveil.plans.ingest.registry import read_cases
from surveil.plans.linkage.conditions import read_listed_conditions
from surveil.plans.rates.master import select_countable_cases

# Start dates (Sundays) of the first and last full weeks of the study period.
STUDY_WEEKS = (date(2020, 1, 5), date(2023, 12, 24))
MOVING_MEAN_WEEKS = 4

BASELINE_WEEKS = 8
ALERT_SIGMAS = 3
ALERT_MIN_CASES = 3


def select_weekly_cases(cases: DataFrame, *columns: str) -> DataFrame:
    """Select countable cases with their county, year, condition, ``week_start`` and the given columns."""
    return select_countable_cases(cases, "report_date", *columns).withColumn(
        "week_start", week_start(col("report_date"))
    )


def build_epidemic_curves(
    cases: DataFrame, conditions: DataFrame, week_range: tuple[date, date] = STUDY_WEEKS
) -> DataFrame:
    """Count cases per condition and week, zero-filling weeks with no cases."""
    counts = (
        select_weekly_cases(cases, "is_outbreak_case")
        .groupBy("condition_name", "week_start")
        .agg(
            F.count("*").alias("case_count"),
            count_if(col("is_outbreak_case") == 0).alias("sporadic_count"),
        )
    )
    calendar = explode(sequence(*map(lit, week_range), expr("INTERVAL 7 DAYS")))
    curves = conditions.withColumn("week_start", calendar).join(
        counts, ["condition_name", "week_start"], "left"
    )
    window = Window.partitionBy("condition_name").orderBy("week_start")
    return curves.fillna(0).withColumns(
        {
            "moving_mean": avg("case_count").over(
                window.rowsBetween(1 - MOVING_MEAN_WEEKS, 0)
            ),
            "cumulative_count": F.sum("case_count").over(window),
        }
    )


def detect_excess_cases(
    cases: DataFrame, n: int = BASELINE_WEEKS, sigmas: int = ALERT_SIGMAS
) -> DataFrame:
    """Return county-weeks with counts over ``sigmas`` standard deviations above the previous ``n`` weeks' mean.

    Weeks with no cases don't affect the sums, so zero-filling is unnecessary. The inequality is squared and
    rearranged to use exact integer arithmetic, because rounding in a square root would turn some ties into alerts.
    """
    series_keys = ["county_fips", "condition_name"]
    weekly = (
        select_weekly_cases(cases)
        .groupBy(*series_keys, "week_start")
        .agg(F.count("*").alias("case_count"))
    )
    baseline_window = (
        Window.partitionBy(*series_keys)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * n, -7)
    )
    count = col("case_count").cast("decimal(13,0)")
    baseline_sums = weekly.withColumns(
        {
            "total": zeroifnull(F.sum("case_count").over(baseline_window)).cast(
                "decimal(14,0)"
            ),
            "squares": zeroifnull(F.sum(count * count).over(baseline_window)),
        }
    )
    total = col("total")
    excess = n * count - total
    scaled_variance = n * col("squares") - total * total
    is_alert = (
        (count >= ALERT_MIN_CASES)
        & (excess > 0)
        & ((n - 1) * excess * excess > sigmas**2 * n * scaled_variance)
    )
    return baseline_sums.filter(is_alert).select(
        *weekly.columns,
        (total.cast("double") / n).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_std"),
    )


def weekly_epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free weekly curve per listed condition, with a four-week moving average and a running total."""
    return build_epidemic_curves(
        read_cases(spark, data_dir), read_listed_conditions(spark, data_dir)
    )


def weekly_excess_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a county's weekly count is over three standard deviations above its previous eight-week mean."""
    return detect_excess_cases(read_cases(spark, data_dir))
