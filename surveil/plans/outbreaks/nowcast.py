"""Adjust recent weekly counts for reporting delay to avoid an artificial decline at the end of each curve."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    lit,
    posexplode,
    to_date,
    try_divide,
    when,
)

from surveil.functions.dates import week_start
from surveil.plans.ingest.registry import read_cases_with_arrival
from surveil.plans.linkage.conditions import read_listed_conditions
from surveil.plans.outbreaks.weekly import STUDY_WEEKS, select_weekly_cases
from surveil.sources.scratch import checkpoint

RECENT_WEEKS = 8
# Reporting is assumed to be complete after this many weeks.
SETTLED_WEEKS = 26


def nowcast(cases: DataFrame, conditions: DataFrame, current_week: date) -> DataFrame:
    """Estimate final counts for recent weeks from reports received through the week containing ``current_week``.

    Each week's count to date is divided by its ``completeness``: the fraction of reports received within the same
    delay for fully reported weeks, pooled across conditions. ``final_count`` includes late-arriving reports and
    is for evaluation only. ``cases`` must include ``received_at``.
    """
    as_of_week = week_start(lit(current_week))
    weeks_ago = col("weeks_ago")
    delay = col("delay")
    end_weeks = {"weeks_ago": as_of_week, "delay": week_start(to_date("received_at"))}
    lag_exprs = [
        (datediff(end, "week_start") / 7).cast("int").alias(name)
        for name, end in end_weeks.items()
    ]
    reporting_triangle = checkpoint(
        select_weekly_cases(cases, "received_at")
        .groupBy("condition_name", *lag_exprs)
        .count()
    )

    def count_received_within(weeks: Column | int) -> Column:
        return F.sum(when(delay <= weeks, col("count")).otherwise(0))

    fully_reported = reporting_triangle.filter(
        (weeks_ago >= SETTLED_WEEKS) & (delay <= weeks_ago)
    )
    completeness_by_lag = fully_reported.agg(
        array(
            *[
                count_received_within(lag) / F.sum("count")
                for lag in range(RECENT_WEEKS)
            ]
        )
    ).scalar()
    exploded_completeness = posexplode("by_age").alias("weeks_ago", "completeness")
    recent_weeks = conditions.withColumn("by_age", completeness_by_lag).select(
        "condition_name", exploded_completeness
    )
    join_keys = ["condition_name", "weeks_ago"]
    counts = reporting_triangle.groupBy(*join_keys).agg(
        count_received_within(weeks_ago).alias("count_so_far"),
        F.sum("count").alias("final_count"),
    )
    return (
        recent_weeks.join(counts, join_keys, "left")
        .fillna(0, ["count_so_far", "final_count"])
        .select(
            "condition_name",
            date_sub(as_of_week, 7 * weeks_ago).alias("week_start"),
            "count_so_far",
            "completeness",
            try_divide("count_so_far", "completeness").alias("nowcast"),
            "final_count",
        )
    )


def nowcast_weekly_cases(
    spark: SparkSession, data_dir: str, current_week: date = STUDY_WEEKS[1]
) -> DataFrame:
    """Estimate final case counts for the last eight weeks, adjusting for reporting delay."""
    return nowcast(
        read_cases_with_arrival(spark, data_dir),
        read_listed_conditions(spark, data_dir),
        current_week,
    )
