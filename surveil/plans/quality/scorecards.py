"""Data quality scorecards that show facilities and laboratories the issues in their submissions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    when,
)

from surveil.operators.nulls import null_safe_join
from surveil.plans.ingest.discharges import (
    deduplicate_bills,
    los_mismatch,
    read_bills,
    standardize_stays,
)
from surveil.plans.ingest.registry import (
    read_reports,
    registry_error_counts,
    standardize_reports,
)

DELAY_PERCENTILES = {"median_delay_days": 50, "p90_delay_days": 90}


def score_facilities(bills: DataFrame) -> DataFrame:
    """Count bills, duplicates and errors per facility and month received. Errors are counted after deduplication."""
    keys = ["facility_id", "received_month"]
    bills = bills.withColumn("received_month", trunc(to_date("received_at"), "month"))
    error_checks = {
        "n_bad_dates": isnull("los_days_calculated"),
        "n_los_mismatch": los_mismatch(),
        "n_bad_age": col("age_valid") == 0,
        "n_bad_zip": col("zip_valid") == 0,
    }
    predicates = {
        "n_kept": lit(True),
        **error_checks,
        "n_sound": ~greatest(*error_checks.values()),
    }
    stays = standardize_stays(deduplicate_bills(bills))
    stay_counts = stays.groupBy(*keys).agg(
        *[count_if(predicate).alias(name) for name, predicate in predicates.items()]
    )
    bill_counts = bills.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return (
        null_safe_join(bill_counts, stay_counts, keys, "left")
        .fillna(0, list(predicates))
        .select(
            *keys,
            "n_rows",
            (col("n_rows") - col("n_kept")).alias("n_duplicates"),
            *error_checks,
            "n_sound",
            (col("n_sound") / col("n_rows")).alias("sound_share"),
        )
    )


def score_laboratories(reports: DataFrame) -> DataFrame:
    """Compute error counts and exact reporting delay percentiles per laboratory.

    Percentiles are computed from a histogram of delays in days, so each window partition holds one row per
    distinct delay rather than one per report.
    """
    error_counts = registry_error_counts()
    counts = {
        "n_reports": F.count("*"),
        **{
            name: error_counts[name]
            for name in ("n_bad_dates", "n_slash_dates", "n_missing_age")
        },
        "n_unknown_outcome": count_if(isnull("hospitalized_bin") | isnull("died_bin")),
    }
    cases = standardize_reports(reports).withColumn(
        "delay", datediff(to_date("received_at"), "report_date")
    )
    histogram = cases.groupBy("source_lab", "delay").agg(
        F.count("delay").alias("n_dated"),
        *[count.alias(name) for name, count in counts.items()],
    )
    lab_window = Window.partitionBy("source_lab")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n_dated").over(lab_window.orderBy("delay")),
            "in_all": F.sum("n_dated").over(lab_window),
        }
    )
    percentiles = [
        F.min(when(100 * col("up_to") >= percent * col("in_all"), col("delay"))).alias(
            name
        )
        for name, percent in DELAY_PERCENTILES.items()
    ]
    return cumulative.groupBy("source_lab").agg(
        *[F.sum(name).alias(name) for name in counts], *percentiles
    )


def find_longest_delivery_gaps(bills: DataFrame) -> DataFrame:
    """Return each facility's longest delivery gap in days, breaking ties by the most recent gap.

    This includes the open gap from its last delivery to the latest delivery from any facility; if that gap is the
    longest, ``still_silent`` is true. ``bills_expected`` is the gap length times the facility's average daily volume
    outside the gap. A large value suggests a missing file.
    """
    # One row per facility and day.
    daily_counts = (
        bills.groupBy("facility_id", to_date("received_at").alias("day"))
        .count()
        .dropna(subset=["facility_id"])
    )
    daily_counts = daily_counts.withColumn(
        "end", bills.agg(date_add(to_date(F.max("received_at")), 1)).scalar()
    )
    next_delivery = coalesce(
        lead("day").over(Window.partitionBy("facility_id").orderBy("day")), "end"
    )
    max_gap = F.max("silent_days")
    gap_start = date_add(
        max_by("day", when(col("silent_days") > 0, struct("silent_days", "day"))), 1
    )
    return (
        daily_counts.withColumn("silent_days", datediff(next_delivery, "day") - 1)
        .groupBy("facility_id")
        .agg(
            F.sum("count").alias("n_bills"),
            gap_start.alias("silent_from"),
            max_gap.alias("silent_days"),
            (
                max_gap
                * F.sum("count")
                / (datediff(F.max("end"), F.min("day")) - max_gap)
            ).alias("bills_expected"),
            coalesce(gap_start > F.max("day"), lit(False)).alias("still_silent"),
            F.max("day").alias("last_delivery"),
        )
    )


def facility_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's longest delivery gap and the number of bills expected during it."""
    return find_longest_delivery_gaps(read_bills(spark, data_dir))


def facility_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each facility by month on duplicate and invalid discharge records."""
    return score_facilities(read_bills(spark, data_dir))


def lab_reporting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each laboratory on the completeness and timeliness of its case reports."""
    return score_laboratories(read_reports(spark, data_dir))
