"""Summary statistics for each known outbreak."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    min_by,
    struct,
    when,
)

from surveil.plans.ingest.registry import read_cases

SUMMARY_DIMENSIONS = ["case_id", "county_fips", "report_date", "condition_name"]


def _most_frequent(dimension: str) -> Column:
    return min_by(
        dimension, when(isnotnull(dimension), struct(-col("n_reports"), dimension))
    )


def summarize_outbreaks(cases: DataFrame) -> DataFrame:
    """Compute the size, dates, geographic spread, most frequent condition and outcomes of each outbreak.

    Grouping sets count the reports per outbreak and dimension value in a single pass. This avoids skew by
    distributing large outbreaks across tasks. Distinct counts and modes are derived from those counts.
    """
    by_dimension = cases.dropna(subset=["outbreak_id"]).groupingSets(
        [["outbreak_id", dimension] for dimension in SUMMARY_DIMENSIONS],
        "outbreak_id",
        *SUMMARY_DIMENSIONS
    )
    counts = by_dimension.agg(
        (grouping("report_date") == 0).alias("is_by_date"),
        count("*").alias("n_reports"),
        count_if(col("hospitalized_bin") == 1).alias("n_hospitalized"),
        count_if(col("died_bin") == 1).alias("n_died"),
    )

    def sum_over_dates(count_col: str) -> Column:
        return F.sum(when(col("is_by_date"), col(count_col))).alias(count_col)

    return counts.groupBy("outbreak_id").agg(
        sum_over_dates("n_reports"),
        count("case_id").alias("n_cases"),
        count("county_fips").alias("n_counties"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        _most_frequent("report_date").alias("peak_date"),
        _most_frequent("condition_name").alias("main_condition"),
        sum_over_dates("n_hospitalized"),
        sum_over_dates("n_died"),
    )


def outbreak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each outbreak's size, date range, geographic spread, main condition and outcomes."""
    return summarize_outbreaks(read_cases(spark, data_dir))
