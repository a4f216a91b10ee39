"""Unrounded incidence rates, restricted to valid study-period records and cells with a denominator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from surveil.functions.flags import yes_no
from surveil.functions.numbers import PER_100K, rate_per
from surveil.operators.nulls import prevent_filter_pushdown
from surveil.operators.profile import describe_by
from surveil.plans.ingest.denominators import join_denominators, read_denominators
from surveil.plans.ingest.registry import flag_reports, read_reports
from surveil.plans.rates.master import sort_by_total_cases
from surveil.schemas import COUNTY_YEAR_KEY
from surveil.sources.store import Store
from surveil.vocabulary import STUDY_YEARS


def select_study_records(
    flagged_reports: DataFrame, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Return the flagged reports with a valid county code and a parseable date in the given year range."""
    projected = flagged_reports.select(
        "county_fips", "fips_valid", "report_year", "condition_clean", "hospitalized"
    )
    return prevent_filter_pushdown(projected).filter(
        (col("fips_valid") == 1) & col("report_year").between(*years)
    )


def build_study_cells(
    flagged_reports: DataFrame,
    denominators: DataFrame,
    years: tuple[int, int] = STUDY_YEARS,
) -> DataFrame:
    """Compute incidence per cell. ``pct_hospitalized`` is a fraction of the cases with a known outcome."""
    renames = {"report_year": "year", "condition_clean": "condition"}
    records = select_study_records(flagged_reports, years).withColumnsRenamed(renames)
    cells = records.groupBy(*COUNTY_YEAR_KEY, "condition").agg(
        count("*").alias("case_count"),
        avg(yes_no(col("hospitalized"))).alias("pct_hospitalized"),
    )
    return join_denominators(cells, denominators, "inner").select(
        *COUNTY_YEAR_KEY,
        "condition",
        "case_count",
        col("population_total").alias("population"),
        rate_per("case_count", "population_total", PER_100K).alias(
            "incidence_rate_per_100k"
        ),
        "pct_hospitalized",
    )


def summarize_rates(cells: DataFrame) -> DataFrame:
    return cells.groupBy("condition").agg(
        F.sum("case_count").alias("total_cases"),
        avg("incidence_rate_per_100k").alias("mean_rate"),
        F.min("incidence_rate_per_100k").alias("min_rate"),
        F.max("incidence_rate_per_100k").alias("max_rate"),
        avg("pct_hospitalized").alias("mean_pct_hospitalized"),
    )


def _read_study_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_study_cells(
        flag_reports(read_reports(spark, data_dir)), read_denominators(spark, data_dir)
    )


def study_period_incidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute study-period incidence from valid records, for cells that have a denominator."""
    return Store(spark, output_dir).write(
        "study_period_incidence", _read_study_cells(spark, data_dir)
    )


def condition_rate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each condition's study-period rates and case counts across county-years."""
    cells = _read_study_cells(spark, data_dir).dropna(subset=["condition"])
    return describe_by(cells, ["condition"], ["incidence_rate_per_100k", "case_count"])


def condition_rate_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each condition's study-period case total, min, max and mean rate, and mean fraction hospitalized."""
    summary = sort_by_total_cases(
        summarize_rates(_read_study_cells(spark, data_dir)), "condition"
    )
    return Store(spark, output_dir).write_csv("condition_rate_summary", summary)
