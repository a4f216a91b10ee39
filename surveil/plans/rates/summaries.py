"""Published summaries and chart series derived from the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    format_string,
    isnotnull,
    lit,
    when,
)

from surveil.functions.numbers import format_tenths
from surveil.operators.ordered import running_total
from surveil.plans.rates.master import (
    sort_by_total_cases,
    read_cells,
    read_master,
    summarize_conditions,
    summarize_county_years,
)
from surveil.schemas import COUNTY_YEAR_KEY
from surveil.sources.store import Store

CHARTED_MEASURES = ["mean_rate_100k", "hospitalization_rate", "case_fatality_rate"]


def publish_county_years(store: Store, master: DataFrame) -> DataFrame:
    return store.write_csv(
        "county_year_rates", summarize_county_years(master).orderBy(*COUNTY_YEAR_KEY)
    )


def publish_conditions(store: Store, master: DataFrame) -> DataFrame:
    return store.write_csv(
        "condition_summary", sort_by_total_cases(summarize_conditions(master))
    )


def chart_series(summary: DataFrame) -> DataFrame:
    """Return one row per condition and charted measure, ranked by ascending value, with labels for incidence."""
    unpivoted = summary.unpivot(
        ["condition_name", "total_cases"], CHARTED_MEASURES, "series", "value"
    )
    ranked = running_total(
        unpivoted,
        ["series"],
        [asc_nulls_last("value"), "condition_name"],
        lit(1),
        "position",
    )
    label = format_string("%s  (n=%d)", format_tenths(col("value")), "total_cases")
    has_label = (col("series") == "mean_rate_100k") & isnotnull("value")
    position = col("position").cast("int")
    return ranked.select(
        "series",
        position,
        "condition_name",
        "value",
        when(has_label, label).alias("label"),
    )


def annual_trend(cells: DataFrame) -> DataFrame:
    return cells.groupBy("year", "condition_name").agg(
        F.sum("case_count").alias("case_count")
    )


def build_trend_legend(trend: DataFrame) -> DataFrame:
    """Return one legend entry per condition, ranked by first year and then by name."""
    entries = trend.groupBy("condition_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("case_count").alias("total_cases"),
    )
    with_series = entries.withColumn("series", lit("case_count"))
    ranked = running_total(
        with_series, ["series"], ["first_year", "condition_name"], lit(1), "position"
    )
    return ranked.select(col("position").cast("int"), *entries.columns)


def county_year_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each county's yearly cases, outcomes and incidence across all conditions."""
    return publish_county_years(Store(spark, output_dir), read_master(spark, data_dir))


def condition_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish cases, mean incidence and the hospitalization and fatality rates of each condition."""
    return publish_conditions(Store(spark, output_dir), read_master(spark, data_dir))


def condition_chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the three ordered, labelled bar chart series from the published condition summary."""
    return chart_series(condition_summary(spark, data_dir, output_dir))


def annual_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by condition and year for the trend chart."""
    return annual_trend(read_cells(spark, data_dir))


def annual_trend_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trend chart's series in legend order, each with its year range and total cases."""
    return build_trend_legend(annual_case_trend(spark, data_dir))
