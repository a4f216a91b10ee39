"""Ingestion of the county populations used as rate denominators."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from surveil.functions.codes import CODE_WIDTH
from surveil.functions.text import zero_pad
from surveil.operators.profile import distinct_counts
from surveil.schemas import COUNTY_YEAR_KEY, DENOMINATORS_SCHEMA, POPULATION_FIELDS
from surveil.sources.audit import Run, StageLog
from surveil.sources.extracts import read_table, read_materialized_table


def read_population_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the population table and zero-pad its county FIPS codes."""
    population_df = read_table(spark, data_dir, "population_denominators")
    return population_df.withColumn(
        "county_fips", zero_pad(col("county_fips"), CODE_WIDTH)
    )


def deduplicate_denominators(population_df: DataFrame) -> DataFrame:
    """Deduplicate by county and year, keeping the maximum of each population field, so that joins don't fan out."""
    max_exprs = [F.max(name).alias(name) for name in POPULATION_FIELDS]
    return population_df.groupBy(*COUNTY_YEAR_KEY).agg(
        *max_exprs, count("*").alias("source_rows")
    )


def read_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_df = read_materialized_table(
        spark, data_dir, "population_denominators", "denominators", DENOMINATORS_SCHEMA
    )
    return (
        deduplicate_denominators(read_population_rows(spark, data_dir))
        if stored_df is None
        else stored_df
    )


def read_populated_county_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county-years with a positive ``population_total``, for which rates can be computed."""
    return (
        read_denominators(spark, data_dir)
        .filter("population_total > 0")
        .select(*COUNTY_YEAR_KEY, "population_total")
    )


def join_denominators(
    df: DataFrame, denominators_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``population_total`` on county and year; an ``inner`` join drops rows with no matching denominator.

    Aggregate first, so that the join has only a few rows per county-year regardless of a county's case count.
    """
    return df.join(
        denominators_df.select(*COUNTY_YEAR_KEY, "population_total"),
        COUNTY_YEAR_KEY,
        how,
    )


def store_denominators(run: Run, log: StageLog, data_dir: str) -> DataFrame:
    """Write the deduplicated denominators, log row, county and year counts, and warn about duplicate keys."""
    metrics = {
        "rows": F.sum("source_rows"),
        "repeated": count_if(col("source_rows") > 1),
    }
    stored_df, metric_values = run.store.write_measured(
        "denominators", read_denominators(run.store.spark, data_dir), metrics
    )
    n_counties, n_years = distinct_counts(stored_df, COUNTY_YEAR_KEY).first()
    log.count(
        denominator_rows=metric_values["rows"] or 0, counties=n_counties, years=n_years
    )
    log.warn_if_any(
        "repeated_keys",
        metric_values["repeated"],
        "county-years occur more than once; greatest figures kept",
    )
    return stored_df


def load_denominators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load county populations, deduplicated by zero-padded county code and year."""
    run = Run.open(spark, output_dir, run_time)
    with run.stage("denominators") as log:
        return store_denominators(run, log, data_dir)
