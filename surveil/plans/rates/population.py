"""Detect missing population denominators, list the affected cells and impute the gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    isnull,
    lit,
    reverse,
    size,
    struct,
    when,
)

from surveil.functions.numbers import per_100k
from surveil.operators.grid import cross_join_levels
from surveil.plans.ingest.denominators import read_denominators, read_population_rows
from surveil.plans.rates.master import read_cells, warn_unmatched
from surveil.schemas import CELL_KEY, COUNTY_YEAR_KEY
from surveil.sources.audit import Run


def fill_county_year_grid(df: DataFrame) -> DataFrame:
    """Add a null-filled row for each missing combination of the input's counties and years."""
    grid = cross_join_levels(df.select("county_fips").distinct(), df.select("year"))
    return grid.join(df, COUNTY_YEAR_KEY, "left")


def find_unmatched_cells(cells: DataFrame, denominators: DataFrame) -> DataFrame:
    """Return the cells without a population, with a ``reason`` column."""
    county_years = denominators.select(
        *COUNTY_YEAR_KEY, "population_total", lit(True).alias("has_year")
    )
    counties = denominators.select(
        "county_fips", lit(True).alias("has_county")
    ).distinct()
    reason = (
        when(col("has_year"), "population_null")
        .when(col("has_county"), "year_missing")
        .otherwise("county_unknown")
    )
    unmatched = cells.join(county_years, COUNTY_YEAR_KEY, "left").filter(
        isnull("population_total")
    )
    return unmatched.join(counties, "county_fips", "left").select(
        *CELL_KEY, "case_count", reason.alias("reason")
    )


def validate_population_grid(population_rows: DataFrame) -> DataFrame:
    stats = population_rows.groupBy(*COUNTY_YEAR_KEY).agg(
        count("*").alias("source_rows"),
        count_distinct("population_total").alias("n_totals"),
        F.max("population_total").alias("total"),
    )
    status = (
        when(col("source_rows") == 0, "missing")
        .when(col("n_totals") > 1, "conflicting")
        .when(col("source_rows") > 1, "repeated")
        .when(col("total") > 0, "ok")
        .otherwise("unusable")
    )
    return (
        fill_county_year_grid(stats)
        .fillna(0, ["source_rows", "n_totals"])
        .withColumn("status", status)
        .drop("total")
    )


def estimate_populations(denominators: DataFrame) -> DataFrame:
    """Interpolate or extrapolate missing populations by compound growth from the county's two nearest known years."""
    year = col("year")
    total = col("population_total").cast("double")
    known_point = when(total > 0, struct(year, total.alias("population")))
    window = Window.partitionBy("county_fips").orderBy("year")
    # Both arrays have at most one entry per year, ordered nearest year first.
    grid = fill_county_year_grid(
        denominators.select(*COUNTY_YEAR_KEY, "population_total")
    ).withColumns(
        {
            "earlier": reverse(
                collect_list(known_point).over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
            "later": collect_list(known_point).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    can_interpolate = (size("earlier") > 0) & (size("later") > 0)
    anchors = when(
        can_interpolate, array(get("earlier", 0), get("later", 0))
    ).otherwise(concat("earlier", "later"))
    a, b = get(anchors, 0), get(anchors, 1)
    growth_estimate = a.population * F.pow(
        b.population / a.population, (year - a.year) / (b.year - a.year)
    )
    method = (
        when(total > 0, "given")
        .when(can_interpolate, "interpolated")
        .when(b.isNotNull(), "extrapolated")
        .when(a.isNotNull(), "carried")
        .otherwise("none")
    )
    estimate = coalesce(known_point.population, growth_estimate, a.population)
    return grid.select(
        *COUNTY_YEAR_KEY, estimate.alias("population_estimate"), method.alias("method")
    )


def unmatched_denominator_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """List cells without a denominator and whether the county, the year or the population value is missing."""
    run = Run.open(spark, output_dir, run_time)
    with run.stage("unmatched_cells") as log:
        cells = find_unmatched_cells(
            read_cells(spark, data_dir), read_denominators(spark, data_dir)
        )
        stored, metric_values = run.store.write_measured(
            "unmatched_cells", cells, {"cells": count("*")}
        )
        warn_unmatched(log, metric_values["cells"])
    return stored


def denominator_grid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every county and year of the population table for missing, duplicate or unusable rows."""
    return validate_population_grid(read_population_rows(spark, data_dir))


def fill_denominator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing populations using the growth rate between each county's known years."""
    return estimate_populations(read_denominators(spark, data_dir))


def gap_filled_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence for every cell, estimating missing populations and recording the ``method`` used."""
    cells = read_cells(spark, data_dir).select(*CELL_KEY, "case_count")
    joined = cells.join(
        fill_denominator_gaps(spark, data_dir), COUNTY_YEAR_KEY, "left"
    ).fillna("none", ["method"])
    return joined.withColumn("rate_100k", per_100k("case_count", "population_estimate"))
