"""Zero-filled rates, where county-years without cases count as zero instead of being omitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from surveil.functions.numbers import per_100k
from surveil.operators.grid import cross_join_levels
from surveil.plans.ingest.denominators import read_populated_county_years
from surveil.plans.linkage.conditions import read_listed_conditions
from surveil.plans.rates.master import read_cells
from surveil.schemas import CELL_KEY, COUNTY_YEAR_KEY
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store


def zero_fill_cells(
    cells: DataFrame, county_years: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return ``case_count`` for every condition and populated county-year, filling missing counts with zero."""
    grid = cross_join_levels(county_years, conditions)
    return grid.join(cells.select(*CELL_KEY, "case_count"), CELL_KEY, "left").fillna(
        0, ["case_count"]
    )


def read_reportable_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled cells for the reportable conditions."""
    conditions = read_listed_conditions(spark, data_dir)
    return zero_fill_cells(
        read_cells(spark, data_dir),
        read_populated_county_years(spark, data_dir),
        conditions,
    )


def compute_mean_rates(grid: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute each condition's mean and pooled rate from a possibly empty zero-filled grid with ``rate_100k``."""
    means = grid.groupBy("condition_name").agg(
        F.count("*").alias("n_county_years"),
        count_if(col("case_count") == 0).alias("n_without_cases"),
        F.sum("case_count").alias("total_cases"),
        avg("rate_100k").alias("mean_rate_100k"),
        F.sum("population_total").alias("population"),
    )
    pooled = means.withColumn(
        "pooled_rate_100k", per_100k("total_cases", "population")
    ).drop("population")
    count_cols = ["n_county_years", "n_without_cases", "total_cases"]
    return conditions.join(pooled, "condition_name", "left").fillna(0, count_cols)


def compute_year_over_year_change(
    cells: DataFrame, county_years: DataFrame
) -> DataFrame:
    """Compare each cell with the previous year, where at least one of the two years has cases."""
    year = col("year")
    count = col("case_count")
    zero = lit(0).cast("long")
    year_structs = array(
        struct(year, count, zero.alias("previous_count")),
        struct(
            (year + 1).alias("year"),
            zero.alias("case_count"),
            count.alias("previous_count"),
        ),
    )
    grouped = cells.select(
        "county_fips", "condition_name", inline(year_structs)
    ).groupBy(*CELL_KEY)
    counts = grouped.agg(
        *[F.sum(name).alias(name) for name in ("case_count", "previous_count")]
    )
    previous_population = county_years.select(
        "county_fips", (year + 1).alias("year"), col("population_total").alias("before")
    )
    rate = per_100k("case_count", "population_total")
    previous_rate = per_100k("previous_count", "before")
    return counts.join(
        county_years.join(previous_population, COUNTY_YEAR_KEY), COUNTY_YEAR_KEY
    ).select(
        *counts.columns,
        rate.alias("rate_100k"),
        previous_rate.alias("previous_rate_100k"),
        try_divide(rate, previous_rate).alias("rate_ratio"),
    )


def zero_filled_condition_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each condition's incidence over all populated county-years, including those without cases."""
    cells = checkpoint(read_cells(spark, data_dir).select(*CELL_KEY, "case_count"))
    conditions = cells.select("condition_name").distinct()
    grid = zero_fill_cells(
        cells, read_populated_county_years(spark, data_dir), conditions
    )
    grid = grid.withColumn("rate_100k", per_100k("case_count", "population_total"))
    return compute_mean_rates(
        Store(spark, output_dir).write("zero_filled_grid", grid), conditions
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in incidence for each county and condition."""
    return compute_year_over_year_change(
        read_cells(spark, data_dir), read_populated_county_years(spark, data_dir)
    )
