"""Rates for derived geographies: state rollups, county neighborhoods and harmonized county codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from surveil.functions.codes import extract_state_fips
from surveil.functions.numbers import per_100k
from surveil.operators.graph import resolve_successor_chains
from surveil.operators.nulls import null_safe_join
from surveil.plans.ingest.denominators import (
    join_denominators,
    read_denominators,
    read_populated_county_years,
)
from surveil.plans.ingest.registry import read_cases
from surveil.plans.rates.master import (
    rollup_aggregations,
    select_countable_cases,
    read_cells,
)
from surveil.plans.rates.zero_filled import read_reportable_grid
from surveil.schemas import COUNTY_YEAR_KEY
from surveil.sources.extracts import read_table
from surveil.sources.store import Store


def roll_up(cells: DataFrame, county_populations: DataFrame) -> DataFrame:
    """Compute yearly state and national totals, by condition and overall. Rolled-up columns are null.

    Population is aggregated separately, since summing it over cells would count it once per condition
    and omit counties without cases.
    """
    counties = county_populations.withColumn(
        "state", extract_state_fips(col("county_fips"))
    )
    geo_levels = [["year", "state"], ["year"]]
    grouping_sets = [*geo_levels, *[[*level, "condition_name"] for level in geo_levels]]
    matched_cells = cells.join(counties, COUNTY_YEAR_KEY)
    totals = matched_cells.groupingSets(
        grouping_sets, "year", "state", "condition_name"
    ).agg(*rollup_aggregations())
    populations = counties.groupingSets(geo_levels, "year", "state").agg(
        F.sum("population_total").alias("population")
    )
    joined = null_safe_join(totals, populations, ["year", "state"])
    return joined.withColumn("rate_100k", per_100k("total_cases", "population"))


def build_neighborhoods(counties: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return distinct (``center``, ``county_fips``) pairs linking each county to itself and its listed neighbors."""
    pairs = neighbors.select("county_fips", "neighbor_fips").union(
        counties.select("county_fips", "county_fips")
    )
    return pairs.toDF("center", "county_fips").distinct()


def smooth_over_neighbors(grid: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Pool zero-filled cells by neighborhood into smoothed rates, dropping centers with no cell of their own."""
    pooled = (
        grid.join(neighborhoods, "county_fips")
        .groupBy("center", "year", "condition_name")
        .agg(
            F.max(when(col("center") == col("county_fips"), col("case_count"))).alias(
                "case_count"
            ),
            count("*").alias("n_counties"),
            F.sum("case_count").alias("pooled_cases"),
            F.sum("population_total").alias("pooled_population"),
        )
    )
    centers = pooled.dropna(subset=["case_count"]).withColumnRenamed(
        "center", "county_fips"
    )
    return centers.withColumn(
        "smoothed_rate_100k", per_100k("pooled_cases", "pooled_population")
    )


def resolve_county_codes(changes: DataFrame) -> DataFrame:
    """Map each retired code to its final successor, or to itself if its chain has a cycle (flagged in ``loops``)."""
    return resolve_successor_chains(changes.select("old_fips", "new_fips")).toDF(
        "old_fips", "final_fips", "loops"
    )


def recode_counties(
    cases: DataFrame, code_map: DataFrame, denominators: DataFrame
) -> DataFrame:
    """Compute yearly rates under the current county codes. Cases are aggregated before recoding."""
    counts = (
        select_countable_cases(cases)
        .groupBy(col("county_fips").alias("old_fips"), "year")
        .count()
    )
    current_code = coalesce("final_fips", "old_fips")
    recoded = counts.join(code_map, "old_fips", "left").withColumn(
        "county_fips", current_code
    )
    n_recoded = when(col("county_fips") != col("old_fips"), col("count")).otherwise(0)
    totals = recoded.groupBy(*COUNTY_YEAR_KEY).agg(
        F.sum("count").alias("total_cases"), F.sum(n_recoded).alias("recoded_cases")
    )
    return join_denominators(totals, denominators).withColumn(
        "rate_100k", per_100k("total_cases", "population_total")
    )


def incidence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly incidence to state and national level, by condition and overall."""
    return roll_up(
        read_cells(spark, data_dir), read_populated_county_years(spark, data_dir)
    )


def neighbor_smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each county with its neighbors to stabilize rates based on small case counts."""
    neighborhoods = build_neighborhoods(
        read_populated_county_years(spark, data_dir),
        read_table(spark, data_dir, "county_neighbors"),
    )
    return smooth_over_neighbors(read_reportable_grid(spark, data_dir), neighborhoods)


def harmonized_county_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap cases from retired county codes to current ones and compute yearly rates."""
    code_map = resolve_county_codes(read_table(spark, data_dir, "county_code_changes"))
    stored = Store(spark, output_dir).write("county_code_map", code_map)
    return recode_counties(
        read_cases(spark, data_dir), stored, read_denominators(spark, data_dir)
    )
