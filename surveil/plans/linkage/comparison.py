"""Compare aggregate counts from hospital records and the case registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_divide

from surveil.functions.numbers import per_100k
from surveil.plans.hospital.utilization import select_stays_with_county_year
from surveil.plans.ingest.denominators import join_denominators, read_denominators
from surveil.plans.linkage.conditions import (
    read_listed_conditions,
    read_reportable_stays,
)
from surveil.plans.rates.master import read_cells
from surveil.schemas import CELL_KEY
from surveil.sources.store import Store


def compare_sources(
    reportable_stays: DataFrame,
    cells: DataFrame,
    conditions: DataFrame,
    denominators: DataFrame,
) -> DataFrame:
    """Compare stay and registry case counts by county, year and listed condition. Missing counts default to 0."""
    hospital_counts = (
        select_stays_with_county_year(reportable_stays, "condition_name")
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("hospital_stays"))
    )
    registry_counts = cells.join(conditions, "condition_name", "left_semi").select(
        *CELL_KEY,
        col("case_count").alias("registry_cases"),
        col("hospitalized_n").cast("long").alias("registry_hospitalized"),
    )
    joined = hospital_counts.join(registry_counts, CELL_KEY, "full").fillna(0)
    return join_denominators(joined, denominators).select(
        *joined.columns,
        per_100k("hospital_stays", "population_total").alias("stay_rate_100k"),
        per_100k("registry_cases", "population_total").alias("case_rate_100k"),
        try_divide("hospital_stays", "registry_hospitalized").alias("stay_ratio"),
    )


def source_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare billed hospital stays with reported registry cases by county, year and condition."""
    comparison = compare_sources(
        read_reportable_stays(spark, data_dir),
        read_cells(spark, data_dir),
        read_listed_conditions(spark, data_dir),
        read_denominators(spark, data_dir),
    )
    return Store(spark, output_dir).write("source_comparison", comparison)
