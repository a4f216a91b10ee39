"""The master table: cases, outcomes and incidence for each county, year and condition (a cell).

Reports are aggregated to cells before any join. Map-side partial aggregation keeps that single shuffle
small, even when the registry is heavily skewed toward one county.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull

from surveil.functions.numbers import PER_100K, mean_of_rounded, rate_per
from surveil.operators.nulls import drop_null_keys
from surveil.plans.ingest.denominators import join_denominators, read_denominators
from surveil.plans.ingest.registry import read_cases, registry_stage
from surveil.schemas import CELL_KEY, CLEAN_CASES_SCHEMA, COUNTY_YEAR_KEY, MASTER_SCHEMA
from surveil.sources.audit import Run, StageLog
from surveil.sources.extracts import has_extract, read_materialized_table

# The columns of a cleaned report that form the cell key, and the flags summed per cell.
CELL_SOURCE_COLUMNS = ["county_fips", "report_year", "condition_name"]
OUTCOME_FLAGS = ["hospitalized_bin", "died_bin", "is_outbreak_case"]


def select_countable_cases(cases: DataFrame, *columns: str) -> DataFrame:
    """Return the reports included in ``case_count``, with their cell key and the given columns."""
    countable = drop_null_keys(
        cases.dropna(subset=["case_id"]), CELL_SOURCE_COLUMNS, *columns
    )
    return countable.withColumnRenamed("report_year", "year")


def cell_aggregations() -> dict[str, Column]:
    """Return the per-cell aggregations. All are counts, so they are additive across disjoint sets of reports."""
    measures = {"case_count": count("case_id")}
    for outcome in ("hospitalized", "died"):
        measures[f"{outcome}_n"] = count_if(col(f"{outcome}_bin") == 1).cast("double")
        measures[f"{outcome}_unk"] = count_if(isnull(f"{outcome}_bin"))
    return {**measures, "outbreak_cases": F.sum("is_outbreak_case")}


def aggregate_cells(cases: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate reports with a non-null county, year and condition by cell and any extra grouping keys."""
    complete_cases = drop_null_keys(
        cases, CELL_SOURCE_COLUMNS, "case_id", *OUTCOME_FLAGS, *extra_keys
    )
    grouped = complete_cases.withColumnRenamed("report_year", "year").groupBy(
        *CELL_KEY, *extra_keys
    )
    return grouped.agg(
        *[measure.alias(name) for name, measure in cell_aggregations().items()]
    )


def aggregate_dated_reports(cases: DataFrame) -> DataFrame:
    """Aggregate all dated reports, including those without a case ID. A null county or condition forms its own cell."""
    dated = drop_null_keys(
        cases, ["report_year"], *CELL_SOURCE_COLUMNS, *OUTCOME_FLAGS
    ).withColumnRenamed("report_year", "year")
    measures = cell_aggregations()
    sums = [
        measures[name].alias(name)
        for name in ("hospitalized_n", "died_n", "outbreak_cases")
    ]
    return dated.groupBy(*CELL_KEY).agg(count("*").alias("case_count"), *sums)


def with_rates(
    cells: DataFrame, denominators: DataFrame, how: str = "left"
) -> DataFrame:
    """Add population, incidence and outcome percentages. Cases with unknown outcomes count in the denominator."""
    return join_denominators(cells, denominators, how).withColumns(
        {
            "incidence_rate_100k": rate_per(
                "case_count", "population_total", PER_100K, digits=2
            ),
            "hospitalized_pct": rate_per("hospitalized_n", "case_count", 100, digits=1),
            "case_fatality_pct": rate_per("died_n", "case_count", 100, digits=2),
        }
    )


def build_master(
    cases: DataFrame, denominators: DataFrame, how: str = "left"
) -> DataFrame:
    """Build the master table. Cells without a denominator get null rates, or are dropped with ``how="inner"``."""
    return with_rates(aggregate_cells(cases), denominators, how)


def _read_stored_master(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return read_materialized_table(
        spark, data_dir, "disease_registry", "master_incidence", MASTER_SCHEMA
    )


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cells from the registry extract, falling back to the stored master table if there is no extract."""
    stored = _read_stored_master(spark, data_dir)
    return (
        aggregate_cells(read_cases(spark, data_dir))
        if stored is None
        else stored.select(*CELL_KEY, *cell_aggregations())
    )


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored master table, or recompute it if ``data_dir`` contains one of its source extracts."""
    stored = _read_stored_master(spark, data_dir)
    if stored is None or has_extract(spark, data_dir, "population_denominators"):
        return with_rates(
            read_cells(spark, data_dir), read_denominators(spark, data_dir)
        )
    return stored


def rollup_aggregations() -> list[Column]:
    """Return the aggregations shared by all cell rollups."""
    return [
        F.sum("case_count").alias("total_cases"),
        F.sum("hospitalized_n").alias("total_hospitalized"),
        F.sum("died_n").alias("total_deaths"),
    ]


def summarize_county_years(master: DataFrame) -> DataFrame:
    """Aggregate across all conditions for each county and year with cases."""
    cases, hospitalized, deaths = rollup_aggregations()
    population = F.max("population_total").alias("population_total")
    totals = master.groupBy(*COUNTY_YEAR_KEY).agg(
        cases, population, hospitalized, deaths
    )
    return totals.withColumn(
        "all_condition_rate_100k",
        rate_per("total_cases", "population_total", PER_100K, digits=2),
    )


def summarize_conditions(master: DataFrame) -> DataFrame:
    """Compute totals per condition. The mean rate averages the published (rounded) rates of cells with cases."""
    totals = master.groupBy("condition_name").agg(
        *rollup_aggregations(),
        count("*").alias("n_county_years"),
        mean_of_rounded(col("incidence_rate_100k"), digits=2).alias("mean_rate_100k"),
    )
    return totals.withColumns(
        {
            "hospitalization_rate": rate_per(
                "total_hospitalized", "total_cases", 100, digits=1
            ),
            "case_fatality_rate": rate_per(
                "total_deaths", "total_cases", 100, digits=2
            ),
        }
    )


def sort_by_total_cases(
    summary: DataFrame, tiebreak_column: str = "condition_name"
) -> DataFrame:
    return summary.orderBy(desc("total_cases"), tiebreak_column)


def write_master(run: Run, log: StageLog, name: str, master: DataFrame) -> DataFrame:
    """Overwrite a master table, log its row counts and warn about cells without a denominator."""
    metrics = {
        "cells": count("*"),
        "cells_without_denominator": count_if(isnull("population_total")),
    }
    stored, metric_values = run.store.write_measured(
        name, master, metrics, partition_by=["year"]
    )
    log.count(**metric_values)
    warn_unmatched(log, metric_values["cells_without_denominator"])
    return stored


def warn_unmatched(log: StageLog, n_cells: int) -> None:
    log.warn_if_any(
        "cells_without_denominator",
        n_cells,
        "cells have no population and therefore no rate",
    )


def master_incidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the master table of cases, outcomes and incidence per 100,000 by county, year and condition.

    Reads the cleaned registry written by this run, running the registry stage first if it hasn't finished.
    """
    run = Run.open(spark, output_dir, run_time)
    if not (run.finished("registry") and run.store.has("registry_clean")):
        registry_stage(run, data_dir)
    with run.stage("master") as log:
        cases = run.store.read("registry_clean", CLEAN_CASES_SCHEMA)
        denominators = read_denominators(spark, data_dir)
        log.count(registry_rows=cases.count(), denominator_keys=denominators.count())
        return write_master(
            run, log, "master_incidence", build_master(cases, denominators)
        )


def master_incidence_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from only those cells whose county and year are in the population table."""
    return build_master(
        read_cases(spark, data_dir), read_denominators(spark, data_dir), how="inner"
    )


def master_incidence_all_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the master table and its summary from all dated reports, including incomplete ones."""
    run = Run.open(spark, output_dir, run_time)
    with run.stage("master_all_rows") as log:
        master = with_rates(
            aggregate_dated_reports(read_cases(spark, data_dir)),
            read_denominators(spark, data_dir),
        )
        stored = write_master(run, log, "master_incidence_all_rows", master)
        run.store.write_csv(
            "condition_summary_all_rows",
            sort_by_total_cases(summarize_conditions(stored)),
        )
    return stored
