"""Reconcile registry report counts with the three incidence tables, each of which excludes different reports."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when, zeroifnull

from surveil.functions.codes import fips_valid
from surveil.functions.text import strip
from surveil.plans.ingest.denominators import read_denominators
from surveil.plans.ingest.registry import (
    flag_reports,
    read_reports,
    standardize_reports,
)
from surveil.plans.rates.master import aggregate_dated_reports, aggregate_cells
from surveil.plans.rates.study_period import build_study_cells
from surveil.schemas import CELL_KEY, COUNTY_YEAR_KEY
from surveil.sources.audit import Run
from surveil.vocabulary import STUDY_YEARS

# SQL predicates selecting the reports each table is expected to count.
INCLUSION_FILTERS = {
    "master_incidence": "master_fate IN ('no_rate', 'rated')",
    "master_incidence_all_rows": "master_fate != 'no_date'",
    "study_period_incidence": "study_fate = 'kept'",
}


def _first_matching_label(otherwise: str, **predicates: Column) -> Column:
    return coalesce(
        *[when(predicate, label) for label, predicate in predicates.items()],
        lit(otherwise)
    )


def count_report_dispositions(reports: DataFrame, denominators: DataFrame) -> DataFrame:
    """Count reports by year, condition and their disposition in the master and study tables."""
    cases = standardize_reports(
        reports.withColumn("fips_valid", fips_valid(strip(col("county_fips"))))
    )
    counts = {
        "n_reports": F.count("*"),
        "n_hospitalized": count_if(col("hospitalized_bin") == 1),
        "n_died": count_if(col("died_bin") == 1),
    }
    # Pre-aggregate so that denominators are joined to groups rather than individual reports.
    keys = [*CELL_KEY, "fips_valid", isnull("case_id").alias("no_id")]
    grouped = cases.withColumnRenamed("report_year", "year").groupBy(*keys)
    joined = grouped.agg(*[count.alias(name) for name, count in counts.items()]).join(
        denominators, COUNTY_YEAR_KEY, "left"
    )
    master_disposition = _first_matching_label(
        no_date=isnull("year"),
        no_county=isnull("county_fips"),
        no_condition=isnull("condition_name"),
        no_case_id=col("no_id"),
        no_rate=zeroifnull("population_total") == 0,
        otherwise="rated",
    )
    study_disposition = _first_matching_label(
        no_date=isnull("year"),
        invalid_county=col("fips_valid") == 0,
        outside_period=~col("year").between(*STUDY_YEARS),
        no_denominator=isnull("source_rows"),
        otherwise="kept",
    )
    dispositions = joined.groupBy(
        "year",
        "condition_name",
        master_disposition.alias("master_fate"),
        study_disposition.alias("study_fate"),
    )
    return dispositions.agg(*[F.sum(name).alias(name) for name in counts])


def find_count_discrepancies(
    dispositions: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Return each table, year and condition whose ``published`` count differs from that ``expected`` from dispositions."""
    keys, zero = ["year", "condition_name"], lit(0)
    count_dfs = [
        table.select(lit(name), *keys, "case_count", zero)
        for name, table in tables.items()
    ]
    count_dfs += [
        dispositions.filter(INCLUSION_FILTERS[name]).select(
            lit(name), *keys, zero, "n_reports"
        )
        for name in tables
    ]
    combined = reduce(DataFrame.union, count_dfs).toDF(
        "table_name", *keys, "published", "expected"
    )
    totals = combined.groupBy("table_name", *keys).agg(
        *[F.sum(column).alias(column) for column in ("published", "expected")]
    )
    return totals.filter("published != expected")


def reconcile_published_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Reconcile the three incidence tables against the report dispositions and warn about count discrepancies.

    Tables in the output directory are checked as published; the others are computed using their own rules.
    """
    run = Run.open(spark, output_dir, run_time)
    reports = read_reports(spark, data_dir)
    store = run.store
    denominators = read_denominators(spark, data_dir)
    computed = {
        "master_incidence": aggregate_cells(standardize_reports(reports)),
        "master_incidence_all_rows": aggregate_dated_reports(
            standardize_reports(reports)
        ),
        "study_period_incidence": build_study_cells(
            flag_reports(reports), denominators
        ),
    }
    published = {
        name: store.read(name, cells.schema) if store.has(name) else cells
        for name, cells in computed.items()
    }
    tables = {
        name: cells.withColumnRenamed("condition", "condition_name")
        for name, cells in published.items()
    }
    with run.stage("reconciliation") as log:
        dispositions = store.write(
            "report_fates", count_report_dispositions(reports, denominators)
        )
        discrepancies = store.write(
            "unexplained_differences", find_count_discrepancies(dispositions, tables)
        )
        log.warn_if_any(
            "unexplained_differences",
            discrepancies.count(),
            "totals differ from the reports behind them",
        )
    return dispositions
