"""Data quality reports for both extracts, and their history across runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from surveil.functions.numbers import rate_per
from surveil.plans.ingest.discharges import discharge_findings, read_bills
from surveil.plans.ingest.loading import write_quality_report
from surveil.plans.ingest.registry import read_reports, registry_findings
from surveil.sources.audit import Run

QUALITY_HISTORY = "quality_history"
REPORT_COLUMNS = ["dataset", "check", "n_affected", "action"]


def discharge_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Report the number of discharge records affected by each cleaning rule and the action taken."""
    run = Run.open(spark, output_dir, run_time)
    findings = discharge_findings(read_bills(spark, data_dir))
    return write_quality_report(run, "discharges", findings).select(*REPORT_COLUMNS)


def registry_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Report the number of case reports affected by each cleaning rule and the action taken."""
    run = Run.open(spark, output_dir, run_time)
    findings = registry_findings(read_reports(spark, data_dir))
    return write_quality_report(run, "registry", findings).select(*REPORT_COLUMNS)


def combined_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write both sources' findings, with the percentage of rows affected, to a history table partitioned by run."""
    run = Run.open(spark, output_dir, run_time)
    findings = discharge_findings(read_bills(spark, data_dir)).union(
        registry_findings(read_reports(spark, data_dir))
    )
    report = findings.withColumn(
        "pct_affected", rate_per("n_affected", "n_checked", 100)
    )
    return run.store.write(
        f"{QUALITY_HISTORY}/run={run.label}", run.stamp(report)
    ).drop("run_timestamp")
