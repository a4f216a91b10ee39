"""All four stages as one run that can be stopped and started again.

Every run writes to ``runs/<run time>/`` in the output folder, so it can neither damage nor be mistaken for
an earlier one. A stage is finished once its counts are in the audit log, which is written after its tables.
A restart skips the finished stages and repeats the interrupted one from its beginning.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from surveil.plans.ingest.denominators import store_denominators
from surveil.plans.ingest.discharges import discharge_stage
from surveil.plans.ingest.registry import registry_stage
from surveil.plans.rates.master import build_master, write_master
from surveil.plans.rates.summaries import (
    annual_trend,
    chart_series,
    publish_conditions,
    publish_county_years,
)
from surveil.schemas import CLEAN_CASES_SCHEMA, CONDITION_SUMMARY_SCHEMA, MASTER_SCHEMA
from surveil.sources.audit import Run
from surveil.sources.store import Store


class UnfinishedStageError(RuntimeError):
    """A table was asked for whose stage hasn't finished in that run."""


def rates_stage(run: Run, data_dir: str) -> None:
    with run.stage("rates") as log:
        cases = run.store.read("registry_clean", CLEAN_CASES_SCHEMA)
        denominators = store_denominators(run, log, data_dir)
        master = write_master(
            run, log, "master_incidence", build_master(cases, denominators)
        )
        log.count(county_years=publish_county_years(run.store, master).count())
        log.count(conditions=publish_conditions(run.store, master).count())


def summaries_stage(run: Run, data_dir: str) -> None:
    with run.stage("summaries") as log:
        bars = chart_series(
            run.store.read_csv("condition_summary", CONDITION_SUMMARY_SCHEMA)
        )
        trend = annual_trend(run.store.read("master_incidence", MASTER_SCHEMA))
        log.count(chart_rows=run.store.write("chart_series", bars).count())
        log.count(trend_rows=run.store.write("annual_trend", trend).count())


# The stages in order, each with the tables it writes.
STAGES = {
    "discharges": (discharge_stage, ["discharges_clean", "discharges_quality"]),
    "registry": (registry_stage, ["registry_clean", "registry_quality"]),
    "rates": (
        rates_stage,
        ["denominators", "master_incidence", "county_year_rates", "condition_summary"],
    ),
    "summaries": (summaries_stage, ["chart_series", "annual_trend"]),
}


def open_full_run(
    spark: SparkSession, output_dir: str | None, run_time: datetime | None
) -> Run:
    run = Run.open(spark, output_dir, run_time)
    return replace(run, store=Store(spark, run.store.path(f"runs/{run.label}")))


def get_published_path(
    spark: SparkSession, output_dir: str, run_time: datetime, table: str
) -> str:
    """Where readers find one of a run's tables. It is refused until the stage that writes it has finished."""
    run = open_full_run(spark, output_dir, run_time)
    stage = {name: stage for stage, (_, tables) in STAGES.items() for name in tables}[
        table
    ]
    if not run.finished(stage):
        raise UnfinishedStageError(
            f"Stage {stage} of the run at {run.time} hasn't finished, so {table} isn't ready"
        )
    return run.store.path(table)


def run_pending_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
) -> Run:
    """Execute the stages that the run hasn't finished yet."""
    run = open_full_run(spark, output_dir, run_time)
    for stage, (execute, _) in STAGES.items():
        if not run.finished(stage):
            execute(run, data_dir)
    return run


def full_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run cleaning, rates and summaries, or resume the run with this time, and return its audited counts."""
    entries = run_pending_stages(spark, data_dir, output_dir, run_time).entries()
    return entries.filter("event = 'count'").select("stage", "metric", "value")
