"""The final step of every ingestion stage: write the clean table and record its audit metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from surveil.operators.quality import FINDINGS_SCHEMA, Check, aggregate_findings
from surveil.sources.audit import Run, StageLog
from surveil.sources.literals import create_literal_df

YEAR_COLUMNS = ("admit_year", "report_year")


def write_quality_report(run: Run, stage: str, report_df: DataFrame) -> DataFrame:
    """Overwrite ``<stage>_quality`` with the findings, adding the run timestamp."""
    return run.store.write(f"{stage}_quality", run.stamp(report_df))


def load_clean_table(
    run: Run,
    log: StageLog,
    df: DataFrame,
    columns: Sequence[str],
    counts: dict[str, Column],
    dataset: str | None = None,
    checks: Sequence[Check] = (),
) -> DataFrame:
    """Overwrite ``<stage>_clean`` with ``columns`` of ``df``, and record ``counts`` and ``checks`` in the audit log.

    Both are collected as observed metrics during the write, so they need no extra pass and describe exactly
    the rows written. The table is partitioned by its year column, if it has one.
    """
    metrics = (
        {**counts, "findings": aggregate_findings(dataset, checks)}
        if checks
        else counts
    )
    partition_cols = [name for name in columns if name in YEAR_COLUMNS]
    stored_df, metric_values = run.store.write_measured(
        f"{log.stage}_clean", df, metrics, columns, partition_cols
    )
    log.count(**{name: metric_values[name] for name in counts})
    if checks:
        write_quality_report(
            run,
            log.stage,
            create_literal_df(
                run.store.spark, metric_values["findings"], FINDINGS_SCHEMA
            ),
        )
        for _, check_name, n_affected, action, _ in metric_values["findings"]:
            log.record("quality", check_name, n_affected, action)
    return stored_df
