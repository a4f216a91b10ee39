"""Reconstruct stage runs and their data quality findings from append-only text logs.

Each line belongs to the most recent ``START``. Log sizes can be heavily skewed, so lines are assigned
to runs in blocks (see ``operators.ordered``) rather than with a window over the whole log.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    translate,
    try_multiply,
    when,
)

from surveil.operators.nulls import drop_null_keys
from surveil.operators.ordered import balanced_block_size, previous_value, trailing_sums
from surveil.operators.skew import Lookup
from surveil.schemas import LONG, TIME
from surveil.sources.extracts import read_table
from surveil.sources.scratch import checkpoint

RUN_KEY = ["log_name", "start_line"]
BASELINE_RUNS = 10
DRIFT_FACTOR = 2

# Patterns for log entries and for the messages that contain row counts.
_ENTRY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} +([A-Z]+) +"
_TIMESTAMP_LENGTH = len("2021-03-09 02:10:05,120")
_ROWS_LOADED_PATTERN = r"\ALoaded ([0-9,]+) raw rows"
_FINDING_PATTERN = r"(?s)\ADQ \| (.*): ([0-9]+) rows → "


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse lines with a valid timestamp and log level into ``logged_at``, ``level`` and ``message``."""
    text = col("line_text")
    parsed_cols = {
        "logged_at": translate(
            substring(text, 1, _TIMESTAMP_LENGTH), ",", "."
        ).try_cast(TIME),
        "level": regexp_extract(text, _ENTRY_PATTERN, 1),
        "message": regexp_replace(text, _ENTRY_PATTERN, ""),
    }
    return drop_null_keys(
        lines.filter(text.rlike(_ENTRY_PATTERN)).withColumns(parsed_cols),
        list(parsed_cols),
        "log_name",
        "line_no",
    )


def _message_after_prefix(prefix: str) -> Column:
    message = col("message")
    return when(message.startswith(prefix), substr(message, lit(len(prefix) + 1)))


def assign_entries_to_runs(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign entries to runs. A run spans from a ``START`` to its ``END``, or up to the next ``START`` if it has none.

    Each entry gets its run's ``start_line``, ``stage`` and ``end_line``; a ``START`` also gets ``previous_start``.
    """
    stage = _message_after_prefix("START: ")
    start_marker = when(
        stage.isNotNull(),
        struct(col("line_no").alias("start_line"), stage.alias("stage")),
    )
    marked = entries.withColumn("opened", start_marker)
    with_previous_start = previous_value(
        marked, ["log_name"], "line_no", "opened", "open", block_size
    )
    current_run = coalesce("opened", "open")
    assigned = checkpoint(
        with_previous_start.filter(current_run.isNotNull()).select(
            *entries.columns,
            current_run.start_line.alias("start_line"),
            current_run.stage.alias("stage"),
            when(isnotnull("opened"), col("open.start_line")).alias("previous_start"),
        )
    )
    end_lines = (
        assigned.filter(_message_after_prefix("END: ") == col("stage"))
        .groupBy(*RUN_KEY)
        .agg(F.min("line_no").alias("end_line"))
    )
    return (
        Lookup(end_lines, RUN_KEY)
        .join(assigned, spread_by="line_no")
        .filter("end_line IS NULL OR line_no <= end_line")
    )


def _rows_loaded() -> Column:
    count_text = replace(regexp_extract("message", _ROWS_LOADED_PATTERN, 1), lit(","))
    return (
        min_by(count_text, when(count_text != "", col("line_no")))
        .try_cast(LONG)
        .alias("rows_loaded")
    )


def summarize_runs(run_entries: DataFrame) -> DataFrame:
    def timestamp_at(line_col: str) -> Column:
        return F.max(when(col("line_no") == col(line_col), col("logged_at")))

    # Subtract directly, because timestamp_diff would convert the timestamps using the session time zone.
    duration_seconds = (timestamp_at("end_line") - timestamp_at("start_line")).cast(
        "decimal(18,3)"
    )
    runs = run_entries.groupBy(*RUN_KEY, "stage").agg(
        timestamp_at("start_line").alias("started_at"),
        timestamp_at("end_line").isNotNull().alias("completed"),
        (duration_seconds * 1000).cast(LONG).alias("duration_ms"),
        _rows_loaded(),
        count_if(col("level").isin("WARNING", "ERROR")).alias("n_problems"),
        F.max("previous_start").alias("previous_start"),
    )
    failed_runs = run_entries.filter(
        "line_no = start_line AND end_line IS NULL"
    ).select(
        "log_name",
        col("start_line").alias("previous_start"),
        lit(True).alias("after_failure"),
    )
    joined = runs.join(failed_runs, ["log_name", "previous_start"], "left")
    return joined.fillna(False, ["after_failure"]).drop("previous_start")


def extract_quality_findings(run_entries: DataFrame) -> DataFrame:
    """Extract quality findings (``check``, ``n_affected``, ``rows_loaded``) from runs that loaded at least one row."""
    row_counts = Lookup(
        run_entries.groupBy(*RUN_KEY).agg(_rows_loaded()).filter("rows_loaded > 0"),
        RUN_KEY,
    )
    findings = run_entries.filter(col("message").rlike(_FINDING_PATTERN)).select(
        *RUN_KEY,
        "line_no",
        "stage",
        regexp_extract("message", _FINDING_PATTERN, 1).alias("check"),
        regexp_extract("message", _FINDING_PATTERN, 2)
        .try_cast(LONG)
        .alias("n_affected"),
    )
    return row_counts.join(findings, spread_by="line_no", how="inner")


def flag_drift(findings: DataFrame, block_size: int) -> DataFrame:
    """Flag drift by comparing each finding's share of affected rows with the check's pooled share in previous runs."""
    n_affected, n_loaded = (
        col(name).cast("decimal(19,0)") for name in ("n_affected", "rows_loaded")
    )
    sum_cols = {"affected_before": n_affected, "loaded_before": n_loaded}
    with_baseline = trailing_sums(
        findings,
        ["log_name", "stage", "check"],
        "line_no",
        sum_cols,
        BASELINE_RUNS,
        block_size,
    )
    # Cross-multiply the counts to avoid rounding error, so a share of exactly twice the baseline isn't flagged.
    has_drifted = try_multiply(n_affected, "loaded_before") > try_multiply(
        DRIFT_FACTOR * n_loaded, "affected_before"
    )
    return with_baseline.select(
        "log_name",
        "line_no",
        "stage",
        "check",
        "n_affected",
        (col("n_affected") / col("rows_loaded")).alias("share"),
        (col("affected_before").cast("double") / col("loaded_before")).alias(
            "baseline_share"
        ),
        coalesce(has_drifted, lit(False)).alias("drifted"),
    )


def audit_stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct stage runs from text logs, flagging incomplete runs and runs that directly followed one."""
    lines = read_table(spark, data_dir, "run_log_lines")
    return summarize_runs(
        assign_entries_to_runs(
            parse_entries(lines), balanced_block_size(lines, "line_no")
        )
    )


def audit_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged quality findings whose share of affected rows is more than twice that of the previous ten runs."""
    lines = read_table(spark, data_dir, "run_log_lines")
    block_size = balanced_block_size(lines, "line_no")
    return flag_drift(
        extract_quality_findings(
            assign_entries_to_runs(parse_entries(lines), block_size)
        ),
        block_size,
    )
