"""Clean the case registry. Cleaning is row-level and keeps every report, so it requires no shuffle."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, equal_null, isnull, month, year

from surveil.functions.codes import restrict_to_allowed, area_code, fips_valid
from surveil.functions.dates import parse_mixed_date
from surveil.functions.flags import keyword_flags, null_flag, present_flag, yes_no
from surveil.functions.numbers import to_number
from surveil.functions.text import empty_to_null, strip, title_case
from surveil.operators.dedupe import keep_first
from surveil.operators.nulls import nullify_missing_tokens
from surveil.operators.quality import Check, quality_report
from surveil.plans.ingest.loading import load_clean_table
from surveil.schemas import CLEAN_CASES_SCHEMA, REGISTRY_FIELDS
from surveil.sources.audit import Run, StageLog
from surveil.sources.extracts import read_table, read_materialized_table
from surveil.sources.store import Store
from surveil.vocabulary import CONDITION_KEYWORDS, REGISTRY_DATASET, SEXES

FLAGGED_COLUMNS = (
    "row_no",
    "case_id",
    "report_date_dt",
    "report_year",
    "report_month",
    "date_parse_error",
    "county_fips",
    "fips_valid",
    "condition_clean",
    *CONDITION_KEYWORDS,
)


def clean_condition(name: Column) -> Column:
    return title_case(empty_to_null(strip(name)))


# Maps each raw coded field to its output column name and cleaning function.
CODED_FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "patient_sex": ("sex", lambda code: restrict_to_allowed(code, SEXES)),
    "condition_name": ("condition_name", clean_condition),
    "county_fips": ("county_fips", area_code),
    "hospitalized": ("hospitalized_bin", yes_no),
    "died": ("died_bin", yes_no),
}


def read_reports(
    spark: SparkSession, data_dir: str, log: StageLog | None = None
) -> DataFrame:
    """Read the raw registry and convert missing-value tokens to null, as this module's transformations expect."""
    return nullify_missing_tokens(
        read_table(spark, data_dir, "disease_registry", log), REGISTRY_FIELDS
    )


def standardize_reports(reports: DataFrame) -> DataFrame:
    """Derive the cleaned columns, preserving other columns and the raw date string as ``report_date_sent``."""
    parsed = reports.withColumnRenamed("report_date", "report_date_sent").withColumns(
        {
            "report_date": parse_mixed_date(col("report_date_sent")),
            "patient_age": to_number(col("patient_age")),
            "is_outbreak_case": present_flag(col("outbreak_id")),
            **{
                clean_col: clean_fn(col(raw_col))
                for raw_col, (clean_col, clean_fn) in CODED_FIELDS.items()
            },
        }
    )
    return parsed.withColumns(
        {
            "report_year": year("report_date"),
            "age_missing": null_flag(col("patient_age")),
        }
    )


def clean_registry(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the cleaned cases table, with one row per report."""
    return standardize_reports(reports).selectExpr(
        *CLEAN_CASES_SCHEMA.names, *extra_columns
    )


def _read_stored_cases(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return read_materialized_table(
        spark, data_dir, "disease_registry", "registry_clean", CLEAN_CASES_SCHEMA
    )


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned cases from ``data_dir``. Column pruning limits reading and cleaning to the columns a job uses."""
    stored = _read_stored_cases(spark, data_dir)
    return clean_registry(read_reports(spark, data_dir)) if stored is None else stored


def read_cases_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned cases with ``received_at``, which is only available in the raw extract."""
    return clean_registry(read_reports(spark, data_dir), "received_at")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the first report per ``case_id`` and drop null IDs. Accepts raw or cleaned reports."""
    return keep_first(reports.dropna(subset=["case_id"]), ["case_id"], ["row_no"])


def read_deduplicated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned cases, deduplicated by ``case_id``."""
    stored = _read_stored_cases(spark, data_dir)
    return (
        clean_registry(deduplicate_reports(read_reports(spark, data_dir)))
        if stored is None
        else deduplicate_reports(stored)
    )


def flag_reports(reports: DataFrame) -> DataFrame:
    """Add validity flags and condition indicators without correcting invalid values or padding county codes."""
    parsed = reports.withColumns(
        {
            "report_date_dt": parse_mixed_date(col("report_date")),
            "county_fips": strip(col("county_fips")),
            "condition_clean": clean_condition(col("condition_name")),
            **keyword_flags(col("condition_name"), CONDITION_KEYWORDS),
        }
    )
    return parsed.withColumns(
        {
            "report_year": year("report_date_dt"),
            "report_month": month("report_date_dt"),
            "date_parse_error": null_flag(col("report_date_dt")),
            "fips_valid": fips_valid(col("county_fips")),
        }
    )


def registry_error_counts() -> dict[str, Column]:
    """Return aggregate expressions that count each type of data quality error in standardized reports."""
    return {
        "n_bad_dates": count_if(isnull("report_date")),
        "n_slash_dates": count_if(col("report_date_sent").contains("/")),
        "n_missing_age": count_if(isnull("patient_age")),
        "n_invalid_sex": count_if(~equal_null("sex", "patient_sex")),
    }


def registry_checks() -> list[Check]:
    error_counts = registry_error_counts()
    return [
        Check("Unparseable report_date", "Set to NULL", error_counts["n_bad_dates"]),
        Check(
            "Non-ISO date formats (MM/DD/YYYY)",
            "Parsed and converted to ISO 8601",
            error_counts["n_slash_dates"],
        ),
        Check(
            "Missing patient_age",
            "Retained as NULL; flagged",
            error_counts["n_missing_age"],
        ),
        Check(
            "Invalid sex values",
            "Set to Unknown",
            error_counts["n_invalid_sex"],
            when_clean=("Sex values", "All valid — no action"),
        ),
    ]


def registry_findings(reports: DataFrame) -> DataFrame:
    """Build the data quality report without writing the cases."""
    return quality_report(
        standardize_reports(reports), REGISTRY_DATASET, registry_checks()
    )


def registry_stage(run: Run, data_dir: str) -> DataFrame:
    """Write the cleaned cases, quality report and audit counts in a single pass over the extract."""
    counts = {
        "raw_rows": count("*"),
        "dates_parsed": count("report_date"),
        "clean_rows": count("*"),
    }
    with run.stage("registry") as log:
        cases = standardize_reports(read_reports(run.store.spark, data_dir, log))
        return load_clean_table(
            run,
            log,
            cases,
            CLEAN_CASES_SCHEMA.names,
            counts,
            REGISTRY_DATASET,
            registry_checks(),
        )


def ingest_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean the case registry: parse its three date formats and standardize counties, conditions and outcomes."""
    return registry_stage(Run.open(spark, output_dir, run_time), data_dir)


def ingest_registry_flagged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registry with date and county validity flags, the report month and condition indicators."""
    stored = Store(spark, output_dir).write(
        "registry_flagged", flag_reports(read_reports(spark, data_dir))
    )
    return stored.selectExpr(*FLAGGED_COLUMNS)


def export_clean_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned registry as CSV partitioned by year, and return the data read back from the export."""
    return Store(spark, output_dir).write_csv(
        "registry_export", read_cases(spark, data_dir), ["report_year"]
    )
