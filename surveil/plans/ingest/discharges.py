"""Cleaning and deduplication of the hospital discharge extract into one row per stay.

A stay is keyed by its raw medical record number (MRN) and admission date. Hospitals resubmit bills, so only
the first bill of each stay is kept. Deduplication is the only shuffle in these jobs; every other rule is
a column expression applied after it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    isnull,
    lit,
    replace,
    unix_date,
    year,
)

from surveil.functions.codes import (
    area_code,
    categorize_by_prefix,
    standardize_codes,
    zip_valid,
)
from surveil.functions.dates import parse_date, parse_mixed_date
from surveil.functions.flags import flag
from surveil.functions.numbers import nullify_out_of_range, to_number, to_whole_number
from surveil.functions.text import strip
from surveil.operators.dedupe import keep_first, keep_first_with_count
from surveil.operators.nulls import nullify_missing_tokens
from surveil.operators.quality import Check, quality_report
from surveil.plans.ingest.loading import load_clean_table
from surveil.schemas import CLEAN_STAYS_SCHEMA, DISCHARGE_FIELDS
from surveil.sources.audit import Run, StageLog
from surveil.sources.batches import week_number
from surveil.sources.extracts import read_table, read_materialized_table
from surveil.vocabulary import (
    AGE_RANGE,
    DISCHARGE_DATASET,
    ICD10_CHAPTERS,
    LENIENT_SEX_CODES,
    SEX_CODES,
    SHORT_ICD10_CHAPTERS,
)

BILL_KEY = ["mrn", "admit_date"]
# The same key after cleaning, which parses admit_date and keeps the raw string in admit_date_sent.
STAY_KEY = ["mrn", "admit_date_sent"]


def read_bills(
    spark: SparkSession, data_dir: str, log: StageLog | None = None
) -> DataFrame:
    """Read the raw extract with missing-value tokens set to null, as this module's transformations expect."""
    return nullify_missing_tokens(
        read_table(spark, data_dir, "hospital_discharges", log), DISCHARGE_FIELDS
    )


def deduplicate_bills(bills_df: DataFrame, sift: bool = False) -> DataFrame:
    return keep_first(bills_df, BILL_KEY, ["row_no"], sift)


def admission_week() -> Column:
    """Return the admission week of a clean stay, used to bucket mutable stay tables."""
    return week_number(unix_date("admit_date"))


def standardize_stays(bills_df: DataFrame, whole_numbers: bool = False) -> DataFrame:
    """Derive the standardized columns for each bill, passing through any other columns.

    ``admit_date_sent``, ``age_sent`` and ``sex_sent`` preserve the reported values for keys and quality checks.
    With ``whole_numbers``, age and length of stay are truncated to integers and the short chapter list is used.
    """
    parse_number = to_whole_number if whole_numbers else to_number
    diagnosis = col("primary_dx_icd10")
    chapter = (
        categorize_by_prefix(
            diagnosis, SHORT_ICD10_CHAPTERS, default="Other", ignore_case=False
        )
        if whole_numbers
        else categorize_by_prefix(diagnosis, ICD10_CHAPTERS)
    )
    parsed_df = bills_df.withColumnRenamed("admit_date", "admit_date_sent").withColumns(
        {
            "admit_date": parse_date(col("admit_date_sent")),
            "discharge_date": parse_date(col("discharge_date")),
            "los_days_recorded": parse_number(col("los_days")),
            "age_sent": parse_number(col("patient_age")),
            "sex_sent": strip(col("patient_sex")),
            "patient_zip": area_code(col("patient_zip")),
            "county_fips": area_code(col("county_fips")),
            "icd10_chapter": chapter,
        }
    )
    age = nullify_out_of_range(col("age_sent"), *AGE_RANGE)
    return parsed_df.withColumns(
        {
            "los_days_calculated": datediff("discharge_date", "admit_date"),
            "admit_year": year("admit_date"),
            "patient_age": age,
            "age_valid": flag(age.isNotNull()),
            "sex": standardize_codes(col("sex_sent"), SEX_CODES),
            "zip_valid": zip_valid(col("patient_zip")),
        }
    )


def clean_discharges(bills_df: DataFrame, whole_numbers: bool = False) -> DataFrame:
    """Deduplicate and standardize bills into the clean stays table."""
    return standardize_stays(deduplicate_bills(bills_df), whole_numbers).selectExpr(
        *CLEAN_STAYS_SCHEMA.names
    )


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean stays from a data directory. Only the columns that a job uses are read and cleaned."""
    stored_df = read_materialized_table(
        spark, data_dir, "hospital_discharges", "discharges_clean", CLEAN_STAYS_SCHEMA
    )
    return (
        clean_discharges(read_bills(spark, data_dir))
        if stored_df is None
        else stored_df
    )


def standardize_leniently(bills_df: DataFrame) -> DataFrame:
    """Apply the lenient rules: case-insensitive sex codes, ZIP codes of any length and three admission date formats."""
    cleaned_df = bills_df.withColumns(
        {
            "patient_age": nullify_out_of_range(
                to_number(col("patient_age")), *AGE_RANGE
            ),
            "patient_sex": standardize_codes(
                strip(col("patient_sex")), LENIENT_SEX_CODES, ignore_case=True
            ),
            "zip_valid": zip_valid(replace("patient_zip", lit(" ")), width=None),
            "admit_date_dt": parse_mixed_date(col("admit_date")),
        }
    )
    return cleaned_df.withColumnRenamed("patient_sex", "sex")


def los_mismatch() -> Column:
    """Check whether a clean stay's recorded and calculated lengths of stay differ; null if either is null."""
    return col("los_days_recorded") != col("los_days_calculated")


def _row_counts() -> dict[str, Column]:
    raw_count = coalesce(F.sum("n_copies"), lit(0))
    clean_count = count("*")
    return {
        "raw_rows": raw_count,
        "duplicates_removed": raw_count - clean_count,
        "clean_rows": clean_count,
    }


def discharge_checks(fixed: bool = False) -> list[Check]:
    """Build the data quality checks for standardized stays with an ``n_copies`` column.

    Date and length-of-stay checks are reported only when they find violations. With ``fixed``, the report always
    has the same five rows: it includes the admission date check and omits discharge date and length of stay.
    """
    counts = _row_counts()

    def build_date_check(date_col: str, only_if_found: bool) -> Check:
        return Check(
            f"Unparseable {date_col}",
            "Set to NULL",
            count_if(isnull(date_col)),
            only_if_found=only_if_found,
        )

    checks = [
        Check(
            "Duplicate MRN + admit_date",
            "Removed; keep first occurrence",
            counts["duplicates_removed"],
            checked=counts["raw_rows"],
        ),
        build_date_check("admit_date", only_if_found=not fixed),
        build_date_check("discharge_date", only_if_found=True),
        Check(
            "LOS mismatch (calculated vs. recorded)",
            "Use calculated LOS; flag for review",
            count_if(los_mismatch()),
            only_if_found=True,
        ),
        Check(
            "Invalid age (< 0 or > 120; includes sentinels 999, -1)",
            "Set to NULL",
            count("age_sent") - count("patient_age"),
        ),
        Check(
            "Non-standard sex codes",
            "Standardized to Male/Female/Unknown via mapping",
            count_if(~equal_null("sex", "sex_sent")),
        ),
        Check(
            "Invalid ZIP codes (00000 or non-numeric)",
            "Flag zip_valid=0; retain original value",
            count_if(col("zip_valid") == 0),
        ),
    ]
    return [check for check in checks if not (fixed and check.only_if_found)]


def discharge_findings(bills_df: DataFrame) -> DataFrame:
    """Return the data quality findings without writing the stays."""
    pruned_df = bills_df.drop("secondary_dx_icd10", "facility_id", "received_at")
    stays_df = standardize_stays(keep_first_with_count(pruned_df, BILL_KEY, "row_no"))
    return quality_report(stays_df, DISCHARGE_DATASET, discharge_checks())


def discharge_stage(run: Run, data_dir: str, whole_numbers: bool = False) -> DataFrame:
    """Write the clean stays and their quality report, and log the row counts, in one pass over the extract."""
    with run.stage(
        "discharges_whole_numbers" if whole_numbers else "discharges"
    ) as log:
        bills_df = read_bills(run.store.spark, data_dir, log).drop("received_at")
        stays_df = standardize_stays(
            keep_first_with_count(bills_df, BILL_KEY, "row_no"), whole_numbers
        )
        checks = discharge_checks(fixed=whole_numbers)
        return load_clean_table(
            run,
            log,
            stays_df,
            CLEAN_STAYS_SCHEMA.names,
            _row_counts(),
            DISCHARGE_DATASET,
            checks,
        )


def ingest_discharges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean the discharge extract into one typed row per stay, dropping resubmitted bills."""
    return discharge_stage(Run.open(spark, output_dir, run_time), data_dir)


def ingest_discharges_whole_numbers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean the discharges with integer ages and lengths of stay and the short list of diagnosis chapters."""
    return discharge_stage(
        Run.open(spark, output_dir, run_time), data_dir, whole_numbers=True
    )


def ingest_discharges_lenient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean the discharges with the lenient rules, which accept more formats and leave most fields as strings."""
    run = Run.open(spark, output_dir, run_time)
    fields = ["sex" if name == "patient_sex" else name for name in DISCHARGE_FIELDS]
    with run.stage("discharges_lenient") as log:
        bills_df = read_bills(spark, data_dir, log).drop("received_at")
        stays_df = standardize_leniently(
            keep_first_with_count(bills_df, BILL_KEY, "row_no")
        )
        return load_clean_table(
            run,
            log,
            stays_df,
            [*fields, "zip_valid", "admit_date_dt", "row_no"],
            _row_counts(),
        )
