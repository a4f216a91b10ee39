"""Record-level lists for manual review: resubmitted bills, length-of-stay mismatches and duplicate cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from surveil.operators.dedupe import flag_duplicates
from surveil.operators.nulls import prevent_filter_pushdown, drop_null_keys
from surveil.operators.skew import Lookup
from surveil.plans.ingest.discharges import (
    BILL_KEY,
    los_mismatch,
    read_bills,
    read_stays,
)
from surveil.plans.ingest.registry import read_deduplicated_cases
from surveil.schemas import DISCHARGE_FIELDS
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store

COMPARED_FIELDS = [name for name in DISCHARGE_FIELDS if name not in BILL_KEY]
DUPLICATE_MATCH_COLUMNS = [
    "condition_name",
    "county_fips",
    "report_date",
    "sex",
    "patient_age",
]


def find_conflicting_fields(bills: DataFrame) -> DataFrame:
    """Return one row for each field in which a resubmitted bill differs from the stay's first bill.

    Duplicates are detected from the key columns alone, and each is joined only to the first bill of its stay.
    """
    flagged = flag_duplicates(bills, BILL_KEY, "row_no").filter("n_copies > 1")
    resubmitted = checkpoint(flagged.select("row_no", "kept_row_no", *COMPARED_FIELDS))
    originals = resubmitted.filter("row_no = kept_row_no").select(
        "kept_row_no", struct(*COMPARED_FIELDS).alias("kept")
    )
    duplicates = Lookup(originals, ["kept_row_no"]).join(
        resubmitted.filter("row_no != kept_row_no"), spread_by="row_no"
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            "kept_row_no",
            col(f"kept.{name}").alias("kept_value"),
            col(name).alias("dropped_value"),
        )
        for name in COMPARED_FIELDS
    ]
    return duplicates.select("row_no", inline(array(*comparisons))).filter(
        "NOT kept_value <=> dropped_value"
    )


def find_los_mismatches(stays: DataFrame) -> DataFrame:
    projected = stays.select(
        "row_no",
        "mrn",
        "facility_id",
        "admit_date",
        "discharge_date",
        "los_days_recorded",
        "los_days_calculated",
    )
    difference = col("los_days_recorded") - col("los_days_calculated")
    return (
        prevent_filter_pushdown(projected)
        .filter(los_mismatch())
        .withColumn("difference_days", difference)
    )


def find_potential_duplicate_cases(cases: DataFrame) -> DataFrame:
    """Return cases matching an earlier case on all ``DUPLICATE_MATCH_COLUMNS``, with the first match's row number."""
    complete_cases = checkpoint(
        drop_null_keys(cases, DUPLICATE_MATCH_COLUMNS, "row_no", "case_id")
    )
    flagged = flag_duplicates(complete_cases, DUPLICATE_MATCH_COLUMNS, "row_no")
    return flagged.filter("is_duplicate = 1").selectExpr(
        "row_no",
        "case_id",
        *DUPLICATE_MATCH_COLUMNS,
        "kept_row_no AS first_row_no",
        "n_copies AS n_alike",
    )


def flag_duplicate_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag resubmitted bills instead of dropping them, and link each to the retained bill."""
    flagged = flag_duplicates(
        read_bills(spark, data_dir).select("row_no", *BILL_KEY), BILL_KEY, "row_no"
    )
    return flagged.select(
        "row_no", *BILL_KEY, "is_duplicate", "kept_row_no", "n_copies"
    )


def resubmission_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values lost when deduplication keeps only the first bill of each stay."""
    return find_conflicting_fields(read_bills(spark, data_dir))


def los_mismatch_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List stays whose recorded length of stay is inconsistent with their admission and discharge dates."""
    return Store(spark, output_dir).write(
        "los_mismatch_review", find_los_mismatches(read_stays(spark, data_dir))
    )


def suspected_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List potential duplicate cases reported under different IDs, which would inflate incidence."""
    return find_potential_duplicate_cases(read_deduplicated_cases(spark, data_dir))
