"""Longitudinal analysis of patient stays: episodes of care and readmissions.

Both sort each patient's stays once and avoid self-joins. Stays are already deduplicated on medical record
number (MRN) and raw admission date, so a patient's row count is bounded by the number of distinct dates,
even if the extract has millions of bills for one MRN.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    year,
)

from surveil.functions.codes import is_valid_mrn
from surveil.functions.numbers import rate_per
from surveil.operators.intervals import with_spell_start
from surveil.operators.nulls import prevent_filter_pushdown
from surveil.plans.ingest.discharges import read_stays

# An admission up to this many days after a discharge is a transfer; after that it is a readmission.
TRANSFER_DAYS = 1
READMISSION_DAYS = 30

# Sorting by the MRN hash first is faster than comparing MRNs that share a common prefix.
_PATIENT_KEY = ["mrn_hash", "mrn"]


def select_valid_stays(stays_df: DataFrame, *columns: str) -> DataFrame:
    """Select the patient key, dates and given columns of stays with a valid MRN and a non-negative length."""
    valid_mrn_df = stays_df.filter(is_valid_mrn(col("mrn")))
    projected_df = valid_mrn_df.select(
        xxhash64("mrn").alias("mrn_hash"),
        "mrn",
        "admit_date",
        "discharge_date",
        *columns
    )
    return prevent_filter_pushdown(projected_df).filter("discharge_date >= admit_date")


def combine_episodes(stays_df: DataFrame) -> DataFrame:
    valid_df = select_valid_stays(stays_df, "row_no", "facility_id", "primary_dx_icd10")
    spells_df = with_spell_start(
        valid_df, _PATIENT_KEY, "admit_date", "discharge_date", max_gap=TRANSFER_DAYS
    )
    episodes_df = spells_df.groupBy(
        *_PATIENT_KEY, col("spell_start").alias("start_date")
    ).agg(
        F.max("discharge_date").alias("end_date"),
        count("*").alias("n_stays"),
        count_distinct("facility_id").alias("n_facilities"),
        min_by("primary_dx_icd10", struct("admit_date", "row_no")).alias(
            "primary_dx_icd10"
        ),
    )
    return episodes_df.drop("mrn_hash")


def flag_readmissions(
    stays_df: DataFrame, *columns: str, window_days: int = READMISSION_DAYS
) -> DataFrame:
    """Return the ``discharge_date``, the given columns and a ``readmitted`` flag for each valid stay.

    Each stay is exploded into two events: its admission, and a probe on the last day of its transfer window.
    With a patient's events in descending date order, the running minimum admission date at a probe is the
    next admission that isn't a transfer.
    """
    events = array(
        struct(col("admit_date").alias("day"), lit(False).alias("is_probe")),
        struct(
            date_add("discharge_date", TRANSFER_DAYS).alias("day"),
            lit(True).alias("is_probe"),
        ),
    )
    events_df = select_valid_stays(stays_df, *columns).select(
        *_PATIENT_KEY, "discharge_date", *columns, inline(events)
    )
    descending_window = Window.partitionBy(*_PATIENT_KEY).orderBy(
        desc("day"), desc("is_probe")
    )
    next_admission = F.min(when(~col("is_probe"), col("day"))).over(descending_window)
    is_readmitted = coalesce(
        datediff(next_admission, "discharge_date") <= window_days, lit(False)
    )
    probes_df = events_df.withColumn("readmitted", is_readmitted).filter("is_probe")
    return probes_df.select("discharge_date", *columns, "readmitted")


def readmission_rates(stays_df: DataFrame, group_col: str = "facility_id") -> DataFrame:
    grouped = flag_readmissions(stays_df, group_col).groupBy(
        group_col, year("discharge_date").alias("year")
    )
    counts_df = grouped.agg(
        count("*").alias("n_stays"), count_if("readmitted").alias("n_readmitted")
    )
    return counts_df.withColumn(
        "readmission_pct", rate_per("n_readmitted", "n_stays", 100)
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping stays and transfers into episodes, so that an illness is counted once."""
    return combine_episodes(read_stays(spark, data_dir))


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day readmission rates per facility and year, counting readmissions to any hospital."""
    return readmission_rates(read_stays(spark, data_dir))
