"""Aggregations over all stays that need only small, mergeable state per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from surveil.functions.codes import diagnosis_key, is_valid_mrn
from surveil.functions.text import empty_to_null
from surveil.operators.nulls import drop_null_keys
from surveil.plans.hospital.utilization import select_stays_with_county_year
from surveil.plans.ingest.discharges import read_stays
from surveil.schemas import COUNTY_YEAR_KEY
from surveil.sources.scratch import checkpoint_with_metrics
from surveil.sources.store import Store

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def patient_sketches(stays_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``patients`` per county and year, along with the exact ``n_stays``."""
    valid_df = select_stays_with_county_year(
        stays_df.filter(is_valid_mrn(col("mrn"))), "mrn"
    )
    sketch = hll_sketch_agg("mrn", SKETCH_BITS)
    return valid_df.groupBy(*COUNTY_YEAR_KEY).agg(
        count("*").alias("n_stays"), sketch.alias("patients")
    )


def roll_up_patients(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches over the county and year cube, counting each patient once per group."""
    estimate = hll_sketch_estimate(hll_union_agg("patients"))
    return sketches_df.cube(*COUNTY_YEAR_KEY).agg(
        F.sum("n_stays").alias("n_stays"), estimate.alias("patients_estimate")
    )


def stay_percentiles(
    stays_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    los_col = "los_days_calculated"
    valid_df = drop_null_keys(
        stays_df, [los_col], "icd10_chapter", "admit_year"
    ).filter(col(los_col) >= 0)
    quantiles = percentile_approx(
        los_col, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return valid_df.groupBy("icd10_chapter", col("admit_year").alias("year")).agg(
        count("*").alias("n_stays"),
        *[
            quantiles[index].alias(f"p{percentile}_days")
            for index, percentile in enumerate(percentiles)
        ],
    )


def frequent_diagnosis_pairs(
    stays_df: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Return the diagnosis pairs found in at least ``1 / support_denominator`` of the stays with both codes.

    The counts are exact: pairs are partially aggregated before the shuffle and the code list bounds their
    cardinality, so a sketch would save little.
    """
    code_cols = {
        "primary_code": "primary_dx_icd10",
        "secondary_code": "secondary_dx_icd10",
    }
    codes_df = stays_df.withColumns(
        {
            name: empty_to_null(diagnosis_key(col(source)))
            for name, source in code_cols.items()
        }
    )
    pairs_df = (
        drop_null_keys(codes_df, list(code_cols))
        .groupBy(*code_cols)
        .agg(count("*").alias("stays_estimate"))
    )
    pairs_df, metric_values = checkpoint_with_metrics(
        pairs_df, total=F.sum("stays_estimate")
    )
    return pairs_df.filter(
        col("stays_estimate") * support_denominator >= lit(metric_values["total"])
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients by county and year, and for their roll-ups, from stored mergeable sketches."""
    sketches_df = Store(spark, output_dir).write(
        "patient_sketches", patient_sketches(read_stays(spark, data_dir))
    )
    return roll_up_patients(sketches_df)


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the length of stay per diagnosis chapter and year."""
    return stay_percentiles(read_stays(spark, data_dir))


def approx_frequent_diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary and secondary diagnosis pairs that occur in at least 0.1% of the stays with both codes."""
    return frequent_diagnosis_pairs(read_stays(spark, data_dir))
