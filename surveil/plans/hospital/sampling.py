"""Stratified sampling of stays for chart review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from surveil.operators.dedupe import top_per_group
from surveil.operators.nulls import drop_null_keys
from surveil.plans.ingest.discharges import read_stays

STRATUM = ["facility_id", "year"]


def stratified_sample(
    stays_df: DataFrame, n_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample stays without replacement from each facility and year; a stratum's weights sum to its size.

    The stays with the lowest seeded hash of their row number are selected, so the sample is deterministic
    regardless of input order, partitioning and task retries.
    """
    eligible_df = drop_null_keys(
        stays_df.withColumnRenamed("admit_year", "year"), STRATUM, "row_no", "mrn"
    )
    sample_df = top_per_group(
        eligible_df,
        STRATUM,
        [xxhash64(lit(seed), "row_no"), "row_no"],
        n_per_stratum,
        "draw",
    )
    sizes_df = eligible_df.groupBy(*STRATUM).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(n_per_stratum))
    return sample_df.join(sizes_df, STRATUM).select(
        "row_no", "mrn", *STRATUM, "stratum_size", weight.alias("weight")
    )


def chart_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of five stays per facility and year for chart review, with sampling weights."""
    return stratified_sample(read_stays(spark, data_dir), seed=seed)
