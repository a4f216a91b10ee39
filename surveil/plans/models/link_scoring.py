"""Estimate the probability that a case report and a stay describe the same illness, using clerical review labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, nullif, struct, year

from surveil.functions.codes import diagnosis_key, extract_state_fips
from surveil.functions.numbers import nullify_out_of_range
from surveil.operators.skew import Lookup
from surveil.plans.ingest.discharges import read_bills, standardize_stays
from surveil.plans.ingest.registry import clean_registry, read_reports
from surveil.plans.linkage.conditions import (
    read_crosswalk,
    with_listed_condition,
    with_stay_condition,
)
from surveil.plans.models.classifier import (
    fit_classifier,
    store_model,
    time_split,
    with_probability,
)
from surveil.sources.extracts import read_table
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store
from surveil.vocabulary import AGE_RANGE, UNKNOWN

FEATURES = [
    "lag",
    "age_gap",
    "same_sex",
    "same_county",
    "same_state",
    "same_condition",
    "same_code",
]

# Inclusive upper bin edges for days from admission to report, and for the age difference.
LAG_BIN_EDGES = (-31, -8, -4, -1, 7, 14, 21, 45, 90)
AGE_GAP_BIN_EDGES = (0, 1, 2, 3, 5, 10)


def _bucketize(value: Column, bin_edges: tuple[int, ...]) -> Column:
    return sum((value > edge).cast("int") for edge in bin_edges)


def _build_comparison_lookup(
    records: DataFrame,
    struct_col: str,
    join_key: str,
    condition_col: str,
    date_col: str,
    code_col: str,
) -> Lookup:
    fields = struct(
        col(date_col).alias("date"),
        nullify_out_of_range(col("patient_age"), *AGE_RANGE).alias("age"),
        nullif("sex", lit(UNKNOWN)).alias("sex"),
        col("county_fips").alias("county"),
        col(condition_col).alias("condition"),
        diagnosis_key(col(code_col)).alias("code"),
    )
    return Lookup(
        records.select(col("row_no").alias(join_key), fields.alias(struct_col)),
        [join_key],
    )


def compare_pairs(
    pairs: DataFrame, reports: DataFrame, bills: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Add ``FEATURES`` and ``report_year`` to pairs where both raw rows exist. Only referenced rows are cleaned."""

    def filter_referenced(raw_df: DataFrame, join_key: str) -> DataFrame:
        return raw_df.join(
            pairs.select(col(join_key).alias("row_no")).distinct(),
            "row_no",
            "left_semi",
        )

    cases = with_listed_condition(
        clean_registry(filter_referenced(reports, "registry_row_no")), crosswalk
    )
    stays = with_stay_condition(
        standardize_stays(filter_referenced(bills, "discharge_row_no")), crosswalk
    )
    joined = pairs
    for lookup in (
        _build_comparison_lookup(
            cases,
            "report",
            "registry_row_no",
            "listed_condition",
            "report_date",
            "icd10_code",
        ),
        _build_comparison_lookup(
            stays,
            "stay",
            "discharge_row_no",
            "condition_name",
            "admit_date",
            "primary_dx_icd10",
        ),
    ):
        joined = lookup.join(joined, spread_by="review_id", how="inner")
    report, stay = col("report"), col("stay")
    features = {
        "lag": _bucketize(datediff(report.date, stay.date), LAG_BIN_EDGES),
        "age_gap": _bucketize(F.abs(report.age - stay.age), AGE_GAP_BIN_EDGES),
        "same_state": extract_state_fips(report.county)
        == extract_state_fips(stay.county),
        **{
            f"same_{field}": report[field] == stay[field]
            for field in ("sex", "county", "condition", "code")
        },
    }
    feature_exprs = [
        coalesce(features[name].cast("string"), lit(UNKNOWN)).alias(name)
        for name in FEATURES
    ]
    return joined.select(
        *pairs.columns, year(report.date).alias("report_year"), *feature_exprs
    )


def score_reviewed_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a match classifier on manually reviewed report-stay pairs, save it and score every pair."""
    pairs = compare_pairs(
        read_table(spark, data_dir, "link_reviews"),
        read_reports(spark, data_dir),
        read_bills(spark, data_dir),
        read_crosswalk(spark, data_dir),
    )
    pairs = checkpoint(
        pairs.withColumn("split", time_split(col("is_match").isin(0, 1), "report_year"))
    )
    model = fit_classifier(pairs.filter("split = 'train'"), FEATURES, "is_match")
    model = store_model(Store(spark, output_dir), "link_model", model)
    return with_probability(pairs, model).select(
        "review_id", "split", "is_match", "probability"
    )
