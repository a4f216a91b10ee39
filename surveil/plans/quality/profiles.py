"""Field profiles before and after cleaning.

Each profile starts from value counts, which are partially aggregated before the shuffle, so a heavily
skewed column adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from surveil.functions.codes import standardize_codes
from surveil.functions.text import strip
from surveil.operators.profile import frequency_table, missing_counts, value_counts
from surveil.plans.ingest.discharges import (
    deduplicate_bills,
    read_bills,
    standardize_leniently,
)
from surveil.plans.ingest.registry import CODED_FIELDS, flag_reports, read_reports
from surveil.schemas import DISCHARGE_FIELDS, REGISTRY_FIELDS
from surveil.sources.extracts import read_table
from surveil.sources.literals import create_literal_df
from surveil.vocabulary import (
    DISCHARGE_DATASET,
    MISSING_TOKENS,
    REGISTRY_DATASET,
    SEX_CODES,
)


def union_datasets(discharges_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Union the discharge and registry results, labeled by a leading ``dataset`` column."""
    labeled_discharges = discharges_df.select(
        lit(DISCHARGE_DATASET).alias("dataset"), "*"
    )
    return labeled_discharges.unionByName(
        registry_df.select(lit(REGISTRY_DATASET).alias("dataset"), "*")
    )


def profile_raw_fields(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return null, missing-token, present and distinct counts and max length per field, even for empty input."""
    counts = value_counts(raw_df, fields)
    zero_counts = create_literal_df(
        raw_df.sparkSession, [(field, None, 0) for field in fields], counts.schema
    )
    value = col("value")
    is_missing_token = value.isin(*MISSING_TOKENS)
    predicates = {
        "n_null": value.isNull(),
        "n_token": is_missing_token,
        "n_present": ~is_missing_token,
    }
    return (
        counts.union(zero_counts)
        .groupBy(col("variable").alias("field"))
        .agg(
            *[
                F.sum(when(predicate, col("frequency")).otherwise(0)).alias(name)
                for name, predicate in predicates.items()
            ],
            count_if(~is_missing_token).alias("n_distinct"),
            F.max(when(~is_missing_token, length(value))).alias("max_length"),
        )
    )


def profile_value_mappings(raw_df: DataFrame, rules: dict) -> DataFrame:
    """Return each raw value with its cleaned value and row count, for the fields in ``{field: rule}``."""
    field, value = col("variable"), col("value")
    clean_value = coalesce(
        *[
            when(field == name, rule(value).cast("string"))
            for name, rule in rules.items()
        ]
    )
    mappings = value_counts(raw_df, list(rules)).select(
        field, value, clean_value, "frequency"
    )
    return mappings.toDF("field", "raw_value", "clean_value", "n_rows")


def _read_lenient_stays_and_flagged_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stays = standardize_leniently(deduplicate_bills(read_bills(spark, data_dir)))
    return stays, flag_reports(read_reports(spark, data_dir))


def qc_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate the cleaned codes and validity flags, including nulls, with percentages and running totals."""
    stays, reports = _read_lenient_stays_and_flagged_reports(spark, data_dir)
    counts = union_datasets(
        value_counts(stays, ["sex", "zip_valid"]),
        value_counts(reports, ["date_parse_error", "fips_valid", "condition_clean"]),
    )
    return frequency_table(counts, ["dataset", "variable"])


def qc_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and missing values for age, report year and report month after cleaning."""
    stays, reports = _read_lenient_stays_and_flagged_reports(spark, data_dir)
    registry_counts = missing_counts(reports, ["report_year", "report_month"])
    return union_datasets(missing_counts(stays, ["patient_age"]), registry_counts)


def missing_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field, distinguishing nulls from missing-value placeholder strings."""
    return union_datasets(
        profile_raw_fields(
            read_table(spark, data_dir, "hospital_discharges"), DISCHARGE_FIELDS
        ),
        profile_raw_fields(
            read_table(spark, data_dir, "disease_registry"), REGISTRY_FIELDS
        ),
    )


def code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw-to-cleaned value mappings of the coded fields, with row counts."""
    discharge_rules = {
        "patient_sex": lambda code: standardize_codes(strip(code), SEX_CODES)
    }
    registry_rules = {field: rule for field, (_, rule) in CODED_FIELDS.items()}
    return union_datasets(
        profile_value_mappings(
            deduplicate_bills(read_bills(spark, data_dir)), discharge_rules
        ),
        profile_value_mappings(read_reports(spark, data_dir), registry_rules),
    )
