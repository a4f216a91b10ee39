"""Validate the cleaned tables against the data dictionary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from surveil.functions.codes import fips_valid
from surveil.operators.code_table import CodeTable
from surveil.operators.dedupe import flag_duplicates
from surveil.plans.ingest.discharges import read_stays
from surveil.plans.ingest.registry import read_cases
from surveil.plans.quality.profiles import union_datasets
from surveil.sources.extracts import read_table
from surveil.sources.store import Store
from surveil.vocabulary import AGE_RANGE


def _violated_rules(rules: dict[str, Column]) -> Column:
    """Return an array of violated rule names. A condition that evaluates to null is not a violation."""
    names = array(
        *[when(is_violated, name).otherwise("") for name, is_violated in rules.items()]
    )
    return array_remove(names, "").alias("rules")


def validate_stays(stays: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the rules each stay violates."""
    rules = {
        "key_missing": isnull("mrn") | isnull("admit_date"),
        "discharge_before_admission": col("los_days_calculated") < 0,
        "los_below_one": col("los_days_recorded") < 1,
        "county_invalid": fips_valid(col("county_fips")) == 0,
    }
    return stays.select("*", _violated_rules(rules))


def validate_cases(cases: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the rules each report violates. The crosswalk must have one row per code."""
    code_lookup = CodeTable(crosswalk.select("icd10_code", "condition_name"))
    name_lookup = CodeTable(crosswalk.select("condition_name", lit(True)).distinct())
    enriched = code_lookup.translate(
        flag_duplicates(cases, ["case_id"], "row_no"),
        col("icd10_code"),
        "coded_condition",
    )
    enriched = name_lookup.translate(enriched, col("condition_name"), "is_listed")
    rules = {
        "key_missing": isnull("case_id"),
        "case_id_repeated": isnotnull("case_id") & (col("is_duplicate") == 1),
        "age_out_of_range": ~col("patient_age").between(*AGE_RANGE),
        "code_contradicts_condition": col("is_listed")
        & (col("coded_condition") != col("condition_name")),
        "county_invalid": fips_valid(col("county_fips")) == 0,
    }
    return enriched.select(*cases.columns, _violated_rules(rules))


def quarantine_violations(store: Store, name: str, validated: DataFrame) -> DataFrame:
    """Write each row to the ``verdict=quarantined`` or ``verdict=valid`` partition and return one row per violation."""
    verdict = when(size("rules") > 0, "quarantined").otherwise("valid")
    stored = store.write(
        name, validated.withColumn("verdict", verdict), partition_by=["verdict"]
    )
    return stored.filter("verdict = 'quarantined'").select(
        "row_no", explode("rules").alias("rule")
    )


def dictionary_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both cleaned tables against the data dictionary and quarantine invalid rows."""
    store = Store(spark, output_dir)
    stays = validate_stays(read_stays(spark, data_dir))
    cases = validate_cases(
        read_cases(spark, data_dir), read_table(spark, data_dir, "condition_crosswalk")
    )
    return union_datasets(
        quarantine_violations(store, "discharges_validated", stays),
        quarantine_violations(store, "registry_validated", cases),
    )
