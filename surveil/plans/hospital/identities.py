"""Patient identity resolution from merge notices that link two medical record numbers (MRNs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from surveil.functions.codes import is_valid_mrn
from surveil.operators.graph import connected_components
from surveil.operators.nulls import nullify_missing_tokens
from surveil.operators.skew import Lookup
from surveil.plans.hospital.episodes import flag_readmissions, select_valid_stays
from surveil.plans.ingest.discharges import read_stays
from surveil.sources.extracts import read_table
from surveil.sources.scratch import checkpoint
from surveil.vocabulary import MISSING_TOKENS, PLACEHOLDER_MRN

NOTICE_MRN_COLUMNS = ["mrn", "other_mrn"]


def _extract_mrn_links(notices_df: DataFrame) -> DataFrame:
    """Return the MRN pair of each merge notice, with missing and placeholder MRNs set to null."""
    return nullify_missing_tokens(
        notices_df.select(*NOTICE_MRN_COLUMNS),
        NOTICE_MRN_COLUMNS,
        [*MISSING_TOKENS, PLACEHOLDER_MRN],
    )


def resolve_identities(stays_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Return one row per MRN with the resolved person's lowest MRN, MRN count and stay count."""
    links_df = _extract_mrn_links(notices_df)
    occurrences_df = stays_df.select("mrn", lit(1).alias("n_stays")).union(
        links_df.select(explode(array("*")), lit(0))
    )
    counts_df = (
        occurrences_df.filter(is_valid_mrn(col("mrn")))
        .groupBy("mrn")
        .agg(F.sum("n_stays").alias("n_stays"))
    )
    mrns_df = checkpoint(
        counts_df.join(
            connected_components(links_df).withColumnRenamed("node", "mrn"),
            "mrn",
            "left",
        )
    )
    persons_df = (
        mrns_df.dropna(subset=["component"])
        .groupBy("component")
        .agg(
            F.min("mrn").alias("person_mrn"),
            count("*").alias("n_numbers"),
            F.sum("n_stays").alias("person_stays"),
        )
    )
    unlinked_defaults = {
        "person_mrn": col("mrn"),
        "n_numbers": lit(1),
        "person_stays": col("n_stays"),
    }
    resolved_df = Lookup(persons_df, ["component"]).join(mrns_df, spread_by="mrn")
    return resolved_df.select(
        "mrn",
        *[
            coalesce(name, default).alias(name)
            for name, default in unlinked_defaults.items()
        ]
    )


def readmissions_by_person(stays_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Count stays followed by a readmission per discharge year, both by MRN and by resolved person."""
    valid_df = checkpoint(select_valid_stays(stays_df, "row_no"))
    person_lookup = Lookup(
        connected_components(_extract_mrn_links(notices_df)), ["node"]
    ).renamed(node="mrn")
    person_key = coalesce("component", "mrn").alias("mrn")
    # A person can have arbitrarily many MRNs, so aggregate their stays to distinct date pairs before sorting.
    merged_df = (
        person_lookup.join(valid_df, spread_by="row_no")
        .groupBy(person_key, "admit_date", "discharge_date")
        .count()
    )

    year = F.year("discharge_date").alias("year")
    by_mrn_df = (
        flag_readmissions(valid_df)
        .groupBy(year)
        .agg(
            count("*").alias("n_stays"),
            count_if("readmitted").alias("readmitted_by_number"),
        )
    )
    n_readmitted = F.sum(when(col("readmitted"), col("count")).otherwise(0)).alias(
        "readmitted_by_person"
    )
    return by_mrn_df.join(
        flag_readmissions(merged_df, "count").groupBy(year).agg(n_readmitted), "year"
    )


def person_readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person-level 30-day readmissions, showing how many are missed without identity resolution."""
    return readmissions_by_person(
        read_stays(spark, data_dir), read_table(spark, data_dir, "mrn_merges")
    )


def resolve_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the MRNs linked by merge notices, so that each person and their stays are counted once."""
    return resolve_identities(
        read_stays(spark, data_dir), read_table(spark, data_dir, "mrn_merges")
    )
