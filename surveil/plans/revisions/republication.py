"""Republish the summaries after the stored master table has been overwritten."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from surveil.plans.rates.master import read_master
from surveil.plans.rates.summaries import (
    annual_trend,
    publish_conditions,
    publish_county_years,
)
from surveil.plans.revisions.restatement import read_corrected_master
from surveil.schemas import CELL_KEY, MASTER_SCHEMA
from surveil.sources.store import Store


def summarize_stored_master(store: Store) -> dict[str, DataFrame]:
    """Recompute and overwrite the store's three summaries, using only its master table."""
    master = store.read("master_incidence", MASTER_SCHEMA)
    return {
        "county_year_rates": publish_county_years(store, master),
        "condition_summary": publish_conditions(store, master),
        "annual_case_trend": store.write("annual_trend", annual_trend(master)),
    }


def unpivot_summary(name: str, summary: DataFrame) -> DataFrame:
    """Unpivot a summary into ``measure`` and ``value`` rows keyed by ``CELL_KEY``, with nulls for missing key columns."""
    measures = [
        col(column).cast("double")
        for column in summary.columns
        if column not in CELL_KEY
    ]
    keys = [
        (
            key
            if key in summary.columns
            else lit(None).cast(MASTER_SCHEMA[key].dataType).alias(key)
        )
        for key in CELL_KEY
    ]
    wide = summary.select(lit(name).alias("summary"), *keys, *measures)
    return wide.unpivot(["summary", *CELL_KEY], None, "measure", "value")


def republish_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the summaries before and after correcting the stored master table, and return both editions."""
    store, editions = Store(spark, output_dir), []
    for edition, read_fn in {
        "first": read_master,
        "corrected": read_corrected_master,
    }.items():
        store.write("master_incidence", read_fn(spark, data_dir), ["year"])
        unpivoted = [
            unpivot_summary(name, summary)
            for name, summary in summarize_stored_master(store).items()
        ]
        archived = store.write(
            f"summary_editions/edition={edition}", reduce(DataFrame.union, unpivoted)
        )
        editions.append(archived.select(lit(edition).alias("edition"), "*"))
    return reduce(DataFrame.union, editions)
