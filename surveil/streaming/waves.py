"""Incrementally sessionize each outbreak's reports into waves, allowing for out-of-order arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from surveil.operators.intervals import with_spell_start
from surveil.operators.nulls import drop_null_keys
from surveil.plans.ingest.registry import clean_registry
from surveil.schemas import DATE, LONG, TEXT, schema_of
from surveil.sources.batches import DELETED_COLUMN, KeyedTable
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store
from surveil.streaming.feeds import (
    create_foreach_batch_writer,
    read_report_stream,
    run_until_caught_up,
)

# A wave ends after more than this many days without a report.
WAVE_GAP_DAYS = 14

WAVES_SCHEMA = schema_of(
    outbreak_id=TEXT,
    first_date=DATE,
    last_date=DATE,
    n_reports=LONG,
    n_hospitalized=LONG,
)
WAVE_KEY = ["outbreak_id", "first_date"]


def aggregate_daily_waves(cases_df: DataFrame) -> DataFrame:
    """Aggregate reports into single-day waves, limiting even the largest outbreak to one row per day."""
    valid_df = drop_null_keys(
        cases_df.dropna(subset=["outbreak_id"]),
        ["outbreak_id", "report_date"],
        "hospitalized_bin",
    )
    grouped_by_day = valid_df.groupBy("outbreak_id", "report_date")
    counts_df = grouped_by_day.agg(
        F.max("report_date"), count("*"), count_if(col("hospitalized_bin") == 1)
    )
    return counts_df.toDF(*WAVES_SCHEMA.names)


def compute_wave_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge stored and incoming waves, returning upserts plus deletes for stored waves merged into an earlier one."""
    intervals_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        incoming_df.withColumn("is_stored", lit(False))
    )
    sessionized_df = with_spell_start(
        intervals_df, ["outbreak_id"], "first_date", "last_date", max_gap=WAVE_GAP_DAYS
    )
    merged_waves = sessionized_df.groupBy("outbreak_id", "spell_start")
    merged_waves = merged_waves.agg(
        F.max("last_date"), F.sum("n_reports"), F.sum("n_hospitalized")
    ).toDF(*WAVES_SCHEMA.names)
    superseded_df = sessionized_df.filter(
        "is_stored AND first_date != spell_start"
    ).select(*WAVES_SCHEMA.names)
    return merged_waves.withColumn(DELETED_COLUMN, lit(False)).union(
        superseded_df.withColumn(DELETED_COLUMN, lit(True))
    )


def stream_outbreak_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each outbreak's waves as reports arrive. A late report can extend a wave or merge two waves."""
    store = Store(spark, output_dir)
    waves_table = KeyedTable(
        store, "outbreak_waves", WAVES_SCHEMA, WAVE_KEY, xxhash64("outbreak_id")
    )

    def upsert_batch(reports_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(aggregate_daily_waves(clean_registry(reports_df)))
        waves_table.upsert(
            compute_wave_changes(
                waves_table.matching(incoming_df, ["outbreak_id"]), incoming_df
            ),
            batch_id,
        )

    run_until_caught_up(
        create_foreach_batch_writer(
            read_report_stream(store, data_dir), store, waves_table.name, upsert_batch
        )
    )
    return waves_table.read()
