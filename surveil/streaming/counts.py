"""Running counts of incoming case reports, persisted to tables.

Each job is a streaming aggregation that upserts the groups changed by each micro-batch. There is no watermark,
because late reports must still be counted. State holds one row per group, never the individual reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from surveil.functions.codes import extract_state_fips
from surveil.operators.skew import SHUFFLE_PARTITIONS, get_shuffle_partitions
from surveil.plans.ingest.denominators import read_denominators
from surveil.plans.ingest.registry import (
    clean_registry,
    registry_error_counts,
    standardize_reports,
)
from surveil.plans.outbreaks.weekly import select_weekly_cases
from surveil.plans.rates.master import build_master
from surveil.schemas import CELL_KEY
from surveil.session import clone_session
from surveil.sources.batches import KeyedTable, week_number
from surveil.sources.store import Store
from surveil.streaming.feeds import (
    create_append_writer,
    create_foreach_batch_writer,
    read_report_stream,
    run_until_caught_up,
)

# Reports are due this many days after the Saturday that ends their week.
DEADLINE_DAYS = 14

# State partition count for new streams. Defaults to the number of shuffle partitions, capped at the limit below.
STATE_PARTITIONS_SETTING = "spark.surveil.stream.statePartitions"
MAX_DEFAULT_STATE_PARTITIONS = 200


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone the session with shuffle partitions set to the configured number of state partitions."""
    default_partitions = min(
        get_shuffle_partitions(spark), MAX_DEFAULT_STATE_PARTITIONS
    )
    return clone_session(
        spark,
        {
            SHUFFLE_PARTITIONS: spark.conf.get(
                STATE_PARTITIONS_SETTING, str(default_partitions)
            )
        },
    )


def _read_reports_for_aggregation(store: Store, data_dir: str) -> DataFrame:
    return read_report_stream(
        Store(_create_streaming_session(store.spark), store.folder), data_dir
    )


def run_streaming_aggregation(
    counts: DataFrame,
    store: Store,
    name: str,
    keys: Sequence[str],
    locality: Column,
    *extra_writers: DataStreamWriter
) -> DataFrame:
    """Upsert a streaming aggregation into the table ``name``, run any extra writers with it, and return the table."""
    table = KeyedTable(store, name, counts.schema, keys, locality)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch:
            # This batch was already applied, but Spark only commits a batch's state if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)

    run_until_caught_up(
        create_foreach_batch_writer(counts, store, name, upsert_batch), *extra_writers
    )
    return table.read()


def stream_master_incidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the master table as case reports arrive, regardless of their report year."""
    store = Store(spark, output_dir)
    master = build_master(
        clean_registry(_read_reports_for_aggregation(store, data_dir)),
        read_denominators(spark, data_dir),
    )
    return run_streaming_aggregation(
        master,
        store,
        "current_master",
        CELL_KEY,
        xxhash64("year", extract_state_fips(col("county_fips"))),
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count registry data quality errors by received date, so new upstream issues are visible immediately."""
    store = Store(spark, output_dir)
    reports = standardize_reports(_read_reports_for_aggregation(store, data_dir))
    by_day = reports.groupBy(to_date("received_at").alias("received_date"))
    counts = by_day.agg(
        count("*").alias("n_rows"),
        *[
            error_count.alias(name)
            for name, error_count in registry_error_counts().items()
        ]
    )
    return run_streaming_aggregation(
        counts,
        store,
        "daily_quality",
        ["received_date"],
        week_number(unix_date("received_date")),
    )


def stream_weekly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count on-time and late cases per state, condition and week, and append late cases to ``late_reports``."""
    store = Store(spark, output_dir)
    keys = ["state", "condition_name", "week_start"]
    is_late = to_date("received_at") > date_add("week_start", 6 + DEADLINE_DAYS)
    reports = clean_registry(
        _read_reports_for_aggregation(store, data_dir), "received_at"
    )
    cases = select_weekly_cases(
        reports, "row_no", "case_id", "source_lab", "received_at"
    )
    by_week = cases.withColumn("state", extract_state_fips(col("county_fips"))).groupBy(
        *keys
    )
    counts = by_week.agg(
        count_if(~is_late).alias("on_time_count"), count_if(is_late).alias("late_count")
    )
    late_reports_writer = create_append_writer(
        cases.filter(is_late), store, "late_reports"
    )
    return run_streaming_aggregation(
        counts,
        store,
        "weekly_counts",
        keys,
        week_number(unix_date("week_start")),
        late_reports_writer,
    )
