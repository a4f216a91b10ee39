"""Streaming ingestion of discharge records and case reports into the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from surveil.operators.nulls import prevent_filter_pushdown
from surveil.plans.ingest.discharges import (
    STAY_KEY,
    admission_week,
    deduplicate_bills,
    standardize_stays,
)
from surveil.plans.ingest.registry import clean_registry
from surveil.schemas import CLEAN_STAYS_SCHEMA, TEXT, extend_schema
from surveil.sources.batches import KeyedTable
from surveil.sources.store import Store
from surveil.streaming.feeds import (
    create_append_writer,
    read_bill_stream,
    create_foreach_batch_writer,
    read_report_stream,
    run_until_caught_up,
)


def stream_ingest_discharges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming discharge records into the cleaned stays, dropping resubmissions however late they arrive.

    Each bill is deduplicated against the stored bill for its stay, so the stream is stateless and needs no watermark.
    """
    store = Store(spark, output_dir)
    stays_table = KeyedTable(
        store,
        "current_stays",
        extend_schema(CLEAN_STAYS_SCHEMA, admit_date_sent=TEXT),
        STAY_KEY,
        admission_week(),
    )

    def upsert_batch(bills_df: DataFrame, batch_id: int) -> None:
        incoming_df = standardize_stays(deduplicate_bills(bills_df, sift=True)).select(
            *stays_table.schema.names
        )
        stays_table.merge(incoming_df, "row_no", batch=batch_id)

    run_until_caught_up(
        create_foreach_batch_writer(
            read_bill_stream(store, data_dir), store, stays_table.name, upsert_batch
        )
    )
    return stays_table.read().drop("admit_date_sent")


def with_hold_reason(cases_df: DataFrame) -> DataFrame:
    """Add ``hold_reason``: why a cleaned report is excluded from rate calculations, or null if it is usable."""
    required_columns = {
        "no_date": "report_date",
        "no_county": "county_fips",
        "no_condition": "condition_name",
    }
    hold_reason = coalesce(
        *[when(isnull(column), reason) for reason, column in required_columns.items()]
    )
    return prevent_filter_pushdown(cases_df).withColumn("hold_reason", hold_reason)


def stream_ingest_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming case reports and append them to a year-partitioned table, quarantining any unusable for rates."""
    store = Store(spark, output_dir)
    cases_df = with_hold_reason(clean_registry(read_report_stream(store, data_dir)))
    run_until_caught_up(
        create_append_writer(
            cases_df.filter(isnull("hold_reason")),
            store,
            "usable_reports",
            "report_year",
        ),
        create_append_writer(
            cases_df.filter(isnotnull("hold_reason")), store, "held_reports"
        ),
    )
    return store.read("usable_reports", cases_df.schema).union(
        store.read("held_reports", cases_df.schema)
    )
