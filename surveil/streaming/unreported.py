"""Maintain a work list of reportable-disease stays that have no matching case report.

Both streams run as one query so that each micro-batch sees consistent state. A stream-stream join is unsuitable: it
could emit a stay as unreported only after the watermark has passed, and couldn't retract it later.

A single join matches new and listed stays against new and stored reports. All tables are bucketed by week, so a batch
reads only the weeks that its records can match, and previously unseen bills and reports are appended without a rewrite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from surveil.operators.nulls import null_safe_join
from surveil.plans.ingest.discharges import (
    STAY_KEY,
    admission_week,
    deduplicate_bills,
    standardize_stays,
)
from surveil.plans.ingest.registry import clean_registry
from surveil.plans.linkage.conditions import read_crosswalk, with_stay_condition
from surveil.plans.linkage.matching import (
    LAG_BAND,
    STAY_PROFILE,
    case_profiles,
    stays_with_candidates,
    with_stay_profile,
)
from surveil.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema_of
from surveil.sources.batches import DELETED_COLUMN, KeyedTable, week_number
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store
from surveil.streaming.feeds import (
    read_bill_stream,
    create_foreach_batch_writer,
    read_report_stream,
    run_until_caught_up,
)

FIRST_BILLS_SCHEMA = schema_of(
    mrn=TEXT, admit_date_sent=TEXT, admit_date=DATE, row_no=LONG
)
REPORT_PROFILES_SCHEMA = schema_of(
    condition_name=TEXT, county_fips=TEXT, sex=TEXT, case_age=DOUBLE, report_day=INT
)
WORK_LIST_SCHEMA = schema_of(
    row_no=LONG,
    mrn=TEXT,
    facility_id=TEXT,
    county_fips=TEXT,
    admit_date=DATE,
    condition_name=TEXT,
    sex=TEXT,
    stay_age=DOUBLE,
    admit_day=INT,
    admit_date_sent=TEXT,
)

_BILL_DETAIL_COLUMNS = ["facility_id", "county_fips", "patient_sex", "patient_age"]
_REQUIRED_BILL_COLUMNS = [
    "row_no",
    "mrn",
    "admit_date",
    "primary_dx_icd10",
    "secondary_dx_icd10",
    *_BILL_DETAIL_COLUMNS,
]
_REQUIRED_REPORT_COLUMNS = [
    "condition_name",
    "county_fips",
    "patient_sex",
    "patient_age",
    "report_date",
]


def _explode_week_range(
    df: DataFrame, day_column: str, days_before: int = 0, days_after: int = 0
) -> DataFrame:
    return df.select(
        explode(
            sequence(
                week_number(col(day_column) - days_before),
                week_number(col(day_column) + days_after),
            )
        )
    )


def _nullify_non_reportable_details(bills_df: DataFrame) -> DataFrame:
    """Null out the detail columns of non-reportable bills to avoid shuffling and cleaning them.

    These bills only matter for deduplication, where they can supersede a later bill.
    """
    return bills_df.withColumns(
        {
            name: when(isnotnull("condition_name"), col(name))
            for name in _BILL_DETAIL_COLUMNS
        }
    )


def _pack_as_struct(
    stream_df: DataFrame, struct_name: str, required_columns: list[str]
) -> DataFrame:
    """Pack all columns into one struct, nulling those not required, since a micro-batch gets no column pruning."""
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in stream_df.schema
        if field.name not in required_columns
    }
    return stream_df.withColumns(null_columns).select(struct("*").alias(struct_name))


class UnreportedStays:
    """Maintains the persisted work list and its two narrow state tables: first bills and report profiles."""

    def __init__(self, store: Store, crosswalk_df: DataFrame):
        self.crosswalk = crosswalk_df
        self.work_list = KeyedTable(
            store, "unreported_stays", WORK_LIST_SCHEMA, ["row_no"], admission_week()
        )
        self.seen_bills = KeyedTable(
            store, "seen_bills", FIRST_BILLS_SCHEMA, STAY_KEY, admission_week()
        )
        report_week = week_number(col("report_day"))
        self.seen_reports = KeyedTable(
            store,
            "seen_reports",
            REPORT_PROFILES_SCHEMA,
            REPORT_PROFILES_SCHEMA.names,
            report_week,
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch in which each row holds either a ``bill`` or a ``report`` struct."""
        bills_df, reports_df = (
            batch_df.filter(isnotnull(struct_name)).select(f"{struct_name}.*")
            for struct_name in ("bill", "report")
        )
        profiles_df = case_profiles(clean_registry(reports_df)).select(
            *REPORT_PROFILES_SCHEMA.names
        )
        # A previously seen profile ties with its stored copy and is dropped: its matching stays are already resolved.
        reports_df = self.seen_reports.leading(profiles_df, "report_day")
        coded_bills_df = _nullify_non_reportable_details(
            with_stay_condition(bills_df, self.crosswalk)
        )
        stays_df = with_stay_profile(
            standardize_stays(deduplicate_bills(coded_bills_df))
        ).select(*WORK_LIST_SCHEMA.names)
        first_bills_df = self.seen_bills.leading(stays_df, "row_no").dropna(
            subset=["admit_date"]
        )
        self.work_list.upsert(
            self._changes(
                first_bills_df, reports_df.select(*REPORT_PROFILES_SCHEMA.names)
            ),
            batch,
        )
        # Update the state tables last so that a replayed batch selects the same reports and bills.
        self.seen_reports.upsert(reports_df, batch)
        self.seen_bills.upsert(first_bills_df, batch)

    def _changes(self, first_bills_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Return the inserts and deletes to apply to the work list.

        New stays are inserted unless a report matches. Listed stays are deleted when a new report matches or an
        earlier bill supersedes them.
        """
        new_stays_df = checkpoint(
            first_bills_df.select(*WORK_LIST_SCHEMA.names).dropna(subset=STAY_PROFILE)
        )
        earlier_bills_df = first_bills_df.filter(~col(self.seen_bills.is_new))
        stored_reports_df = self.seen_reports.read_at(
            _explode_week_range(new_stays_df, "admit_day", -LAG_BAND.low, LAG_BAND.high)
        )
        weeks_df = _explode_week_range(
            reports_df, "report_day", LAG_BAND.high, -LAG_BAND.low
        )
        listed_stays_df = self.work_list.read_at(
            weeks_df.union(_explode_week_range(earlier_bills_df, "admit_day"))
        )

        inserts_df = new_stays_df.withColumn(DELETED_COLUMN, lit(False))
        deletes_df = listed_stays_df.withColumn(DELETED_COLUMN, lit(True))
        reported_df = stays_with_candidates(
            stored_reports_df.union(reports_df), inserts_df.union(deletes_df)
        )
        superseded_df = null_safe_join(
            deletes_df,
            earlier_bills_df.select(*STAY_KEY).hint("merge"),
            STAY_KEY,
            "left_semi",
        )
        resolved_df = reported_df.union(superseded_df).withColumn("settled", lit(True))
        grouped_stays = (
            inserts_df.withColumn("settled", lit(False))
            .union(resolved_df)
            .groupBy(*inserts_df.columns)
        )
        status_df = grouped_stays.agg(bool_or("settled").alias("settled"))
        return status_df.filter(col("settled") == col(DELETED_COLUMN)).drop("settled")


def stream_unreported_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the bill and report streams and return the reportable-disease stays with no matching case report yet."""
    store = Store(spark, output_dir)
    tracker = UnreportedStays(store, read_crosswalk(spark, data_dir))
    bills_df = _pack_as_struct(
        read_bill_stream(store, data_dir), "bill", _REQUIRED_BILL_COLUMNS
    )
    reports_df = _pack_as_struct(
        read_report_stream(store, data_dir), "report", _REQUIRED_REPORT_COLUMNS
    )
    combined_df = bills_df.unionByName(reports_df, allowMissingColumns=True)
    run_until_caught_up(
        create_foreach_batch_writer(
            combined_df, store, tracker.work_list.name, tracker.apply
        )
    )
    return tracker.work_list.read().drop(
        "sex", "stay_age", "admit_day", "admit_date_sent"
    )
