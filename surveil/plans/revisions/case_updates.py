"""Case updates that amend a case's outcomes or retract the case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from surveil.functions.flags import present_flag, yes_no
from surveil.operators.nulls import nullify_missing_tokens
from surveil.operators.skew import Lookup
from surveil.plans.ingest.registry import read_deduplicated_cases
from surveil.schemas import CLEAN_CASES_SCHEMA, INPUT_SCHEMAS, LONG, TEXT, extend_schema
from surveil.sources.batches import DELETED_COLUMN, KeyedTable
from surveil.sources.extracts import read_table
from surveil.sources.scratch import checkpoint, temporary_checkpoints
from surveil.sources.store import Store

AMENDABLE_FIELDS = ["hospitalized", "died", "outbreak_id"]
CHANGE_TYPES = ["amend", "retract"]

UPDATES_SCHEMA = INPUT_SCHEMAS["case_updates"]
IGNORED_UPDATES_SCHEMA = extend_schema(UPDATES_SCHEMA, reason=TEXT)
CURRENT_CASES_SCHEMA = extend_schema(CLEAN_CASES_SCHEMA, n_updates=LONG)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the case updates, with null for every field that an update leaves unchanged."""
    return nullify_missing_tokens(
        read_table(spark, data_dir, "case_updates"), AMENDABLE_FIELDS
    )


def compute_net_changes(updates: DataFrame) -> DataFrame:
    """Collapse each case's updates into one net change. Updates may be duplicated or out of order."""
    order_key = struct("updated_at", "update_id")
    is_amendment = col("change_type") == "amend"
    return (
        updates.filter(col("change_type").isin(CHANGE_TYPES))
        .distinct()
        .groupBy("case_id")
        .agg(
            *[
                max_by(name, when(is_amendment & isnotnull(name), order_key)).alias(
                    f"new_{name}"
                )
                for name in AMENDABLE_FIELDS
            ],
            max_by(~is_amendment, order_key).alias(DELETED_COLUMN),
            count("*").alias("n_updates"),
        )
    )


def _apply_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    joined = cases.join(compute_net_changes(updates), "case_id", "left").fillna(
        {"n_updates": 0, DELETED_COLUMN: False}
    )
    amended = joined.withColumns(
        {name: coalesce(f"new_{name}", name) for name in AMENDABLE_FIELDS}
    )
    derived_cols = {
        "hospitalized_bin": yes_no(col("hospitalized")),
        "died_bin": yes_no(col("died")),
        "is_outbreak_case": present_flag(col("outbreak_id")),
    }
    return amended.withColumns(derived_cols).selectExpr(
        *CURRENT_CASES_SCHEMA.names, DELETED_COLUMN
    )


def current_cases(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all updates to the cases (one row per ID) and drop cases whose latest update is a retraction."""
    return (
        _apply_updates(cases, updates).filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    )


def _with_ignore_reason(updates: DataFrame, cases: DataFrame) -> DataFrame:
    """Add the ``reason`` an update is ignored, or null if the update is valid."""
    joined = Lookup(cases.select("case_id", "row_no"), ["case_id"]).join(
        updates, spread_by="update_id"
    )
    reason = when(~col("change_type").isin(CHANGE_TYPES), "unknown_change_type")
    return joined.withColumn("reason", reason.when(isnull("row_no"), "unknown_case"))


class CaseTable:
    """Persisted current cases, with their initial reports, a ledger of all updates and a quarantine of ignored ones.

    Each batch recomputes only the affected cases from their initial report and full update history, so merges
    are idempotent and order-independent. All four tables are bucketed by ``case_id``.
    """

    def __init__(self, store: Store):
        update_key = ["case_id", "update_id"]
        bucket_hash = xxhash64("case_id")
        self.cases = KeyedTable(
            store, "current_cases", CURRENT_CASES_SCHEMA, ["case_id"]
        )
        self.reported = KeyedTable(
            store, "reported_cases", CLEAN_CASES_SCHEMA, ["case_id"]
        )
        self.ledger = KeyedTable(
            store, "received_updates", UPDATES_SCHEMA, update_key, bucket_hash
        )
        self.quarantine = KeyedTable(
            store, "ignored_updates", IGNORED_UPDATES_SCHEMA, update_key, bucket_hash
        )

    @temporary_checkpoints()
    def add_cases(self, cases: DataFrame) -> None:
        """Upsert new cases and earlier reports of existing ones, and release their pending updates from quarantine."""
        new_reports = checkpoint(self.reported.leading(cases, "row_no"))
        self.cases.upsert(
            _apply_updates(new_reports, self.ledger.matching(new_reports, ["case_id"]))
        )
        released_updates = self.quarantine.matching(new_reports, ["case_id"]).filter(
            "reason = 'unknown_case'"
        )
        self.quarantine.upsert(released_updates.withColumn(DELETED_COLUMN, lit(True)))
        # Write this table last so that a retry after a failure still treats these cases as new.
        self.reported.upsert(new_reports)

    @temporary_checkpoints()
    def merge(self, updates: DataFrame) -> None:
        updates = checkpoint(updates.distinct())
        affected_cases = checkpoint(self.reported.matching(updates))
        self.ledger.upsert(updates)
        self.quarantine.upsert(
            _with_ignore_reason(updates, affected_cases).dropna(subset=["reason"])
        )
        self.cases.upsert(
            _apply_updates(
                affected_cases, self.ledger.matching(affected_cases, ["case_id"])
            )
        )


def apply_case_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Merge amendments and retractions in batches to maintain one current row per case."""
    table = CaseTable(Store(spark, output_dir))
    table.add_cases(read_deduplicated_cases(spark, data_dir))
    updates = read_updates(spark, data_dir)
    # Hash each update into exactly one batch.
    batch_id_expr = pmod(xxhash64("update_id"), lit(n_batches))
    for batch_id in range(n_batches):
        table.merge(updates.filter(batch_id_expr == batch_id))
    return table.cases.read()
