"""Run and stage tracking, backed by a cumulative audit log."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from surveil.schemas import LONG, TEXT, TIME, schema_of
from surveil.sources.literals import create_literal_df
from surveil.sources.store import Store

AUDIT_LOG = "audit_log"
AUDIT_SCHEMA = schema_of(
    run_timestamp=TIME,
    stage=TEXT,
    logged_at=TIME,
    event=TEXT,
    metric=TEXT,
    value=LONG,
    message=TEXT,
)

_logger = logging.getLogger("surveil")
_LEVELS = {"warning": logging.WARNING, "failure": logging.ERROR}


def _to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a timestamp (default: now) to naive UTC. Naive timestamps are returned unchanged."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@dataclass
class StageLog:
    """Audit log buffer for one stage. Entries go to ``logging`` immediately and are persisted when the stage ends."""

    run_time: datetime
    stage: str
    pending: list[tuple] = field(default_factory=list)

    def record(
        self,
        event: str,
        metric: str | None = None,
        value: int | None = None,
        message: str | None = None,
    ):
        self.pending.append(
            (self.run_time, self.stage, _to_naive_utc(), event, metric, value, message)
        )
        details = " ".join(
            str(part) for part in (event, metric, value, message) if part is not None
        )
        _logger.log(_LEVELS.get(event, logging.INFO), "%s: %s", self.stage, details)

    def count(self, **counts: int) -> None:
        for metric, value in counts.items():
            self.record("count", metric, value)

    def warn_if_any(self, metric: str, value: int, message: str) -> None:
        if value:
            self.record("warning", metric, value, message)


@dataclass(frozen=True)
class Run:
    """A single job execution, with its timestamp, output store and audit log store."""

    time: datetime
    store: Store
    audit_store: Store

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        output_dir: str | None = None,
        run_time: datetime | None = None,
    ) -> "Run":
        store = Store(spark, output_dir)
        return cls(_to_naive_utc(run_time), store, store)

    @property
    def label(self) -> str:
        """The run timestamp, formatted for use in directory names."""
        return self.time.strftime("%Y%m%dT%H%M%S_%f")

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the run time as a ``run_timestamp`` column."""
        return df.withColumn("run_timestamp", lit(self.time.isoformat()).cast(TIME))

    def finished(self, stage: str) -> bool:
        return self.audit_store.has(self._log_folder(stage, "result"))

    @contextmanager
    def stage(self, name: str) -> Iterator[StageLog]:
        """Record a stage's execution in the audit log.

        Every attempt appends a start event and, on failure, the error. Counts and the end event are written
        together, after the stage's tables, to one directory per run and stage. That directory serves as the
        completion marker and prevents double counting when a stage is rerun.
        """
        log = StageLog(self.time, name)
        log.record("start")
        self.audit_store.append(self._log_folder(name, "attempts"), self._take(log))
        try:
            yield log
        except Exception as error:
            log.pending.clear()
            log.record("failure", message=f"{type(error).__name__}: {error}")
            self.audit_store.append(self._log_folder(name, "attempts"), self._take(log))
            raise
        log.record("end")
        self.audit_store.write(self._log_folder(name, "result"), self._take(log))

    def entries(self) -> DataFrame:
        """Read the audit log entries for this run."""
        return _read_entries(self.audit_store, f"{AUDIT_LOG}/{self.label}")

    def _log_folder(self, stage: str, subdir: str) -> str:
        return f"{AUDIT_LOG}/{self.label}/{stage}/{subdir}"

    def _take(self, log: StageLog) -> DataFrame:
        entries = create_literal_df(self.store.spark, log.pending, AUDIT_SCHEMA)
        log.pending.clear()
        return entries


def _read_entries(store: Store, name: str) -> DataFrame:
    return (
        store.spark.read.schema(AUDIT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(store.path(name))
    )


def read_audit_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the audit log entries of all runs that wrote to ``output_dir``."""
    return _read_entries(Store(spark, output_dir), AUDIT_LOG)
