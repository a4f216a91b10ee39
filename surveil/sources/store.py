"""Table storage in an output directory, with one subdirectory per table."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveil.sources.filesystem import list_folder, exists, is_complete, move
from surveil.sources.scratch import observe_metrics, new_scratch_folder

# RFC 4180 quoting, with whitespace preserved. Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files aren't splittable on read, so cap their row count on write.
CSV_ROWS_PER_FILE = 2_000_000
# Directories for in-progress writes and for backups of overwritten tables.
STAGING, REPLACED = "_staging", "_replaced"

_SENTINEL = uuid.uuid4().hex
_TABLE_NAME_PATTERN = re.compile(r"\w[\w=-]*(/\w[\w=-]*)*")


def _quote_column_names(schema: StructType) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in schema.names]


class Store:
    """Named tables under a root directory, which defaults to a new path in the shared checkpoint directory.

    An existing table is overwritten only after the new version is fully written, and is backed up under
    ``_replaced``. Write methods return the stored table, so downstream steps read it instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_folder(spark)

    def path(self, name: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        return is_complete(self.spark, self.path(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*_quote_column_names(schema))
        )

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that is published as ``name`` if the block succeeds."""
        staging_name = f"{STAGING}/{uuid.uuid4().hex}"
        yield self.path(staging_name)
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Back up ``name`` if it exists, then rename the staged directory into place. Roll back on failure."""
        with ExitStack() as rollback:
            if exists(self.spark, self.path(name)):
                backup_path = self.path(
                    f"{REPLACED}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S_%f}"
                )
                move(self.spark, self.path(name), backup_path)
                rollback.callback(move, self.spark, backup_path, self.path(name))
            move(self.spark, self.path(staging_name), self.path(name))
            rollback.pop_all()

    def move_files(self, staging_name: str, name: str) -> None:
        """Move staged files into ``name``. Retrying after a failure moves the remaining files."""
        for file in list_folder(self.spark, self.path(staging_name)):
            move(
                self.spark,
                f"{self.path(staging_name)}/{file}",
                f"{self.path(name)}/{file}",
            )

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table."""
        with self.replacing(name) as staging_dir:
            rows.write.partitionBy(*partition_by).parquet(staging_dir)
        return self.read(name, rows.schema)

    def write_measured(
        self,
        name: str,
        rows: DataFrame,
        metrics: dict[str, Column],
        columns: Sequence[str] = ("*",),
        partition_by: Sequence[str] = (),
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Overwrite a table with the selected ``columns``, computing metrics over any input column in the same pass."""
        observed_df, observation = observe_metrics(rows, metrics)
        return (
            self.write(name, observed_df.selectExpr(*columns), partition_by),
            observation.get,
        )

    def write_partitions(
        self, name: str, rows: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        staging_name = f"{STAGING}/{uuid.uuid4().hex}"
        rows.write.partitionBy(partition_by).parquet(self.path(staging_name))
        for partition in self.partitions(staging_name):
            self.publish(f"{staging_name}/{partition}", f"{name}/{partition}")
        return self.read(name, rows.schema)

    def partitions(self, name: str) -> list[str]:
        """List a table's partition directory names."""
        return [
            child for child in list_folder(self.spark, self.path(name)) if "=" in child
        ]

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).options(
            **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        # Empty fields read as null for any nullValue. The sentinel keeps quoted empty strings from becoming null too.
        return reader.csv(self.path(name), nullValue=_SENTINEL).selectExpr(
            *_quote_column_names(schema)
        )

    def write_csv(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a directory of CSV files with headers. Sort order is preserved across files in file name order."""
        writer = rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        with self.replacing(name) as staging_dir:
            writer.partitionBy(*partition_by).csv(staging_dir)
        return self.read_csv(name, rows.schema)
