"""Streaming file sources and writers for incremental ``availableNow`` queries.

A table is streamed from its Parquet landing directory, ``<data_dir>/landing/<table>``, falling back to the table's own
Parquet directory. Single-file and CSV tables can't be monitored, so their rows are staged as Parquet files first.

Jobs process all available data and stop. Offsets and state are checkpointed in the output directory, so the next
run with the same directory resumes where the previous one ended, whether it succeeded or failed.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from surveil.operators.nulls import nullify_missing_tokens
from surveil.schemas import DISCHARGE_FIELDS, INPUT_SCHEMAS, REGISTRY_FIELDS
from surveil.sources.extracts import conform_to_schema, read_table
from surveil.sources.filesystem import list_folder, exists, is_folder
from surveil.sources.scratch import temporary_checkpoints
from surveil.sources.store import Store

FILES_PER_BATCH = 1_000
BACKLOG_BATCHES = 3
# By default Spark ignores files more than a week older than the newest one, which could skip late-arriving files.
MAX_FILE_AGE = "36500d"


class ChangedTableError(RuntimeError):
    """Raised when rows that a stream has already ingested were modified or deleted."""


def _stage_new_rows(store: Store, data_dir: str, table: str) -> str:
    """Write rows not yet staged as hash-partitioned Parquet files and return the staging root directory."""
    staging_dir = store.path(f"replay/{table}")
    source_df = read_table(store.spark, data_dir, table)
    n_previous_runs = len(list_folder(store.spark, staging_dir))
    if n_previous_runs:
        staged_df = (
            store.spark.read.schema(source_df.schema)
            .option("recursiveFileLookup", True)
            .parquet(staging_dir)
        )
        # Ignore received_at: for CSV records it changes with the file's modification time.
        if (
            not staged_df.drop("received_at")
            .exceptAll(source_df.drop("received_at"))
            .isEmpty()
        ):
            raise ChangedTableError(
                f"Rows of {table} have changed since they were streamed; use a new output folder"
            )
        source_df = source_df.join(staged_df, "row_no", "left_anti")
    bucket = pmod(xxhash64("row_no"), lit(BACKLOG_BATCHES))
    store.write(
        f"replay/{table}/call-{n_previous_runs}",
        source_df.withColumn("delivery", bucket),
        ["delivery"],
    )
    return staging_dir


def read_input_stream(store: Store, data_dir: str, table: str) -> DataFrame:
    spark = store.spark
    schema = INPUT_SCHEMAS[table]
    source_dir = f"{data_dir}/landing/{table}"
    options = {"recursiveFileLookup": True}
    files_per_batch = FILES_PER_BATCH
    if not exists(spark, source_dir):
        source_dir = f"{data_dir}/{table}.parquet"
        if is_folder(spark, source_dir):
            schema = spark.read.parquet(source_dir).schema
            options = {}
        else:
            source_dir = _stage_new_rows(store, data_dir, table)
        n_files = len(
            spark.read.schema(schema)
            .options(**options)
            .parquet(source_dir)
            .inputFiles()
        )
        files_per_batch = min(
            FILES_PER_BATCH, max(math.ceil(n_files / BACKLOG_BATCHES), 1)
        )
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return conform_to_schema(
        reader.options(**options).parquet(source_dir), INPUT_SCHEMAS[table], source_dir
    )


def read_bill_stream(store: Store, data_dir: str) -> DataFrame:
    """Read discharge records as a stream, replacing missing-value tokens with null."""
    return nullify_missing_tokens(
        read_input_stream(store, data_dir, "hospital_discharges"), DISCHARGE_FIELDS
    )


def read_report_stream(store: Store, data_dir: str) -> DataFrame:
    """Read case reports as a stream, replacing missing-value tokens with null."""
    return nullify_missing_tokens(
        read_input_stream(store, data_dir, "disease_registry"), REGISTRY_FIELDS
    )


def _create_checkpointed_writer(
    stream_df: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", store.path(f"progress/{name}")
    ).trigger(availableNow=True)


def create_append_writer(
    stream_df: DataFrame, store: Store, name: str, *partition_by: str
) -> DataStreamWriter:
    """Create a writer that appends to a Parquet table with exactly-once semantics, using Spark's file sink."""
    writer = (
        _create_checkpointed_writer(stream_df, store, name)
        .format("parquet")
        .option("path", store.path(name))
    )
    return writer.partitionBy(*partition_by)


def create_foreach_batch_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create an update-mode foreachBatch writer. ``batch_fn`` must be idempotent, as the last batch may be replayed."""
    return (
        _create_checkpointed_writer(stream_df, store, name)
        .outputMode("update")
        .foreachBatch(temporary_checkpoints()(batch_fn))
    )


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run the queries concurrently until they finish. If one fails, stop them all and raise its error."""
    queries = []
    with ExitStack() as stack:
        for writer in writers:
            queries.append(writer.start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
