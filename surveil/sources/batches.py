"""Incrementally updated tables whose current state can be read by any Parquet reader.

Tables are partitioned into buckets, and a batch reads only the buckets it affects. Buckets with possible updates or
deletes are rewritten; insert-only buckets get new files appended. All output is fully staged and then renamed into
place. If the commit is interrupted, the remaining renames are completed the next time the table is opened.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from surveil.operators.nulls import null_safe_join
from surveil.operators.sieve import Sieve
from surveil.operators.skew import (
    get_broadcast_threshold,
    estimate_row_bytes,
    get_shuffle_partitions,
)
from surveil.session import clone_session
from surveil.sources.filesystem import list_folder, exists, make_folder
from surveil.sources.literals import create_literal_df
from surveil.sources.scratch import checkpoint, checkpoint_with_metrics
from surveil.sources.store import Store

DELETED_COLUMN = "_deleted"
BUCKET_COLUMN = "bucket"
# Bucket count for new tables. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.surveil.table.buckets"
# Every Nth batch rewrites all the buckets it affects, to compact small appended files.
COMPACTION_INTERVAL = 16
# Rewrite tasks sort their rows, which take about 10x their on-disk size. Splits of this size fit in memory.
REWRITE_SPLIT_BYTES = 32 * 2**20


def week_number(day: Column) -> Column:
    """Convert a day number to a week number. Records arrive roughly by date, so a batch affects few weekly buckets."""
    return floor(day / 7)


class KeyedTable:
    """A table with one row per key (using null-safe equality) that supports upserts and deletes.

    ``locality`` is an integer expression derived from the key that determines the bucket. It defaults to the key hash.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        locality: Column | None = None,
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.keys = keys
        self._locality = xxhash64(*keys) if locality is None else locality
        self._typed_keys = [col(key).cast(schema[key].dataType) for key in keys]
        # Holds the last batch's staged buckets, plus marker directories encoding the batch ID and bucket count.
        self._last_batch = f"_last_batch/{name}"
        # A batch is committed once it is here, so its markers survive a crash while the directory above is replaced.
        self._accepted = f"_accepted_batch/{name}"
        if exists(store.spark, store.path(self._accepted)):
            store.publish(self._accepted, self._last_batch)
        metadata = dict(
            marker.split("-")
            for marker in list_folder(
                store.spark, f"{store.path(self._last_batch)}/_numbers"
            )
        )
        default_buckets = store.spark.conf.get(
            BUCKETS_SETTING, None
        ) or get_shuffle_partitions(store.spark)
        self.next_batch = int(metadata.get("batch", -1)) + 1
        self._n_buckets = int(metadata.get("buckets", default_buckets))
        self._folders = set(store.partitions(name))
        self._move_buckets_into_place()

    @property
    def is_new(self) -> str:
        """The name of the column ``leading`` uses to flag new keys. Valid only for this table, until its next upsert."""
        return f"_new_to_{self.name}_{self.next_batch}"

    def read(self) -> DataFrame:
        return self._scan(self._folders)

    def read_at(self, locality_df: DataFrame) -> DataFrame:
        """Read only the buckets for the locality values in a single-column DataFrame."""
        if not self._folders:
            return self.read()
        return self._scan(self._folders_at(locality_df))

    def matching(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Semi-join the table with ``df`` on the key, or on a subset of the key that determines the locality."""
        on = on or self.keys
        return null_safe_join(
            self.read_at(df.select(self._locality)), df.select(*on), on, "left_semi"
        )

    def leading(self, df: DataFrame, *order_by: Column | str) -> DataFrame:
        """Return the rows that have a new key (flagged in ``is_new``) or sort before the stored row for their key.

        ``df`` must have at most one row per key and is evaluated eagerly, once. Only rows whose key may already
        exist are shuffled for the join with the stored rows.
        """
        df, metrics = checkpoint_with_metrics(
            df, buckets=collect_set(self._bucket(self._locality))
        )
        affected_folders = self._folders_of(metrics["buckets"])
        if not affected_folders:
            return df.withColumn(self.is_new, lit(True))
        stored_df = self._scan(affected_folders)
        sort_key = struct(*order_by)
        stored_sort_key = col("_stored")
        key_filter = Sieve.of_shared(df, stored_df, self._typed_keys)
        sort_keys_df = key_filter.caught(stored_df).select(
            *self.keys, sort_key.alias("_stored")
        )
        joined_df = null_safe_join(
            key_filter.caught(df), sort_keys_df.hint("merge"), self.keys, "left"
        )
        upserts_df = joined_df.filter(
            stored_sort_key.isNull() | (sort_key < stored_sort_key)
        ).withColumn(self.is_new, stored_sort_key.isNull())
        return (
            key_filter.rest(df)
            .withColumn(self.is_new, lit(True))
            .union(checkpoint(upserts_df.drop("_stored")))
        )

    def merge(
        self, df: DataFrame, *order_by: Column | str, batch: int | None = None
    ) -> None:
        """Upsert the rows selected by ``leading``. If the table is empty, insert all rows without checkpointing."""
        self.upsert(self.leading(df, *order_by) if self._folders else df, batch)

    def upsert(self, changes_df: DataFrame, batch: int | None = None) -> None:
        """Apply a batch with at most one change per key. Rows with the optional ``DELETED_COLUMN`` set are deletes.

        Rows that ``leading`` flagged as new since the last upsert are inserted without checking the stored rows.
        Streaming callers pass their ``batch`` ID for idempotency: replaying a committed batch is a no-op.
        """
        batch = self.next_batch if batch is None else batch
        if batch < self.next_batch:
            return
        is_deleted, is_new = (
            col(flag) if flag in changes_df.columns else lit(False)
            for flag in (DELETED_COLUMN, self.is_new)
        )
        columns = [*self.schema.names, is_deleted.alias(DELETED_COLUMN)]
        bucket = self._bucket(self._locality)
        output_df = changes_df.select(*columns)
        rewrite_folders = set()
        has_changes = True
        if self._folders:
            inserts_df, updates_df = (
                changes_df.filter(predicate).select(*columns)
                for predicate in (is_new, ~is_new)
            )
            key_bytes = F.sum(estimate_row_bytes(struct(*self.keys), len(self.keys)))
            updates_df, metrics = checkpoint_with_metrics(
                updates_df, buckets=collect_set(bucket), key_bytes=key_bytes
            )
            output_df = inserts_df.union(updates_df)
            rewrite_folders = self._folders_of(metrics["buckets"])
            has_changes = self.is_new in changes_df.columns or bool(metrics["buckets"])
            if batch % COMPACTION_INTERVAL == 0:
                rewrite_folders |= self._folders_at(inserts_df.select(self._locality))
        output_df = (
            output_df.filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
            .withColumn(BUCKET_COLUMN, bucket)
            .hint("rebalance", BUCKET_COLUMN)
        )
        if rewrite_folders:
            stored_df = self._scan(rewrite_folders, self._rewriting_session).withColumn(
                BUCKET_COLUMN, bucket
            )
            output_df = self._without(
                stored_df, updates_df.select(*self.keys), metrics["key_bytes"] or 0
            ).union(output_df)
        with self.store.replacing(self._accepted) as staging_dir:
            if has_changes:
                output_df.write.partitionBy(BUCKET_COLUMN).parquet(staging_dir)
            append_folders = (
                self._folders.intersection(list_folder(self.store.spark, staging_dir))
                - rewrite_folders
            )
            markers = [f"_numbers/batch-{batch}", f"_numbers/buckets-{self._n_buckets}"]
            # A bucket whose rows were all deleted is replaced by an empty directory.
            for name in [
                *rewrite_folders,
                *markers,
                *[f"_extended/{name}" for name in append_folders],
            ]:
                make_folder(self.store.spark, f"{staging_dir}/{name}")
        self.store.publish(self._accepted, self._last_batch)
        self.next_batch = batch + 1
        self._move_buckets_into_place()

    @cached_property
    def _rewriting_session(self) -> SparkSession:
        spark = self.store.spark
        split_bytes = min(
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
            REWRITE_SPLIT_BYTES,
        )
        return clone_session(
            spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        )

    def _bucket(self, locality: Column) -> Column:
        return pmod(zeroifnull(locality), lit(self._n_buckets)).cast("int")

    def _folders_of(self, buckets: Iterable[int]) -> set[str]:
        return {f"{BUCKET_COLUMN}={bucket}" for bucket in buckets} & self._folders

    def _folders_at(self, locality_df: DataFrame) -> set[str]:
        buckets = (
            locality_df.toDF("at").select(self._bucket(col("at"))).distinct().collect()
        )
        return self._folders_of(bucket for (bucket,) in buckets)

    def _without(
        self, stored_df: DataFrame, keys_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Anti-join the stored rows with ``keys_df``. If a shuffle is needed, only possible matches are shuffled."""
        if key_bytes <= get_broadcast_threshold(self.store.spark):
            return null_safe_join(stored_df, broadcast(keys_df), self.keys, "left_anti")
        key_filter = Sieve.of_all(keys_df, self._typed_keys)
        unmatched_df = null_safe_join(
            key_filter.caught(stored_df), keys_df.hint("merge"), self.keys, "left_anti"
        )
        return key_filter.rest(stored_df).union(
            unmatched_df.hint("rebalance", BUCKET_COLUMN)
        )

    def _move_buckets_into_place(self) -> None:
        append_folders = list_folder(
            self.store.spark, f"{self.store.path(self._last_batch)}/_extended"
        )
        for folder in self.store.partitions(self._last_batch):
            commit_bucket = (
                self.store.move_files
                if folder in append_folders
                else self.store.publish
            )
            commit_bucket(f"{self._last_batch}/{folder}", f"{self.name}/{folder}")
            self._folders.add(folder)

    def _scan(
        self, folders: Iterable[str], spark: SparkSession | None = None
    ) -> DataFrame:
        spark = spark or self.store.spark
        paths = [
            self.store.path(f"{self.name}/{folder}")
            for folder in sorted(self._folders.intersection(folders))
        ]
        if not paths:
            return create_literal_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)
