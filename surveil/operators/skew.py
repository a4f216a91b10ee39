"""Skew-tolerant joins of per-key results back to DataFrames that may have hot keys."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from surveil.operators.nulls import null_safe_join
from surveil.sources.scratch import checkpoint_with_metrics

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SALT = "_salt"
_SALTS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 100
_BYTES_PER_FIELD = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_row_bytes(row: Column, n_fields: int) -> Column:
    """Estimate the in-memory size of a struct with ``n_fields`` fields when it is broadcast."""
    return octet_length(row.cast("string")) + _BYTES_PER_FIELD * n_fields


class Lookup:
    """A computed lookup table with at most one row per key, for null-safe joins to a large DataFrame.

    The table is checkpointed and its size estimated. If it is within the session's broadcast threshold, it is
    broadcast to avoid a shuffle. Otherwise the join is salted, so that a hot key is distributed across all
    tasks while a rare key still needs only one copy of its lookup row.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str], **metrics: Column):
        """Checkpoint the table, computing any extra ``metrics`` in the same pass and storing them in ``measured``."""
        size_bytes = F.sum(estimate_row_bytes(struct("*"), len(lookup_df.columns)))
        self.table, self.measured = checkpoint_with_metrics(
            lookup_df, size=size_bytes, **metrics
        )
        self.keys = list(keys)
        self.fits_broadcast = (self.measured["size"] or 0) <= get_broadcast_threshold(
            lookup_df.sparkSession
        )

    def select(self, *columns: str) -> "Lookup":
        """Return a copy of the lookup with only the join keys and the given columns."""
        projected = copy(self)
        projected.table = self.table.select(*self.keys, *columns)
        return projected

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy of the lookup with the given columns, including join keys, renamed simultaneously."""
        renamed_lookup = copy(self)
        renamed_lookup.table = self.table.toDF(
            *[new_names.get(name, name) for name in self.table.columns]
        )
        renamed_lookup.keys = [new_names.get(key, key) for key in self.keys]
        return renamed_lookup

    def join(
        self,
        df: DataFrame,
        spread_by: str,
        how: str = "left",
        counts: str | None = None,
    ) -> DataFrame:
        """Join the lookup table to ``df``.

        ``spread_by`` is a column of ``df`` that varies within a key, such as a row number. The salt is derived
        from its hash, so partitioning is deterministic across task retries. If the lookup table has a row count
        for every duplicate key, pass that column's name as ``counts`` to avoid an extra pass over ``df``.
        """
        if self.fits_broadcast:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        n_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        # Without the hint, Spark would still broadcast the table if its compressed files are within the threshold.
        lookup_df = self.table.hint("merge")
        if counts:
            salts_per_key = when(self._is_hot(counts, n_salts), n_salts).otherwise(1)
            salted_df = df.withColumn(_SALT, pmod(F.hash(spread_by), salts_per_key))
            replicated_df = lookup_df.withColumn(
                _SALT, explode(sequence(lit(0), salts_per_key - 1))
            )
        else:
            salted_df = df.withColumn(_SALT, pmod(F.hash(spread_by), lit(n_salts)))
            replicated_df = null_safe_join(
                salted_df.select(*self.keys, _SALT).distinct(), lookup_df, self.keys
            )
        return null_safe_join(salted_df, replicated_df, [*self.keys, _SALT], how).drop(
            _SALT
        )

    def _is_hot(self, counts: str, n_salts: int) -> Column:
        """Check whether a key has enough rows for every salt and is among the ``n_salts`` most frequent keys.

        Other keys are either small or only a fraction of one task's input, so they are joined unsalted.
        """
        key_hash = xxhash64(*self.keys)
        candidates_df = self.table.filter(
            col(counts) >= _MIN_ROWS_PER_SALT * n_salts
        ).orderBy(desc(counts))
        return key_hash.isin(
            [row[0] for row in candidates_df.limit(n_salts).select(key_hash).collect()]
        )
