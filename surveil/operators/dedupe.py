"""Deduplication, duplicate flagging and top-N ranking by key. Null keys compare equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from surveil.operators.sieve import Sieve
from surveil.operators.skew import Lookup


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle: each map task emits at most ``n`` rows
    per key, so a hot key cannot overload one task. Partitioning by the key's hash first lets the sorts compare
    on their eight-byte prefix, which would be ineffective for identifiers that share a common prefix.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sift: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, which must break all ties between distinct rows.

    With ``sift``, duplicate keys are detected eagerly and only potential duplicates are shuffled. This scans the
    input three times, so it must be deterministic.
    """
    if sift:
        duplicate_filter = Sieve.of_repeated(df, keys)
        return duplicate_filter.rest(df).union(
            keep_first(duplicate_filter.caught(df), keys, order_by)
        )
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def keep_first_with_count(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate like ``keep_first`` and add each key's row count as ``n_copies``. Uses map-side aggregation."""
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    grouped = df.groupBy(xxhash64(*keys), *keys)
    deduped_df = grouped.agg(
        min_by(non_key_struct, order_by).alias("_first"), count("*").alias("n_copies")
    )
    return deduped_df.select(*keys, "_first.*", "n_copies")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with ``n_copies`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_copies"), *aggregates)
        .filter(col("n_copies") > 1)
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add ``kept_<id_col>`` (the key's lowest ID), ``n_copies`` and ``is_duplicate`` to every row."""
    kept_id_col = f"kept_{id_col}"
    duplicate_lookup = Lookup(
        find_duplicate_keys(df, keys, F.min(id_col).alias(kept_id_col)), keys
    )
    canonical_id = coalesce(kept_id_col, id_col)
    return duplicate_lookup.join(df, spread_by=id_col, counts="n_copies").withColumns(
        {
            kept_id_col: canonical_id,
            "n_copies": coalesce("n_copies", lit(1)),
            "is_duplicate": (canonical_id != col(id_col)).cast("int"),
        }
    )
