"""Partition a corpus into size-balanced shards of similar documents using a k-d tree over their metadata."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from surveil.operators.skew import get_shuffle_partitions
from surveil.sources.scratch import checkpoint, checkpoint_with_metrics
from surveil.sources.store import Store

# The tree is held on the driver and serialized with every task, so its size is capped.
MAX_SHARDS = 1 << 18
RECORD_OVERHEAD = 8
TOLERANCE = 0.005

# Sort key layout, from high to low bits: coordinate, text hash (equal for duplicates), row hash (tiebreaker).
_COORDINATE_BITS = 16
_TEXT_BITS = 22
_ROW_BITS = 24
_TIE_BITS = _TEXT_BITS + _ROW_BITS
_BINS = 4096
_BLOCKS_PER_TASK = 8


class _Search(NamedTuple):
    """The key range containing a node's split point, and how many bytes in that range belong to the left child."""

    low: int
    high: int
    wanted: int

    @property
    def bin_bits(self) -> int:
        is_single_text = self.low >> _ROW_BITS == self.high >> _ROW_BITS
        return max(
            ((self.high - self.low) // _BINS).bit_length(),
            0 if is_single_text else _ROW_BITS,
        )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Build a ``ShardTree`` and return its ``assignments``. See ``ShardTree`` for edge case handling."""
    return ShardTree(
        docs,
        dimensions,
        target_bytes=target_bytes,
        n_shards=n_shards,
        tolerance=tolerance,
    ).assignments()


class ShardTree:
    """A k-d tree over the ``dimensions`` of a corpus, with one leaf per shard.

    Specify either ``target_bytes`` per shard or ``n_shards``. A document's size is its UTF-8 byte length plus
    ``RECORD_OVERHEAD``. A node spanning multiple shards is split along its widest dimension, relative to the whole
    corpus, at the size-weighted median, or at the corresponding quantile for an odd shard count. Non-numeric
    dimensions are ordered by hash. Slots are assigned in a deterministic pseudo-random order.

    Medians are computed from histograms of all rows, refined until the split error is within ``tolerance`` as a
    fraction of the shard size. Identical texts with identical metadata stay together unless that would exceed the
    tolerance. Building the tree reads the texts once and doesn't shuffle them.

    Null text is treated as empty, and null or non-finite coordinates as the minimum. Every input row is assigned
    once, even if its ``doc_id`` is null; rows with the same id and text share a shard. Documents are never split, so
    very large or very few documents leave shards skewed or empty. Other columns are ignored, and an empty corpus
    returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        dimensions: Sequence[str | Column],
        *,
        target_bytes: int | None = None,
        n_shards: int | None = None,
        tolerance: float = TOLERANCE,
    ):
        if (
            not dimensions
            or (target_bytes is None) == (n_shards is None)
            or (target_bytes or n_shards or 0) < 1
        ):
            raise ValueError(
                "Give at least one dimension and either a positive target_bytes or n_shards"
            )
        axis_cols = _axis_values(docs, dimensions)
        self._docs = docs
        self._metadata = _metadata(axis_cols)
        bound_aggs = {
            f"{agg_fn.__name__}_{name}": agg_fn(name)
            for name in axis_cols
            for agg_fn in (F.min, F.max)
        }
        metadata, metrics = checkpoint_with_metrics(
            docs.select(*self._metadata), total=F.sum("size"), **bound_aggs
        )
        total_bytes = metrics["total"] or 0
        self.n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
        if self.n_shards > MAX_SHARDS:
            raise ValueError(
                f"{self.n_shards} shards are more than {MAX_SHARDS}; choose larger ones"
            )

        self._coordinates = _coordinates(list(axis_cols), metrics)
        self._levels = []
        # A node's id is its first shard, and its span is the number of shards it covers.
        spans, tolerance_bytes = {
            0: self.n_shards
        }, tolerance * total_bytes / self.n_shards
        while spans := {node: span for node, span in spans.items() if span > 1}:
            self._levels.append(
                _split_nodes(
                    self._descend(metadata), spans, len(axis_cols), tolerance_bytes
                )
            )
            left_spans = {node: span // 2 for node, span in spans.items()}
            spans = left_spans | {
                node + left_spans[node]: span - left_spans[node]
                for node, span in spans.items()
            }
        self._leaves = checkpoint(
            self._descend(metadata).select(
                "doc_id", "size", "text_crc32", "shard", "row_hash"
            )
        )

    def assignments(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and a contiguous per-shard ``slot`` (both 0-based)."""
        return _with_slots(self._leaves, self.n_shards).select(
            "doc_id", "size", "text_crc32", "shard", "slot"
        )

    def write(self, output_dir: str) -> DataFrame:
        """Write the documents to ``shards/shard=N``, then write a ``manifest`` alongside them and return it.

        Input columns are preserved except one named ``shard``. Reading files in name order yields rows in slot order.
        The texts are shuffled once into equal-sized range partitions, so a large shard is written by several tasks.
        The manifest lists ``n_docs``, ``n_bytes`` and the ``crc32_sum`` of the texts for each non-empty shard.
        """
        store = Store(self._docs.sparkSession, output_dir)
        df = self._docs.select(
            struct("*").dropFields("shard").alias("row"), *self._metadata
        )
        ordered = self._descend(df).orderBy("shard", "row_hash", "doc_id")
        store.write("shards", ordered.select("row.*", "shard"), ["shard"])
        manifest_aggs = {
            "n_docs": count("*"),
            "n_bytes": F.sum("size"),
            "crc32_sum": try_sum("text_crc32"),
        }
        manifest = self._leaves.groupBy("shard").agg(
            *[expr.alias(name) for name, expr in manifest_aggs.items()]
        )
        return store.write("manifest", manifest)

    def _descend(self, df: DataFrame) -> DataFrame:
        """Add coordinates to metadata rows and set ``shard`` to each row's node at the deepest level built so far."""
        df = df.withColumns(self._coordinates | {"shard": lit(0)})
        for child_expr in self._levels:
            df = df.withColumn("shard", child_expr)
        return df


def _axis_values(
    docs: DataFrame, dimensions: Sequence[str | Column]
) -> dict[str, Column]:
    """Convert the dimensions to columns ``x0``, ``x1``, ..., each a finite double or null."""
    axis_cols = {}
    for axis, (dimension, field) in enumerate(
        zip(dimensions, docs.select(*dimensions).schema, strict=True)
    ):
        column = col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(field.dataType, NumericType):
            column = when(column.isNotNull(), xxhash64(column))
        axis_cols[f"x{axis}"] = when(
            F.abs(column.cast("double")) < math.inf, column.cast("double")
        )
    return axis_cols


def _metadata(axis_cols: dict[str, Column]) -> list[Column]:
    """Return the per-document metadata columns that the tree needs."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    return [
        col("doc_id"),
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        *[column.alias(name) for name, column in axis_cols.items()],
    ]


def _coordinates(
    axes: Sequence[str], bounds: dict[str, float | None]
) -> dict[str, Column]:
    """Min-max scale the axes to a common integer range, and add the ``tie`` and ``row_hash`` tiebreakers."""

    def quantize_axis(name: str) -> Column:
        low = bounds[f"min_{name}"] or 0.0
        high = bounds[f"max_{name}"] or 0.0
        normalized = coalesce(try_divide(col(name) - low, lit(high - low)), lit(0.0))
        return (normalized * (2**_COORDINATE_BITS - 1)).cast("long")

    row_hash = xxhash64("doc_id", "size", "text_crc32")
    text_bits = shiftrightunsigned(xxhash64("size", "text_crc32"), 64 - _TEXT_BITS)
    tiebreaker = shiftleft(text_bits, _ROW_BITS) + pmod(row_hash, lit(2**_ROW_BITS))
    return {name: quantize_axis(name) for name in axes} | {
        "tie": tiebreaker,
        "row_hash": row_hash,
    }


def _lookup_by_node(values: dict[int, int]) -> Column:
    """Look up the value for each row's node, or null if absent. JSON passes the array to the JVM in a single call."""
    by_node = [values.get(node) for node in range(max(values, default=0) + 1)]
    return get(from_json(lit(json.dumps(by_node)), "array<bigint>"), col("shard"))


def _split_nodes(
    points: DataFrame, spans: dict[int, int], n_axes: int, tolerance_bytes: float
) -> Column:
    """Split all nodes of one level and return each row's child node. Keys at or above the split key go right."""
    axis_names = [f"x{axis}" for axis in range(n_axes)]
    bounds = points.groupBy("shard").agg(
        F.sum("size"), array(*map(F.min, axis_names)), array(*map(F.max, axis_names))
    )
    split_axes, searches = {}, {}
    for node, size, mins, maxs in bounds.collect():
        if node in spans:
            widths = [high - low for low, high in zip(mins, maxs, strict=True)]
            axis = split_axes[node] = widths.index(max(widths))
            left_bytes = size * (spans[node] // 2) // spans[node]
            searches[node] = _Search(
                mins[axis] << _TIE_BITS, ((maxs[axis] + 1) << _TIE_BITS) - 1, left_bytes
            )
    key = shiftleft(
        get(array(*axis_names), _lookup_by_node(split_axes).cast("int")), _TIE_BITS
    ) + col("tie")
    split_keys = _find_weighted_splits(
        points.select("shard", "size", key.alias("key")), searches, tolerance_bytes
    )
    right_child = _lookup_by_node(
        {node: node + span // 2 for node, span in spans.items()}
    ).cast("int")
    # Keep this non-nullable, or Spark pushes a null check down through all levels, growing it fourfold at each.
    return coalesce(when(key >= _lookup_by_node(split_keys), right_child), col("shard"))


def _find_weighted_splits(
    df: DataFrame, searches: dict[int, _Search], tolerance_bytes: float
) -> dict[int, int]:
    """Return the lowest key of each node's right child. Each pass narrows the search to one histogram bin."""
    split_keys = {}
    while searches:
        low, high, target = (
            _lookup_by_node(dict(zip(searches, field)))
            for field in zip(*searches.values())
        )
        # Bins are aligned to powers of two, and separate duplicate texts only when the range contains nothing else.
        shifts = _lookup_by_node(
            {node: search.bin_bits for node, search in searches.items()}
        ).cast("int")
        in_range = col("key").between(low, high)
        bin_index = when(in_range, call_function("shiftright", col("key"), shifts))
        histogram = df.groupBy("shard", bin_index.alias("bin")).agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            F.sum(when(in_range, col("size"))).alias("size"),
        )
        cum_size = F.sum("size").over(Window.partitionBy("shard").orderBy("bin"))
        bins = histogram.select(
            "shard",
            "first",
            "last",
            "size",
            (target - cum_size + col("size")).alias("lacking"),
        )
        split_bins = bins.filter(
            (col("lacking") >= 0) & (col("lacking") < col("size"))
        ).collect()
        searches = {}
        for node, min_key, max_key, size, remaining_bytes in split_bins:
            if (
                min_key == max_key
                or min(remaining_bytes, size - remaining_bytes) <= tolerance_bytes
            ):
                split_keys[node] = (
                    min_key if 2 * remaining_bytes < size else max_key + 1
                )
            else:
                searches[node] = _Search(min_key, max_key, remaining_bytes)
    return split_keys


def _with_slots(points: DataFrame, n_shards: int) -> DataFrame:
    """Number each shard's rows in hash order. Hash ranges are numbered separately so no task sorts a whole shard."""
    block_bits = max(
        1,
        math.ceil(
            math.log2(
                _BLOCKS_PER_TASK
                * get_shuffle_partitions(points.sparkSession)
                / n_shards
            )
        ),
    )
    block_keys = ["shard", "block"]
    points = points.withColumn("block", shiftright("row_hash", 64 - block_bits))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    # Safe to broadcast: a few rows per shard or shuffle partition, regardless of the document count.
    base_offsets = (
        points.groupBy(*block_keys)
        .count()
        .select(*block_keys, preceding_rows.alias("base"))
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*block_keys).orderBy("row_hash", "doc_id"))
        - 1
    )
    with_offsets = points.withColumn("place", index_in_block).join(
        broadcast(base_offsets), block_keys
    )
    return with_offsets.withColumn("slot", col("base") + col("place"))
