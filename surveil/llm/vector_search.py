"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

The index is a checkpointed table that stores each exact vector with a quantized copy of a few bits per component.
Search has two phases. The filter phase scans only the quantized vectors to bound every distance (the negated score),
which gives a lower bound on each query's k-th best score. The refinement phase visits only the blocks that could
reach that score, reading exact vectors in ascending order of distance lower bound until the top k are final.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from surveil.llm.approximation import CELL_BITS, ApproximationFile, QuantizationCells
from surveil.sources.scratch import checkpoint, checkpoint_with_metrics

BLOCK_COMPONENTS = 1 << 20
_BOUNDS_BATCH_SIZE = 1 << 21
# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
_MAX_SQUARED_LENGTH = 9.2e18
_BOUNDS_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "block": pa.int32(),
        "ceiling": pa.float64(),
        "floors": pa.list_(pa.float64()),
    }
)


def to_fixed_point(vector: str | Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``, or null if the result is non-finite or overflows 64 bits."""

    def convert_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, convert_component)


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    cell_bits: int = CELL_BITS,
    block_size: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``. To search the same vectors repeatedly, reuse a
    ``VectorIndex``. Neither ``cell_bits`` nor ``block_size`` affects the results.

    Vectors with the same ID as the query are excluded, and ties go to the smaller ``vec_id``. Rows are dropped if
    the ID, the vector or any component is null, or if scores could overflow 64 bits. Shorter vectors, including empty
    ones, are zero-padded. Duplicate vectors remain separate candidates, while queries are deduplicated. Other
    columns are ignored. The result is empty if either input is empty.
    """
    return VectorIndex(vectors_df, cell_bits, block_size).search(queries_df, k)


class VectorIndex:
    """Vector-approximation index, checkpointed in blocks of about ``block_size`` components.

    A task holds one block and one query batch of the same size at a time, however many queries target that block.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        cell_bits: int = CELL_BITS,
        block_size: int = BLOCK_COMPONENTS,
    ):
        if block_size < 1 or not 1 <= cell_bits <= 8:
            raise ValueError("block_size must be positive and cell_bits from 1 to 8")
        self._cell_bits = cell_bits
        self._block_size = block_size
        valid_df, n_rows, n_dims = _assign_row_ids(vectors_df)
        self._n_blocks = self._n_parts(n_rows, n_dims)
        blocks = valid_df.select(
            _hash_partition_id(self._n_blocks).alias("block"), "vec_id", "vector"
        ).groupBy("block")
        schema = (
            "block int, vec_id long, vector array<long>, cells binary, marks binary"
        )
        self._file = checkpoint(
            blocks.applyInArrow(lambda block: _quantise(block, cell_bits), schema)
        )

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches for each query. See ``top_inner_products`` for details."""
        candidates_df, metrics = checkpoint_with_metrics(
            self.visits(queries_df, k), width=F.max(size("vector"))
        )
        (max_queries,) = (
            candidates_df.groupBy("block").count().select(F.max("count")).first()
        )
        tiles = _cogroup_tiles(
            candidates_df, self._file, self._n_parts(max_queries, metrics["width"])
        )
        cell_bits = self._cell_bits
        scores_df = tiles.applyInArrow(
            lambda query_batch, block: _compute_exact_scores(
                query_batch, block, k, cell_bits
            ),
            "row long, query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("row").orderBy(desc("score"), "vec_id")
        )
        return scores_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def visits(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Scan the quantized vectors and pair each query with its candidate blocks.

        A ``block`` is a candidate if its scores could reach ``floor``, a lower bound on the query's k-th best score.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries_df, n_rows, n_dims = _assign_row_ids(
            queries_df.select("vec_id", "vector").distinct()
        )
        replicated_df = queries_df.withColumn(
            "block", _explode_partition_ids(self._n_blocks)
        )
        cell_bits = self._cell_bits
        bounds_df = _cogroup_tiles(
            replicated_df, self._file.drop("vector"), self._n_parts(n_rows, n_dims)
        ).applyInArrow(
            lambda query_batch, block: _compute_score_bounds(
                query_batch, block, k, cell_bits
            ),
            "row long, block int, ceiling double, floors array<double>",
        )
        window = Window.partitionBy("row").orderBy(desc("assured"))
        kth_bound = nth_value("assured", k).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        bounds_df = bounds_df.select(
            "row", "block", "ceiling", posexplode("floors").alias("place", "assured")
        )
        bounds_df = bounds_df.withColumn("floor", coalesce(kth_bound, lit(-math.inf)))
        candidates_df = bounds_df.filter(
            (col("place") == 0) & (col("ceiling") >= col("floor"))
        )
        return candidates_df.select("row", "block", "floor").join(queries_df, "row")

    def _n_parts(self, n_rows: int | None, n_dims: int | None) -> int:
        return max(1, math.ceil((n_rows or 0) * (n_dims or 1) / self._block_size))


def _assign_row_ids(df: DataFrame) -> tuple[DataFrame, int, int | None]:
    """Checkpoint valid rows with a unique ``row`` ID and return them with their count and maximum dimension."""
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    indexed_df = valid_df.withColumn("row", monotonically_increasing_id())
    checkpointed_df, metrics = checkpoint_with_metrics(
        indexed_df, n_rows=count("*"), width=F.max(size("vector"))
    )
    return checkpointed_df, metrics["n_rows"], metrics["width"]


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(F.hash("row"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _cogroup_tiles(
    queries_df: DataFrame, index_df: DataFrame, n_batches: int
) -> PandasCogroupedOps:
    """Cogroup each index block with each batch of queries that targets it."""
    queries_df = queries_df.withColumn("batch", _hash_partition_id(n_batches))
    index_df = index_df.withColumn("batch", _explode_partition_ids(n_batches))
    return queries_df.groupBy("block", "batch").cogroup(
        index_df.groupBy("block", "batch")
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate vectors to a block's dimension. Extra query components would only be multiplied by zero."""
    vectors = pc.list_slice(vectors.combine_chunks(), 0, n_dims)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _iter_sub_batches(query_batch: pa.Table, block: pa.Table) -> Iterator[pa.Table]:
    sub_batch_size = max(1, _BOUNDS_BATCH_SIZE // block.num_rows)
    return (
        query_batch.slice(start, sub_batch_size)
        for start in range(0, query_batch.num_rows, sub_batch_size)
    )


def _quantise(block: pa.Table, cell_bits: int) -> pa.Table:
    n_dims = max(1, pc.max(pc.list_value_length(block["vector"])).as_py())
    cells = QuantizationCells.of(_to_matrix(block["vector"], n_dims), cell_bits)
    return pa.table(
        {name: block[name] for name in block.column_names} | cells.packed(cell_bits)
    )


def _compute_score_bounds(
    query_batch: pa.Table, block: pa.Table, k: int, cell_bits: int
) -> pa.Table:
    """Return each query's score upper bound (``ceiling``) and top ``k`` lower bounds (``floors``) in the block."""
    if not query_batch.num_rows or not block.num_rows:
        return _BOUNDS_SCHEMA.empty_table()
    cells = QuantizationCells.unpacked(block, cell_bits)
    vec_ids = block["vec_id"].to_numpy()
    n_bounds = min(k, len(block))
    tables = []
    for sub_batch in _iter_sub_batches(query_batch, block):
        lower_bounds, upper_bounds = cells.bounds(
            _to_matrix(sub_batch["vector"], cells.width)
        )
        is_self_match = sub_batch["vec_id"].to_numpy()[:, None] == vec_ids
        lower_bounds[is_self_match] = upper_bounds[is_self_match] = -np.inf
        lower_bounds.partition(-n_bounds, axis=1)
        columns = [
            sub_batch["row"],
            pa.repeat(block["block"][0], len(sub_batch)),
            upper_bounds.max(axis=1),
        ]
        tables.append(
            pa.table(
                [*columns, lower_bounds[:, -n_bounds:].tolist()], schema=_BOUNDS_SCHEMA
            )
        )
    return pa.concat_tables(tables)


def _compute_exact_scores(
    query_batch: pa.Table, block: pa.Table, k: int, cell_bits: int
) -> pa.Table:
    results = []
    if query_batch.num_rows and block.num_rows:
        cells = QuantizationCells.unpacked(block, cell_bits)
        va_file = ApproximationFile(
            block["vec_id"].to_numpy(), _to_matrix(block["vector"], cells.width), cells
        )
        for sub_batch in _iter_sub_batches(query_batch, block):
            matrix = _to_matrix(sub_batch["vector"], cells.width)
            columns = [
                sub_batch[name].to_pylist() for name in ("row", "vec_id", "floor")
            ]
            for row_id, query_id, min_score, *query_args in zip(
                *columns, matrix, *va_file.bounds(matrix), strict=True
            ):
                results += [
                    (row_id, query_id, *hit)
                    for hit in va_file.best(query_id, *query_args, k, min_score)
                ]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 4).T),
        names=["row", "query_id", "vec_id", "score"],
    )
