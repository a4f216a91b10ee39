"""Helpers for running vectorized code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surveil.llm.arrays import lengths_to_offsets

SLICE_SIZE = 1 << 20
# Fixed per-row overhead added to the content size, so that slices of very small rows are bounded too.
_ROW_SIZE = 256


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def iter_slices(
    columns: Sequence[pa.Array], slice_size: int = SLICE_SIZE
) -> Iterator[slice]:
    """Split text or list columns into row slices of up to ``slice_size`` bytes or items, plus at most one row."""
    # Python workers are reused across tasks, and Arrow would otherwise retain memory from earlier batches.
    pa.default_memory_pool().release_unused()
    lengths = sum(
        (pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length)(
            column
        )
        .fill_null(0)
        .to_numpy()
        for column in columns
    )
    slice_ids = lengths_to_offsets(lengths + _ROW_SIZE)[:-1] // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(slice_ids)]))


def map_slices(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to slices of ``input_cols``, replacing them with the columns declared in ``output_ddl``."""
    input_indices = [df.columns.index(name) for name in input_cols]
    other_indices = [i for i in range(len(df.columns)) if i not in input_indices]
    schema = StructType(
        [*(df.schema[i] for i in other_indices), *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[i] for i in input_indices]
            for row_slice in iter_slices(columns, slice_size):
                outputs = func(*[column[row_slice] for column in columns])
                yield pa.record_batch(
                    [*(batch[i][row_slice] for i in other_indices), *outputs],
                    schema=arrow_schema,
                )

    # Use positional column names, since Spark would parse a dot in a name as nested field access.
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]).mapInArrow(
        process_partition, schema
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to each slice. Intended for outputs much smaller than the texts."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices([texts], slice_size)]
        )

    return arrow_udf(run, return_type)


class WorkerSingleton:
    """An object built lazily from broadcast plain data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
