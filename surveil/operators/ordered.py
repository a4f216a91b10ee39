"""Ordered window calculations over groups too large for a single task.

A standard window sorts an entire group in one task. These operators split each group into consecutive blocks and run
the window within each block. Only a few summary rows per block are combined to carry results across block boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    when,
)

from surveil.operators.nulls import null_safe_join
from surveil.operators.skew import Lookup
from surveil.sources.scratch import checkpoint

_BLOCK = "_block"


def balanced_block_size(df: DataFrame, order_col: str) -> int:
    """Return a block size for which rows per block and summaries per group both scale as sqrt(group size)."""
    (max_position,) = df.agg(F.max(F.abs(order_col))).first()
    return 4 * math.isqrt(max_position or 0) + 1


def _with_block(df: DataFrame, order_col: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLOCK, floor(col(order_col) / block_size))


def _preceding_window(keys: Sequence[str], *order_by: Column | str):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per key including the current row, and ``group_total``.

    The blocks are range partitions, checkpointed so that both passes see the same partition boundaries.
    """
    blocks_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(_BLOCK, spark_partition_id())
    )
    block_sums_df = blocks_df.groupBy(*keys, _BLOCK).agg(F.sum(value).alias("_sum"))
    offsets_df = block_sums_df.select(
        *keys,
        _BLOCK,
        coalesce(F.sum("_sum").over(_preceding_window(keys, _BLOCK)), lit(0)).alias(
            "_offset"
        ),
        F.sum("_sum").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    block_window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = null_safe_join(blocks_df, offsets_df, [*keys, _BLOCK])
    return joined_df.withColumn(
        output_col, col("_offset") + F.sum(value).over(block_window)
    ).drop(_BLOCK, "_offset")


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_size: int,
) -> DataFrame:
    """Add ``output_col``, the last non-null value of ``value_col`` before the current row.

    ``order_col`` must hold integers that are unique within each key.
    """
    blocks_df = _with_block(df, order_col, block_size)
    non_null_position = when(col(value_col).isNotNull(), col(order_col))
    last_values_df = blocks_df.groupBy(*keys, _BLOCK).agg(
        max_by(value_col, non_null_position).alias("_last")
    )
    carry_df = last_values_df.withColumn(
        "_last", last("_last", ignorenulls=True).over(_preceding_window(keys, _BLOCK))
    )
    prev_in_block = last(value_col, ignorenulls=True).over(
        _preceding_window([*keys, _BLOCK], order_col)
    )
    joined_df = Lookup(carry_df, [*keys, _BLOCK]).join(blocks_df, spread_by=order_col)
    return joined_df.withColumn(output_col, coalesce(prev_in_block, "_last")).drop(
        _BLOCK, "_last"
    )


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: dict[str, Column],
    n: int,
    block_size: int,
) -> DataFrame:
    """Add a rolling sum over the key's previous ``n`` rows for each ``{name: value}``; null for the key's first row.

    Only the first ``n`` rows of a block depend on earlier blocks, and only on the last ``n`` rows of those
    blocks. A second window is therefore applied to just these boundary rows, across blocks.
    """

    def add_rolling_sums(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols).orderBy(order_col).rowsBetween(-n, -1)
        )
        return input_df.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(order_col)
    flagged_df = _with_block(df, order_col, block_size).withColumns(
        {
            "_head": lag(order_col, n).over(block_window).isNull(),
            "_tail": lead(order_col, n).over(block_window).isNull(),
        }
    )
    interior_df = add_rolling_sums(flagged_df, [*keys, _BLOCK]).filter(~col("_head"))
    head_df = add_rolling_sums(
        flagged_df.filter(col("_head") | col("_tail")), keys
    ).filter("_head")
    return interior_df.unionByName(head_df).drop(_BLOCK, "_head", "_tail")
