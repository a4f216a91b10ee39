"""Data profiling summaries over multiple columns, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_first,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    stddev_samp,
    struct,
)

from surveil.operators.ordered import running_total


def _unpivot_variables(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], data_type: str
) -> DataFrame:
    typed_df = df.select(*id_cols, *[col(name).cast(data_type) for name in columns])
    return typed_df.unpivot(list(id_cols), list(columns), "variable", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each ``value`` per ``variable``. Values are cast to string, and nulls are counted."""
    return (
        _unpivot_variables(df, [], columns, "string")
        .groupBy("variable", "value")
        .agg(count("*").alias("frequency"))
    )


def frequency_table(
    counts_df: DataFrame, group_cols: Sequence[str] = ("variable",)
) -> DataFrame:
    """Add percentages and running totals to the output of ``value_counts``, accumulating by value with nulls first."""
    order_by = [asc_nulls_first("value")]
    totals_df = running_total(
        counts_df, group_cols, order_by, col("frequency"), "cumulative_frequency"
    )
    return totals_df.select(
        *counts_df.columns,
        (100.0 * col("frequency") / col("group_total")).alias("percent"),
        "cumulative_frequency",
        (100.0 * col("cumulative_frequency") / col("group_total")).alias(
            "cumulative_percent"
        ),
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null (``n``) and null (``n_missing``) counts per ``variable``, even if the input is empty."""
    count_structs = [
        struct(
            lit(name).alias("variable"),
            count(name).alias("n"),
            (count("*") - count(name)).alias("n_missing"),
        )
        for name in columns
    ]
    return df.agg(array(*count_structs).alias("counts")).select(inline("counts"))


def describe_by(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each numeric ``variable`` per group."""
    agg_fns = {"n": count, "mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    grouped = _unpivot_variables(df, group_cols, columns, "double").groupBy(
        *group_cols, "variable"
    )
    return grouped.agg(
        *[agg_fn("value").alias(name) for name, agg_fn in agg_fns.items()]
    )


def distinct_counts(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return one row with each column's distinct non-null count. Approximate counts avoid shuffling the values."""
    count_fn = count_distinct if exact else approx_count_distinct
    return df.agg(*[count_fn(name).alias(name) for name in columns])
