"""Densify sparse results so that combinations without data also get a row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.types import ArrayType

from surveil.operators.skew import get_shuffle_partitions

MAX_INLINE_LEVELS = 1_000
# Maximum number of levels to explode without repartitioning first.
MAX_LEVELS_IN_PLACE = 16


def cross_join_levels(
    df: DataFrame, levels_df: DataFrame, max_inline: int = MAX_INLINE_LEVELS
) -> DataFrame:
    """Cross join ``df`` with the distinct values of the single-column ``levels_df``, such as years or conditions.

    Up to ``max_inline`` levels are exploded from an array literal, avoiding a join. Beyond that, the levels are
    hashed into buckets and the rows are replicated to each bucket. In both cases the partition count is fixed before
    the fan-out, since Spark would otherwise size the partitions based on the small input.
    """
    (level_field,) = levels_df.schema.fields
    levels_df, n_partitions = levels_df.distinct(), get_shuffle_partitions(
        df.sparkSession
    )
    values = [row[0] for row in levels_df.limit(max_inline + 1).collect()]
    if len(values) <= max_inline:
        base_df = (
            df
            if len(values) <= MAX_LEVELS_IN_PLACE
            else df.repartition(n_partitions, *df.columns)
        )
        return base_df.withColumn(
            level_field.name, explode(lit(values).cast(ArrayType(level_field.dataType)))
        )
    bucketed_df = levels_df.withColumn(
        "_tile", pmod(F.hash(level_field.name), lit(n_partitions))
    ).repartition(n_partitions, "_tile")
    replicated_df = df.withColumn(
        "_tile", explode(sequence(lit(0), lit(n_partitions - 1)))
    ).repartition(n_partitions, "_tile")
    return replicated_df.join(bucketed_df.hint("merge"), "_tile").drop("_tile")
