"""Group overlapping or nearby date intervals into spells (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when


def with_spell_start(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add ``spell_start``, the first day of the spell that each interval belongs to.

    An interval begins a new spell if it starts more than ``max_gap`` days after all earlier intervals for its key
    have ended. Each key is sorted in a single task, so pre-aggregate to about one interval per key and day;
    the date range then bounds the partition size.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_prev_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = coalesce(datediff(start_col, max_prev_end) > max_gap, lit(True))
    flagged_df = df.withColumn("spell_start", when(is_new_spell, col(start_col)))
    return flagged_df.withColumn("spell_start", F.max("spell_start").over(window))
