"""Null handling: missing-value normalization, null key filtering and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

from surveil.vocabulary import MISSING_TOKENS


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nullify_missing_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value placeholders with null. Matching is case- and whitespace-sensitive."""
    # Building the list as SQL takes one JVM call per column instead of several per token.
    tokens_sql = ", ".join(map(_quote_sql_string, tokens))
    return df.withColumns(
        {
            name: expr(f"IF(`{name}` IN ({tokens_sql}), NULL, `{name}`)")
            for name in columns
        }
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below the current projection.

    Catalyst pushes down a filter on a derived column by inlining the column's expression, which would parse
    every date and name twice. A generator blocks pushdown, and one over a single struct leaves the rows
    unchanged. It also blocks column pruning, so select the required columns first.
    """
    return df.select(inline(array(struct("*"))))


def drop_null_keys(df: DataFrame, keys: Sequence[str], *extra_cols: str) -> DataFrame:
    """Select ``keys`` and ``extra_cols``, dropping rows where any key is null."""
    return prevent_filter_pushdown(
        df.select(*dict.fromkeys([*keys, *extra_cols]))
    ).dropna(subset=list(keys))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())
