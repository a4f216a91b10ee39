"""0/1 indicator columns."""

from pyspark.sql import Column
from pyspark.sql.functions import upper, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_flag(value: Column) -> Column:
    """Return 1 if the value is null, else 0."""
    return flag(value.isNull())


def present_flag(text: Column) -> Column:
    """Return 1 if the string is neither null nor empty, else 0."""
    return flag(text != "")


def yes_no(answer: Column) -> Column:
    """Map exact matches of ``Yes`` to 1 and ``No`` to 0, and anything else to null."""
    return when(answer == "Yes", 1).when(answer == "No", 0)


def keyword_flags(text: Column, keywords: dict[str, str]) -> dict[str, Column]:
    """Build one indicator per ``{column name: keyword}`` entry, using a case-insensitive substring match."""
    upper_text = upper(text)
    return {
        name: flag(upper_text.contains(keyword.upper()))
        for name, keyword in keywords.items()
    }
