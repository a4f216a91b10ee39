"""Date parsing and surveillance week helpers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_sub, dayofweek, regexp_replace, when

from surveil.functions.text import strip


class DateFormat(NamedTuple):
    """A date regex and an optional replacement string that reorders its groups to year-month-day."""

    pattern: str
    to_iso: str | None = None


_YEAR = r"((?!0000)[0-9]{4})"
_PART = r"([0-9]{1,2})"

YEAR_MONTH_DAY = DateFormat(rf"\A{_YEAR}-{_PART}-{_PART}\z")
MONTH_DAY_YEAR = DateFormat(rf"\A{_PART}/{_PART}/{_YEAR}\z", "$3-$1-$2")
DAY_MONTH_YEAR = DateFormat(rf"\A{_PART}-{_PART}-{_YEAR}\z", "$3-$2-$1")


def parse_date(
    text: Column, layouts: Sequence[DateFormat] = (YEAR_MONTH_DAY,)
) -> Column:
    """Parse the trimmed string with the first matching format; return null if none matches or the date is invalid.

    Selecting the format by regex and casting once avoids the exception that ``try_to_date`` throws and
    catches internally for every non-matching format.
    """
    trimmed = strip(text)
    iso_candidates = [
        when(
            trimmed.rlike(pattern),
            regexp_replace(trimmed, pattern, to_iso) if to_iso else trimmed,
        )
        for pattern, to_iso in layouts
    ]
    return coalesce(*iso_candidates).try_cast("date")


def parse_mixed_date(text: Column) -> Column:
    """Parse ``2021-03-09``, ``03/09/2021`` or day-first ``09-03-2021``, with or without zero padding."""
    return parse_date(text, (YEAR_MONTH_DAY, MONTH_DAY_YEAR, DAY_MONTH_YEAR))


def week_start(day: Column) -> Column:
    """Truncate a date to the start of its Sunday-to-Saturday week."""
    return date_sub(day, dayofweek(day) - 1)
