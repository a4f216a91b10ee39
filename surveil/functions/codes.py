"""Standardization of coded fields and geographic keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    replace,
    substring,
    try_element_at,
    upper,
    when,
)

from surveil.functions.flags import flag
from surveil.functions.text import is_digits, strip, zero_pad
from surveil.vocabulary import PLACEHOLDER_MRN, PLACEHOLDER_ZIP, UNKNOWN

CODE_WIDTH = 5


def standardize_codes(
    code: Column,
    aliases: Mapping[str, Sequence[str]],
    default: str = UNKNOWN,
    ignore_case: bool = False,
) -> Column:
    """Map a code to its standard value using ``{standard value: codes}``, falling back to ``default``."""
    if ignore_case:
        code = upper(code)
        aliases = {
            value: [alias.upper() for alias in codes]
            for value, codes in aliases.items()
        }
    return coalesce(
        *[when(code.isin(*codes), value) for value, codes in aliases.items()],
        lit(default)
    )


def restrict_to_allowed(
    code: Column, allowed: Sequence[str], default: str = UNKNOWN
) -> Column:
    """Replace nulls and values not in ``allowed`` with ``default``."""
    return when(code.isin(*allowed), code).otherwise(default)


def categorize_by_prefix(
    code: Column,
    categories: Mapping[str, str],
    default: str = UNKNOWN,
    length: int = 1,
    ignore_case: bool = True,
) -> Column:
    """Look up the code's prefix in ``{uppercase prefix: category}``, falling back to ``default``."""
    prefix = substring(code, 1, length)
    category_map = create_map(
        *[lit(text) for entry in categories.items() for text in entry]
    )
    return coalesce(
        try_element_at(category_map, upper(prefix) if ignore_case else prefix),
        lit(default),
    )


def diagnosis_key(code: Column) -> Column:
    """Normalize a diagnosis code for comparison: trim, uppercase and remove dots."""
    return replace(upper(strip(code)), lit("."))


def area_code(text: Column) -> Column:
    """Trim a county or ZIP code and restore its leading zeros."""
    return zero_pad(strip(text), CODE_WIDTH)


def extract_state_fips(county_fips: Column) -> Column:
    return substring(county_fips, 1, 2)


def fips_valid(county_fips: Column) -> Column:
    """Return 1 if the county FIPS code is exactly five digits, else 0."""
    return flag(is_digits(county_fips, CODE_WIDTH))


def zip_valid(zip_code: Column, width: int | None = CODE_WIDTH) -> Column:
    """Return 1 for a non-placeholder ZIP code of ``width`` digits (any length if ``None``), else 0."""
    return flag(is_digits(zip_code, width) & (zip_code != PLACEHOLDER_ZIP))


def is_valid_mrn(mrn: Column) -> Column:
    """Check that a medical record number identifies a patient, i.e. is neither null nor the placeholder."""
    return mrn.isNotNull() & (mrn != PLACEHOLDER_MRN)
