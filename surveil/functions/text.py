"""String trimming, padding and case conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    initcap,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    when,
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    whitespace = "".join(map(chr, WHITE_SPACE))
    # Trimming cost grows with the size of the trim set, so use only ASCII whitespace for ASCII strings.
    is_ascii = length(text) == octet_length(text)
    return btrim(
        text,
        when(is_ascii, "".join(filter(str.isascii, whitespace))).otherwise(whitespace),
    )


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; unlike plain ``lpad``, this never truncates longer values."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``e. coli o157:h7`` becomes ``E. Coli O157:H7``.

    ``initcap`` starts a word only after a space, so each run borrows one for the call. That keeps the
    expression inside generated code, which a lambda over the runs would not.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    capitalized = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(capitalized)


def is_digits(text: Column, width: int | None = None) -> Column:
    """Check that the string consists of exactly ``width`` ASCII digits, or one or more if ``width`` is ``None``."""
    quantifier = "+" if width is None else f"{{{width}}}"
    return text.rlike(rf"\A[0-9]{quantifier}\z")
