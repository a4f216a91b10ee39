"""Extract URL components. The scheme is optional, and a null URL yields null components."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"


def url_host(url: str | Column) -> Column:
    """Return the lowercase host, without user info or port."""
    return lower(regexp_extract(url, _URL_PATTERN, 1))


def url_section(url: str | Column) -> Column:
    """Return the first directory in the path, or an empty string if there is none."""
    return regexp_extract(url, _URL_PATTERN, 2)
