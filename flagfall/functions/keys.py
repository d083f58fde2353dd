"""Hash keys derived from multiple columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hex digest of the values, cast to strings and joined with '|'.

    Nulls are skipped along with their separator, so rows that differ only in which column is null
    can collide. The key itself is never null.
    """
    return F.md5(F.concat_ws("|", *(part.cast("string") for part in parts)))


def fingerprint(*parts: Column) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, is sensitive to null positions."""
    return F.xxhash64(*parts, *(part.isNull() for part in parts))
