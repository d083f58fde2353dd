"""Column expressions for parsing and normalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host, the path, and the query (including "?") after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Return the lowercased host with any port or user; empty if `url` is null or lacks `://`."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Return the path without the query or fragment; empty if `url` is null or lacks `://`."""
    return _extract_url_part(url, 2)


def url_key(url: Column) -> Column:
    """A key that sorts a domain's URLs together: `org,example,blog)/a?b` for a page of that blog.

    The scheme, user, port, a leading `www.`, the fragment and the case of A to Z do not count. All
    URLs without a host, null included, have the key `)/`.
    """
    host = F.regexp_replace(url_host(url), r"(?s)\A(.*@)?(www\.)?|\.?(:[0-9]*)?\z", "")
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    path_query = F.concat(F.substr(url_path(url), F.lit(2)), _extract_url_part(url, 3))
    return F.regexp_replace(
        F.concat(labels, F.lit(")/"), lower_ascii(path_query)), r"[\x00-\x20]", "%20"
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)
