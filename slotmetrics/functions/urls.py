"""Host and domain extraction from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
)

# Matches the scheme, optional user info, then host and port. parse_url would reject a space anywhere in the path.
_HOST_AND_PORT = r"\A[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#]*@)?([^/?#]*)"


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port. Return null if the URL has no host."""
    host = regexp_replace(regexp_extract(url, _HOST_AND_PORT, 1), r":[0-9]*+\z", "")
    return nullif(lower(host), lit(""))


def base_domain(host: Column) -> Column:
    """Return the last two labels of a host. No public suffix list is used: ``shop.example.co.uk`` gives ``co.uk``."""
    return substring_index(host, ".", -2)
