"""URL, file-name and object-key rules, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the raw layer, and the source name the ledger stamps on each row
# (it is also the folder under the prefix that holds the landed files).
RAW_PREFIX = "bronze/"
DEFAULT_SOURCE = "inep"

# HTTP statuses that carry a redirect target in the Location header.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def route_format(url: Column) -> Column:
    """'csv' if the URL contains '.csv', else 'zip' if it contains '.zip', else 'unsupported'.

    Case-sensitive substring tests, csv first, so 'a.csv.zip' is routed as csv.
    """
    return (
        F.when(url.contains(".csv"), F.lit("csv"))
        .when(url.contains(".zip"), F.lit("zip"))
        .otherwise(F.lit("unsupported"))
    )


def base_name(path: Column) -> Column:
    """Text after the last '/', or the whole value when it has none. Not decoded."""
    return F.substring_index(path, "/", -1)


def object_key(source: Column, datasource: Column, filename: Column) -> Column:
    """'bronze/<source>/<datasource>/<filename>'; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) so that a missing part is not silently dropped.
    """
    return F.concat(F.lit(RAW_PREFIX), source, F.lit("/"), datasource, F.lit("/"), filename)


def _after_scheme(url: Column) -> Column:
    """Text after the first '://', NULL when there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """Lower-cased text between the first '://' and the next '/' (or the end)."""
    return F.lower(F.substring_index(_after_scheme(url), "/", 1))


def url_origin(url: Column) -> Column:
    """Scheme and host of a URL, e.g. 'https://host', with the host's case kept."""
    scheme = F.substring_index(url, "://", 1)
    host = F.substring_index(_after_scheme(url), "/", 1)
    return F.concat(scheme, F.lit("://"), host)


def redirect_target(url: Column, location: Column) -> Column:
    """Absolute redirect target: the Location as is when it holds '://', else origin + Location."""
    return F.when(location.contains("://"), location).otherwise(F.concat(url_origin(url), location))
