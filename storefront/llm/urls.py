"""Column expressions that extract the normalized host and path from a URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_size,
    btrim,
    coalesce,
    element_at,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    try_url_decode,
    when,
)

_URL_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+"  # scheme
    r"(?:[^/\\?#]*@)?+"  # userinfo
    r"(\[[0-9A-Fa-f:.]{2,45}\]|[^\s/\\?#:]{1,254}+)"  # host, up to the DNS length limit
    r"(?::\d*+)?"  # port
    r"([/\\][^?#]*+)?"  # path
    r"(?:[?#]|\s*$)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without leading or trailing dots, or null if missing or invalid."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def extract_domain_suffixes(host: Column) -> Column:
    """Return a host and its parent domains (a.b.org, b.org, org). IP addresses have no parents."""
    depth = when(host.rlike(_IP_ADDRESS_PATTERN), 1).otherwise(
        array_size(split(host, r"\."))
    )
    split_limits = sequence(lit(1), depth)
    suffixes = transform(
        split_limits, lambda n: element_at(split(host, lit(r"\."), n), -1)
    )
    return when(host.isNotNull(), suffixes)


def extract_path_segments(url: Column | str) -> Column:
    """Return the percent-decoded path segments, with ``.`` and ``..`` resolved."""
    raw = trim(regexp_extract(url, _URL_PATTERN, 2))
    # Preserve plus signs, and percent signs that don't start an escape sequence, when decoding.
    escaped = regexp_replace(
        regexp_replace(raw, r"%(?!\p{XDigit}{2})", "%25"), r"\+", "%2B"
    )
    decoded = coalesce(try_url_decode(escaped), raw)
    segments = array_remove(regexp_extract_all(decoded, lit(r"[^/\\]+"), 0), ".")

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return when(raw.rlike(r"(?i)(\.|%2e){2}"), resolved).otherwise(segments)


def extract_section(url: Column | str) -> Column:
    """Return the first path segment, or null for the root path."""
    return get(extract_path_segments(url), 0)
