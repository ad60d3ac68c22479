"""Column functions for RFC 3986 URL resolution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_ORIGIN_PATTERN = rf"\A(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"
# Capture groups: origin, path, query (including the leading "?").
_URL_PARTS_PATTERN = rf"({_ORIGIN_PATTERN})([^?#]*)([^#]*)"
_HOST_PATTERN = rf"\A(?:{_SCHEME_PATTERN})?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def _parts(url: Column | str) -> list[Column]:
    return [F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    origin, path, query = _parts(url)
    terminated_path = F.regexp_replace(path, r"((?:\A|/)\.\.?)\z", "$1/")
    trimmed_path = F.regexp_replace(terminated_path, r"\A(?:\.\.?/)++", "")
    return F.concat(
        origin,
        F.aggregate(F.split(trimmed_path, "(?=/)"), F.lit(""), apply_segment),
        query,
    )


def resolve_url(base_url: Column | str, href: Column | str) -> Column:
    """Resolve ``href`` against ``base_url`` and return the absolute URL without its fragment."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base_url, pattern, 0)

    link = F.substring_index(href, "#", 1)
    base_dir = F.coalesce(
        F.regexp_substr(base_url, F.lit(f"{_ORIGIN_PATTERN}[^?#]*/")),
        F.concat(url_origin(base_url), F.lit("/")),
    )
    prefix = (
        F.when(link.startswith("//"), extract_base_prefix(rf"\A{_SCHEME_PATTERN}"))
        .when(link.startswith("/"), url_origin(base_url))
        .when(link.rlike(rf"\A{_SCHEME_PATTERN}"), "")
        .otherwise(base_dir)
    )
    absolute_url = F.concat(prefix, link)
    base_and_link = F.concat(base_url, F.lit("/"), link)
    return (
        F.when(link == "", F.substring_index(base_url, "#", 1))
        .when(link.startswith("?"), F.concat(extract_base_prefix("[^?#]*"), link))
        .when(
            base_and_link.contains("/.") | base_and_link.contains(":."),
            _remove_dot_segments(absolute_url),
        )
        .otherwise(absolute_url)
    )


def url_host(url: Column | str) -> Column:
    """Return the unnormalized host, without user info or port; empty if the URL has none."""
    return F.regexp_extract(url, _HOST_PATTERN, 1)


def url_origin(url: Column | str) -> Column:
    """Return the scheme and authority, such as ``https://example.org:8443``."""
    return F.regexp_extract(url, _ORIGIN_PATTERN, 0)


def request_target(url: Column | str) -> Column:
    """Return the HTTP request target: the path (``/`` if empty) and query."""
    _, path, query = _parts(url)
    return F.concat(F.coalesce(F.nullif(path, F.lit("")), F.lit("/")), query)
