"""Send HTTP requests for a DataFrame of URLs."""

import time
import urllib.error
import urllib.request
from collections import OrderedDict
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from sightline.sources.scratch import materialize

Transport = Callable[[str], tuple[int, str | bytes]]
"""Fetches one URL inside a task. Returns ``(status, body)``, or raises ``OSError`` on no response.

For a redirect, the body is the ``Location`` header.
"""

REDIRECTS = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 5

_TIMEOUT_S = 30
_RESPONSE_BATCH_SIZE = 64


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disable automatic redirects, which could hit a disallowed URL or leak a key to another host."""

    def redirect_request(self, *_):
        return None


def _request(url: str) -> tuple[int, bytes, str]:
    if not is_http_url(url):
        raise OSError("only http and https are requested")
    encoded_url = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    request = urllib.request.Request(encoded_url, headers={"User-Agent": "sightline"})
    try:
        response = urllib.request.build_opener(_NoRedirectHandler).open(
            request, timeout=_TIMEOUT_S
        )
    except urllib.error.HTTPError as error:
        response = error
    with response:
        if response.status in REDIRECTS:
            return (
                response.status,
                response.headers.get("Location", "").encode("latin-1"),
                "utf-8",
            )
        return (
            response.status,
            response.read(),
            response.headers.get_content_charset("utf-8"),
        )


def is_http_url(path: str) -> bool:
    return urlsplit(str(path)).scheme in ("http", "https")


def http_get(url: str) -> tuple[int, str]:
    """Return the status and decoded body of ``url``. This is the default text transport."""
    status, content, charset = _request(url)
    return status, content.decode(charset, "replace")


def http_download(url: str) -> tuple[int, bytes]:
    """Return the status and raw body of ``url``. This is the default binary transport."""
    return _request(url)[:2]


def with_redirects(transport: Transport, delay_s: float = 0) -> Transport:
    """Wrap ``transport`` to follow up to five redirects, for URLs not subject to robots.txt."""

    def follow_redirects(url: str) -> tuple[int, str | bytes]:
        status, body = transport(url)
        for _ in range(MAX_REDIRECTS):
            if status not in REDIRECTS or not body:
                break
            time.sleep(delay_s)
            url = urljoin(url, body.decode() if isinstance(body, bytes) else body)
            status, body = transport(url)
        return status, body

    return follow_redirects


def fetch_urls(
    requests_df: DataFrame,
    transport: Transport,
    delay_s: float = 0,
    binary: bool = False,
) -> DataFrame:
    """Fetch each row's ``url`` and add ``fetched_at``, ``status`` and ``body`` columns.

    Each task waits at least ``delay_s`` seconds between requests to the same ``host``. A failed
    request gets a null status and does not affect the others. Responses are materialized because
    re-evaluating a lazy plan would resend the requests; only a retried task can still resend its own.
    """

    def fetch(url: str | None) -> tuple:
        try:
            status, body = (None, None) if url is None else transport(url)
        except (OSError, HTTPException, ValueError, LookupError):
            status, body = None, None
        return int(time.time()), status, body

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Wait first, since a previous task may have just sent a request to one of these hosts.
        time.sleep(delay_s)
        next_allowed_at: OrderedDict[str, float] = OrderedDict()

        def fetch_throttled(row: dict) -> tuple:
            host = row.get("host")
            time.sleep(max(0, next_allowed_at.pop(host, 0) - time.monotonic()))
            response = fetch(row["url"])
            now = time.monotonic()
            next_allowed_at[host] = now + delay_s
            while next(iter(next_allowed_at.values())) < now:
                next_allowed_at.popitem(last=False)
            return response

        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSE_BATCH_SIZE):
                chunk = batch.slice(start, _RESPONSE_BATCH_SIZE)
                epoch_seconds, statuses, bodies = zip(
                    *map(fetch_throttled, chunk.to_pylist())
                )
                timestamps = pa.array(epoch_seconds, pa.timestamp("s")).cast(
                    pa.timestamp("us")
                )
                yield (
                    chunk.append_column("fetched_at", timestamps)
                    .append_column("status", pa.array(statuses, pa.int32()))
                    .append_column(
                        "body", pa.array(bodies, pa.binary() if binary else pa.string())
                    )
                )

    schema = (
        StructType(list(requests_df.schema))
        .add("fetched_at", TimestampNTZType())
        .add("status", IntegerType())
        .add("body", BinaryType() if binary else StringType())
    )
    return materialize(requests_df.mapInArrow(fetch_batches, schema))
