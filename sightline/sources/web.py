"""Web clients for the crawler that fetch live pages or replay recorded fetches."""

from collections.abc import Callable
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.urls import resolve_url, url_host, url_origin
from sightline.operators.merge import first_per_key
from sightline.operators.robots import with_permission
from sightline.operators.skew import lookup_join
from sightline.sources.http import (
    MAX_REDIRECTS,
    REDIRECTS,
    Transport,
    fetch_urls,
    with_redirects,
    http_get,
)
from sightline.sources.scratch import materialize, materialize_with_count

CRAWL_DELAY_MS = 250
INDEX_PAGE = "/index.html"

# Maximum number of URLs to push down as a filter when scanning the recorded fetches.
_MAX_FILTER_URLS = 1000

Transform = Callable[[DataFrame], DataFrame]


class Web(Protocol):
    is_live: bool

    def robots(self, urls: DataFrame) -> DataFrame:
        """Return ``(host, body)`` of the robots.txt files for rows of ``url`` and ``host``."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Add ``fetch_id``, ``fetched_at``, ``status`` and ``html`` to distinct URLs.

        ``location`` is the final URL after redirects. URLs with no fetch record are omitted
        from the result.
        """

    def reader(self, parse: Transform) -> Transform:
        """Return a transform that fetches and parses URLs, for crawls that request most pages."""


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the most recent fetch for each URL."""
    return first_per_key(fetches, ["url"], [F.desc("fetched_at"), F.desc("fetch_id")])


class RecordedWebClient:
    """Replays recorded fetches, returning the latest one for each URL."""

    is_live = False

    def __init__(self, fetches: DataFrame, robots_files: DataFrame):
        self._fetches = fetches
        self._robots_files = robots_files

    def urls(self) -> DataFrame:
        return get_latest_fetches(self._fetches).select("url", "host")

    def index_urls(self) -> DataFrame:
        return (
            self._fetches.where(F.col("url").endswith(INDEX_PAGE))
            .select("url")
            .distinct()
        )

    def robots(self, urls: DataFrame) -> DataFrame:
        return self._robots_files

    def _answers(self) -> DataFrame:
        return self._fetches.drop("host").withColumn("location", F.col("url"))

    def fetch(self, urls: DataFrame) -> DataFrame:
        responses = self._answers()
        url_rows = urls.select("url").take(_MAX_FILTER_URLS + 1)
        if len(url_rows) <= _MAX_FILTER_URLS:
            responses = responses.where(
                F.col("url").isin([row.url for row in url_rows])
            )
        return get_latest_fetches(lookup_join(responses, urls, ["url"], "inner"))

    def reader(self, parse: Transform) -> Transform:
        """Parse all page bodies once, before any shuffle; each crawl level joins the result."""
        parsed = materialize(get_latest_fetches(parse(self._answers())))
        return lambda urls: lookup_join(parsed, urls, ["url"], "inner")


class LiveWebClient:
    """Fetches pages over HTTP, assigning each host to a single task that enforces the crawl delay.

    The per-host request rate is limited by that delay rather than by cluster size, so throughput
    scales with the number of hosts. Speculative execution would duplicate requests and must be off.
    """

    is_live = True

    def __init__(self, transport: Transport = http_get, delay_ms: int = CRAWL_DELAY_MS):
        self._transport = transport
        self._delay_s = delay_ms / 1000
        self._robots_files: DataFrame | None = None

    def _request(self, urls: DataFrame, transport: Transport) -> DataFrame:
        num_partitions = urls.sparkSession.sparkContext.defaultParallelism
        # Sorting by hash interleaves hosts, so a task can fetch from others during one host's delay.
        partitioned = urls.repartition(
            num_partitions, F.lower("host")
        ).sortWithinPartitions(F.xxhash64("url"))
        return fetch_urls(partitioned, transport, self._delay_s)

    def robots(self, urls: DataFrame) -> DataFrame:
        """Fetch and cache robots.txt once per host.

        A missing file allows all URLs; an unreachable one disallows all URLs.
        """
        cached = self._robots_files
        hosts = urls.groupBy("host").agg(
            F.concat(F.max(url_origin("url")), F.lit("/robots.txt")).alias("url")
        )
        uncached_hosts = hosts if cached is None else hosts.join(cached, "host", "anti")
        fetched = self._request(
            uncached_hosts, with_redirects(self._transport, self._delay_s)
        ).select(
            "host",
            F.when(F.col("status") < 300, F.col("body"))
            .when(F.col("status").between(300, 499), None)
            .otherwise("User-agent: *\nDisallow: /")
            .alias("body"),
        )
        self._robots_files = fetched if cached is None else cached.union(fetched)
        return self._robots_files

    def reader(self, parse: Transform) -> Transform:
        return lambda urls: materialize(parse(self.fetch(urls)))

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch URLs, following up to five redirects where the target's robots.txt allows it."""
        responses = self._request(urls, self._transport).withColumn(
            "location", F.col("url")
        )
        response_columns = ["fetched_at", "status", "body", "location"]
        completed = []
        is_redirect = F.col("status").isin(*REDIRECTS) & (F.col("body") != "")
        for _ in range(MAX_REDIRECTS):
            targets = responses.where(is_redirect).select(
                resolve_url("location", "body").alias("url")
            )
            targets_with_host = targets.distinct().withColumn("host", url_host("url"))
            targets, target_count = materialize_with_count(targets_with_host)
            if not target_count:
                break
            allowed = with_permission(targets, self.robots(targets)).where("allowed")
            next_hop = self._request(allowed, self._transport).withColumn(
                "location", F.col("url")
            )
            next_hop = next_hop.select(F.col("url").alias("target"), *response_columns)
            with_target = responses.withColumn(
                "target", F.when(is_redirect, resolve_url("location", "body"))
            )
            completed.append(
                lookup_join(with_target, next_hop, ["target"], "anti").drop("target")
            )
            followed = lookup_join(
                with_target.drop(*response_columns), next_hop, ["target"], "inner"
            )
            responses = materialize(followed.drop("target"))
        responses = reduce(
            DataFrame.unionByName, completed, responses
        ).withColumnRenamed("body", "html")
        return responses.withColumn("fetch_id", F.xxhash64("url", "fetched_at"))
