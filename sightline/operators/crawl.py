"""Breadth-first crawler: each level is a table of URLs that is filtered, fetched and parsed."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.json_values import evaluate_once
from sightline.functions.text import strip
from sightline.functions.urls import resolve_url, url_host
from sightline.operators.ordered import with_position
from sightline.operators.pages import LISTING_LINKS, REPORT_LINKS, parse_fetches
from sightline.operators.robots import with_permission
from sightline.sources.scratch import materialize
from sightline.sources.web import CRAWL_DELAY_MS, Web


@dataclass(frozen=True)
class Hop:
    """Selects the links to follow from each page, with ``skip`` as offset and ``take`` as limit."""

    selector: str
    skip: int = 0
    take: int | None = None

    def follow(self, fetches: DataFrame, selectors: Sequence[str]) -> DataFrame:
        """Return the resolved ``url`` of each selected link in fetches parsed with ``selectors``."""
        hrefs = F.col("hrefs")[selectors.index(self.selector)]
        selected_hrefs = F.slice(
            hrefs, self.skip + 1, F.size(hrefs) if self.take is None else self.take
        )
        links = fetches.select("location", F.explode(selected_hrefs).alias("href"))
        trimmed = links.withColumn("href", strip("href"))
        return trimmed.select(
            evaluate_once(resolve_url("location", "href")).alias("url")
        )


# Crawl path: index -> states -> counties -> reports.
FULL_CRAWL = (Hop(LISTING_LINKS), Hop(LISTING_LINKS), Hop(REPORT_LINKS))
TEST_CRAWL = (Hop(LISTING_LINKS, take=1), Hop(LISTING_LINKS, skip=1), Hop(REPORT_LINKS))


@dataclass(frozen=True)
class CrawlLevel:
    """The URLs first discovered at one depth, and the parsed responses for the allowed ones."""

    urls: DataFrame
    fetches: DataFrame


def _check_robots(client: Web, urls: DataFrame) -> DataFrame:
    return materialize(with_permission(urls, client.robots(urls)))


def crawl(
    client: Web,
    start_urls: DataFrame,
    hops: Sequence[Hop] = FULL_CRAWL,
    with_records: bool = True,
) -> list[CrawlLevel]:
    """Crawl from the start URLs along ``hops``, deduplicating URLs and respecting robots.txt.

    Each page is parsed once. If report records are not needed, set ``with_records=False`` to parse
    only pages that may have links to follow. Raises ``ConnectionError`` if a live crawl cannot
    fetch any start page.
    """
    selectors = sorted({hop.selector for hop in hops})
    parse = partial(parse_fetches, selectors=selectors, with_records=with_records)
    is_partial = any(hop.take is not None for hop in hops)
    fetch_and_parse = (
        (lambda urls: materialize(parse(client.fetch(urls))))
        if is_partial
        else client.reader(parse)
    )
    levels: list[CrawlLevel] = []
    for hop in (None, *hops):
        frontier = (
            hop.follow(levels[-1].fetches, selectors)
            if hop
            else start_urls.select("url")
        )
        if levels:
            seen_urls = reduce(
                DataFrame.union, (level.urls.select("url") for level in levels)
            )
            frontier = frontier.distinct().join(seen_urls, "url", "anti")
        urls = _check_robots(
            client, frontier.distinct().withColumn("host", url_host("url"))
        )
        levels.append(CrawlLevel(urls, fetch_and_parse(urls.where("allowed"))))
        if (
            hop is None
            and client.is_live
            and levels[0].fetches.where("status = 200").isEmpty()
        ):
            raise ConnectionError("none of the start pages could be read")
    return levels


def build_visit_log(levels: Sequence[CrawlLevel]) -> DataFrame:
    """Return each URL's crawl ``level``, visit ``outcome`` and the ``fetch_id`` of its response."""
    urls = reduce(
        DataFrame.union,
        (
            level.urls.withColumn("level", F.lit(depth))
            for depth, level in enumerate(levels)
        ),
    )
    responses = reduce(
        DataFrame.union,
        (level.fetches.select("url", "fetch_id", "status") for level in levels),
    )
    outcome_sql = """CASE
        WHEN NOT allowed THEN 'forbidden'
        WHEN fetch_id IS NULL THEN 'missing'
        WHEN status = 200 THEN 'ok'
        ELSE 'failed'
    END AS outcome"""
    return urls.join(responses, "url", "left").selectExpr(
        "url", "level", outcome_sql, "fetch_id"
    )


def fetch_politely(
    client: Web, urls: DataFrame, delay_ms: int = CRAWL_DELAY_MS
) -> DataFrame:
    """Fetch the URLs that robots.txt allows, given distinct ``url`` and ``host`` rows.

    ``earliest_ms`` is the URL's offset in a per-host schedule, ordered by URL and spaced by
    ``delay_ms``.
    """
    checked_urls = _check_robots(client, urls)
    # URLs are skewed towards a few hosts, so always split each host's queue into ranges to number it.
    numbered = with_position(
        checked_urls.where("allowed"), ["host"], ["url"], split=True
    )
    scheduled = numbered.withColumn("earliest_ms", (F.col("position") - 1) * delay_ms)
    return (
        client.fetch(scheduled)
        .unionByName(checked_urls.where("NOT allowed"), allowMissingColumns=True)
        .select("url", "host", "allowed", "earliest_ms", "status", "html")
    )
