"""Audits of the crawled sites, based on the fetch log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.urls import url_host
from sightline.operators.graph import breadth_first_search
from sightline.operators.ordered import with_window_columns
from sightline.operators.pages import extract_page_links, filter_successful_fetches
from sightline.operators.skew import has_hot_keys, lookup_join
from sightline.sources.scratch import materialize
from sightline.sources.web import INDEX_PAGE, get_latest_fetches

_IS_GONE = "status IN (404, 410)"


def _get_latest_fetches_and_links(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest fetch per URL (without HTML) and those pages' ``(source, target)`` links."""
    latest_fetches = materialize(get_latest_fetches(fetches.drop("html")))
    pages = filter_successful_fetches(
        fetches.join(latest_fetches.select("fetch_id"), "fetch_id", "semi"), "url"
    )
    return latest_fetches, extract_page_links(pages, {"any": "a"}).selectExpr(
        "url AS source", "target"
    )


def find_dead_links(fetches: DataFrame) -> DataFrame:
    """Find link targets on crawled hosts that were never fetched, are gone or return an error."""
    latest_fetches, links = _get_latest_fetches_and_links(fetches)
    referrer_stats = links.groupBy("target").agg(
        F.count_distinct("source").alias("referrers"),
        F.min("source").alias("first_referrer"),
    )
    statuses = latest_fetches.selectExpr("url AS target", "fetch_id", "status")
    dead_links = referrer_stats.join(statuses, "target", "left").where(
        "status IS DISTINCT FROM 200"
    )
    with_host = materialize(dead_links.withColumn("host", url_host("target")))
    return lookup_join(
        with_host, fetches.select("host").distinct(), ["host"], "semi"
    ).selectExpr(
        "target",
        f"CASE WHEN fetch_id IS NULL THEN 'never_fetched' WHEN {_IS_GONE} THEN 'gone' ELSE 'error' END"
        " AS problem",
        "status",
        "referrers",
        "first_referrer",
    )


def detect_page_events(fetches: DataFrame) -> DataFrame:
    """Return the fetches where a page ``appeared``, ``changed``, ``vanished`` or ``returned``.

    Statuses other than 200, 404 and 410 are inconclusive and ignored. Response bodies are compared
    by SHA-256 hash, so they are never shuffled.
    """
    page_states = fetches.where(f"status = 200 OR {_IS_GONE}").selectExpr(
        "fetch_id",
        "url",
        "fetched_at",
        "(status = 200 AS present, unhex(sha2(html, 256)) AS content) AS page",
    )
    with_previous = with_window_columns(
        page_states,
        ["url"],
        ["fetched_at", "fetch_id"],
        split=has_hot_keys(page_states, ["url"]),
        totals={"times_present": F.expr("int(page.present)")},
        previous={"before": "page"},
    )
    event_sql = """CASE
        WHEN NOT page.present THEN if(before.present, 'vanished', NULL)
        WHEN times_present = 1 THEN 'appeared'
        WHEN NOT before.present THEN 'returned'
        WHEN page.content IS DISTINCT FROM before.content THEN 'changed'
    END AS event"""
    return with_previous.selectExpr("fetch_id", "url", "fetched_at", event_sql).where(
        "event IS NOT NULL"
    )


def compute_link_depths(fetches: DataFrame) -> DataFrame:
    """Compute each fetched URL's minimum link depth from an index page, and its parent page."""
    latest_fetches, links = _get_latest_fetches_and_links(fetches)
    urls = latest_fetches.select("url")
    roots = urls.where(F.col("url").endswith(INDEX_PAGE))
    reachable = breadth_first_search(roots, materialize(links))
    return urls.join(reachable.withColumnRenamed("node", "url"), "url", "left")
