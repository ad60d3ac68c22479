"""Row-by-row reference implementation of the scraper, using the standard library."""

import re
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin, urlsplit
from urllib.robotparser import RobotFileParser

from sightline.schemas import REPORTS, external_name


class Page(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [
            {"tag": None, "classes": [], "texts": [], "children": [], "all": ""}
        ]
        self.elements = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.handle_endtag("p")
        attributes = dict(attrs)
        element = {
            "tag": tag,
            "attributes": attributes,
            "classes": attributes.get("class", "").split(),
            "path": " ".join(
                f"{e['tag']}.{name}" for e in self.open for name in e["classes"]
            ),
            "texts": [],
            "children": [],
            "all": "",
        }
        self.open[-1]["children"].append(element)
        self.elements.append(element)
        if tag not in ("br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element["tag"] == tag for element in self.open):
            while self.open.pop()["tag"] != tag:
                pass

    def handle_data(self, data):
        self.open[-1]["texts"].append(data)
        for element in self.open:
            element["all"] += data

    def links(self, url: str) -> list[tuple[str, str]]:
        links = []
        for element in self.elements:
            if element["tag"] == "a" and "href" in element["attributes"]:
                target = urldefrag(
                    urljoin(url, element["attributes"]["href"].strip())
                ).url
                if re.search(r"table\.countytbl .*td\.cs\b", element["path"]):
                    links.append((target, "listing"))
                else:
                    is_report = "span.reportcaption" in element["path"]
                    links.append((target, "report" if is_report else "other"))
        return links

    def fields(self) -> dict:
        paragraphs = {}
        for element in self.elements:
            for child in element["children"] if element["tag"] == "p" else ():
                if (
                    child["tag"] == "span"
                    and child["attributes"].get("class") == "field"
                ):
                    label = child["all"].replace(":", "").replace(" ", "_").lower()
                    paragraphs.setdefault(label, []).append(element)
        return {
            label: " ".join(text.strip() for para in group for text in para["texts"])
            or next(
                (
                    c["all"]
                    for para in group
                    for c in para["children"]
                    if c["tag"] == "a"
                ),
                None,
            )
            for label, group in paragraphs.items()
        }

    def header(self, css_class: str, pattern: str) -> str | None:
        texts = (
            text
            for e in self.elements
            if css_class in e["classes"]
            for text in e["texts"]
        )
        return next(
            (match for text in texts for match in re.findall(pattern, text)), None
        )


def parse_page(fetch: dict | None) -> Page:
    return Page((fetch["html"] or "") if fetch and fetch["status"] == 200 else "")


def parse_report_record(fetch: dict) -> dict | None:
    page = parse_page(fetch)
    number = page.header("reportheader", r"Report # (\d+)")
    values = page.fields() | {
        "report_number": number,
        "report_class": page.header("reportclassification", r"\((.*)\)"),
    }
    if not any(values.values()):
        return None
    values |= {
        "report_number": number and int(number),
        "pulled_datetime": fetch["fetched_at"],
    }
    return {name: values.get(external_name(name)) for name in REPORTS.names}


def latest_by_url(fetches: list[dict]) -> dict[str, dict]:
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    return {fetch["url"]: fetch for fetch in sorted_fetches}


def is_allowed(url: str, robots: list[dict]) -> bool:
    body = next(
        (row["body"] for row in robots if row["host"] == urlsplit(url).hostname), None
    )
    parser = RobotFileParser()
    parser.parse((body or "").splitlines())
    return parser.can_fetch("*", url)


def simulate_crawl(
    fetches: list[dict], robots: list[dict], test_mode: bool = False
) -> dict[str, tuple]:
    """Map each visited URL to its crawl level, outcome and latest fetch (None if not fetched)."""
    latest, visited = latest_by_url(fetches), {}
    listing_slices = [slice(0, 1), slice(1, None)] if test_mode else [slice(None)] * 2
    hops = zip(
        ["listing", "listing", "report", None],
        [*listing_slices, slice(None), slice(None)],
    )
    queue = [url for url in latest if url.endswith("/index.html")]
    for level, (link_kind, link_slice) in enumerate(hops):
        urls, queue = set(queue) - set(visited), []
        for url in urls:
            fetch = latest.get(url)
            if not is_allowed(url, robots):
                visited[url] = level, "forbidden", None
            elif fetch is None:
                visited[url] = level, "missing", None
            else:
                visited[url] = (
                    level,
                    "ok" if fetch["status"] == 200 else "failed",
                    fetch,
                )
                queue += [
                    target
                    for target, kind in parse_page(fetch).links(url)
                    if kind == link_kind
                ][link_slice]
    return visited


def scrape_records(
    fetches: list[dict], robots: list[dict], test_mode: bool = False
) -> list[dict]:
    return [
        {"url": url} | record
        for url, (level, outcome, fetch) in simulate_crawl(
            fetches, robots, test_mode
        ).items()
        if level == 3 and outcome == "ok" and (record := parse_report_record(fetch))
    ]
