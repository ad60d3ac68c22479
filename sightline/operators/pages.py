"""Extract links, labelled fields and report records from a DataFrame of HTML pages.

Each operator replaces the ``html`` column with its results and passes the other columns through.
Python only extracts the HTML nodes; all further processing uses Spark expressions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.json_values import evaluate_once
from sightline.functions.text import (
    extract_first_match,
    normalize_label,
    strip,
    strip_and_join,
)
from sightline.functions.times import format_iso_time
from sightline.functions.urls import resolve_url
from sightline.operators.markup import parse_html, select, get_text_nodes
from sightline.operators.parsing import parse_column
from sightline.schemas import REPORTS, external_name

# CSS selectors and regexes for the sites' links and for a report's number and class.
LISTING_LINKS = "table.countytbl td.cs a"
REPORT_LINKS = "span.reportcaption a"
_NUMBER_SPANS, _NUMBER_PATTERN = "span.reportheader", r"Report # ([0-9]+)"
_CLASS_SPANS = "span.reportclassification"
_CLASS_PATTERN = r"\(([^\n]*)\)"
_LABEL_CLASS = "field"

LINK_KINDS = {"listing": LISTING_LINKS, "report": REPORT_LINKS, "other": "a"}

# Matches a class attribute whose value may contain HTML entities. An unquoted value followed by an
# equals sign also matches, which keeps the search linear-time.
_ENCODED_CLASS_PATTERN = (
    r"""(?i)class\s*+=\s*+(?:"[^"&]*+&|'[^'&]*+&|(?!["'])[^\s&=]*+[&=])"""
)

_HEADER_COLUMNS = ("report_number", "report_class", "pulled_datetime")
_HAS_CONTENT_SQL = (
    "exists(map_values(fields), value -> value != '')"
    " OR report_number IS NOT NULL OR report_class != ''"
)


def filter_successful_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and ``html`` from fetches with status 200 and a non-null body."""
    return fetches.where("status = 200 AND html IS NOT NULL").select(*columns, "html")


def extract_page_links(
    pages_df: DataFrame, selectors: Mapping[str, str] = LINK_KINDS
) -> DataFrame:
    """Return one row of ``pos``, ``target`` and ``kind`` per link that matches a selector.

    ``kind`` names the first matching selector, ``pos`` is the index among the matched links in
    document order, and ``target`` is resolved against the page's ``url``.
    """

    def parse_links(html: str) -> list[tuple[str, str]]:
        root = parse_html(html)
        kinds = {
            link: kind
            for kind in reversed(selectors)
            for link in select(root, selectors[kind])
        }
        links = (
            link for link in root.iter("a") if link in kinds and "href" in link.attrib
        )
        return [(link.get("href"), kinds[link]) for link in links]

    other_cols = pages_df.drop("html").columns
    return (
        parse_column(
            pages_df,
            "html",
            parse_links,
            "links",
            "array<struct<href:string,kind:string>>",
        )
        .select(*other_cols, F.posexplode("links").alias("pos", "link"))
        .select(*other_cols, "pos", strip("link.href").alias("href"), "link.kind")
        .select(
            *other_cols,
            "pos",
            evaluate_once(resolve_url("url", "href")).alias("target"),
            "kind",
        )
    )


def _extract_report_nodes(root: Element) -> tuple:
    paragraphs = []
    for paragraph in root.iter("p"):
        spans = [
            span
            for span in paragraph.findall("span")
            if span.get("class") == _LABEL_CLASS
        ]
        if spans:
            labels = ["".join(span.itertext()) for span in spans]
            anchors = ["".join(anchor.itertext()) for anchor in paragraph.findall("a")]
            paragraphs.append((labels, get_text_nodes([paragraph]), anchors))
    numbers, classes = (
        get_text_nodes(select(root, selector))
        for selector in (_NUMBER_SPANS, _CLASS_SPANS)
    )
    return numbers, classes, paragraphs


_NODES_TYPE = """struct<numbers:array<string>, classes:array<string>,
    paragraphs:array<struct<labels:array<string>, texts:array<string>, anchors:array<string>>>>"""


def _with_nodes(pages_df: DataFrame) -> DataFrame:
    return parse_column(
        pages_df,
        "html",
        lambda html: _extract_report_nodes(parse_html(html)),
        "nodes",
        _NODES_TYPE,
    )


def _field_value(paragraphs: Column) -> Column:
    """Return the paragraphs' direct text, falling back to the text of their first link."""
    texts = F.flatten(paragraphs["texts"])
    is_empty = (F.size(texts) <= 1) & (strip(F.array_join(texts, "")) == "")
    return F.when(is_empty, F.get(F.flatten(paragraphs["anchors"]), 0)).otherwise(
        strip_and_join(texts)
    )


def _with_fields(pages_df: DataFrame) -> DataFrame:
    """Add ``fields``, a map from normalised label to value, derived from the page's ``nodes``."""

    def normalize_labels(paragraph: Column) -> Column:
        return paragraph.withField(
            "labels", F.transform(paragraph["labels"], normalize_label)
        )

    def filter_by_label(label: Column) -> Column:
        return F.filter("paragraphs", lambda p: F.array_contains(p["labels"], label))

    values = F.transform(F.transform("labels", filter_by_label), _field_value)
    return (
        pages_df.withColumn(
            "paragraphs", F.transform("nodes.paragraphs", normalize_labels)
        )
        .withColumn(
            "labels",
            F.array_remove(F.array_distinct(F.flatten("paragraphs.labels")), ""),
        )
        .withColumn("fields", evaluate_once(F.map_from_arrays("labels", values)))
    )


def extract_page_fields(pages_df: DataFrame) -> DataFrame:
    """Return one row of ``label`` and ``value`` per distinct page label, including unknown ones.

    Paragraphs with the same label are concatenated. Labels must match in full, not by substring.
    """
    other_cols = pages_df.drop("html").columns
    fields = F.explode("fields").alias("label", "value")
    return _with_fields(_with_nodes(pages_df)).select(*other_cols, fields)


def _with_header(pages_df: DataFrame) -> DataFrame:
    report_number = extract_first_match("nodes.numbers", _NUMBER_PATTERN).try_cast(
        "long"
    )
    report_class = extract_first_match("nodes.classes", _CLASS_PATTERN)
    return pages_df.withColumns(
        {"report_number": report_number, "report_class": report_class}
    )


def extract_page_records(pages_df: DataFrame) -> DataFrame:
    """Extract ``fields``, ``report_number`` and ``report_class`` from pages with report content.

    ``fetched_at`` is renamed to ``pulled_datetime``.
    """
    return (
        _with_header(_with_fields(_with_nodes(pages_df)))
        .select(
            *pages_df.drop("html").columns, "fields", "report_number", "report_class"
        )
        .where(_HAS_CONTENT_SQL)
        .withColumnRenamed("fetched_at", "pulled_datetime")
    )


def select_report_columns(records_df: DataFrame) -> DataFrame:
    """Project :func:`extract_page_records` output to the report schema, dropping unknown labels."""
    report_exprs = [
        (
            name
            if name in _HEADER_COLUMNS
            else f"fields['{external_name(name)}'] AS {name}"
        )
        for name in REPORTS.names
    ]
    return records_df.selectExpr(
        *records_df.drop("fields", *_HEADER_COLUMNS).columns, *report_exprs
    )


def _to_json_record() -> Column:
    """Serialize a page's record and ``url`` as one JSON object, including unknown labels.

    A label that collides with one of the scraper's reserved keys is stored as ``label:<name>``.
    """
    metadata = {
        "url": F.col("url"),
        "report_number": F.col("report_number").cast("string"),
        "report_class": F.col("report_class"),
        "pulled_datetime": format_iso_time(F.col("fetched_at")),
    }
    fields_map = F.transform_keys(
        "fields",
        lambda key, _: F.when(
            key.isin(*metadata), F.concat(F.lit("label:"), key)
        ).otherwise(key),
    )
    metadata_map = F.map_from_arrays(F.lit(list(metadata)), F.array(*metadata.values()))
    return F.to_json(F.map_concat(fields_map, metadata_map))


def _may_match(html: Column, selectors: Sequence[str]) -> Column:
    """Prefilter pages: false only if every selector requires a class the page cannot contain."""

    def contains_classes(selector: str) -> Column:
        return reduce(
            and_, (html.contains(part.partition(".")[2]) for part in selector.split())
        )

    return reduce(
        or_, [*map(contains_classes, selectors), html.rlike(_ENCODED_CLASS_PATTERN)]
    )


def parse_fetches(
    fetches: DataFrame, selectors: Sequence[str], with_records: bool = True
) -> DataFrame:
    """Replace ``html`` with the links and record that the crawler needs, parsing each page once.

    ``hrefs`` lists each selector's links, and ``record`` is the page's report as JSON. Both are
    null if the fetch returned no page; ``record`` is also null if the page has no report content.
    With ``with_records=False``, only ``hrefs`` is added, and pages that no selector can match are
    not parsed and yield null.
    """

    def extract_hrefs(root: Element) -> list[list[str]]:
        matches = (select(root, selector) for selector in selectors)
        return [
            [link.get("href") for link in links if "href" in link.attrib]
            for links in matches
        ]

    def parse_page(html: str) -> tuple:
        root = parse_html(html)
        return extract_hrefs(root), _extract_report_nodes(root)

    pages_df = fetches.withColumn("html", F.expr("if(status = 200, html, NULL)"))
    if not with_records:
        body = F.col("html")
        prefiltered_df = pages_df.withColumn(
            "html", F.when(_may_match(body, selectors), body)
        )
        return parse_column(
            prefiltered_df,
            "html",
            lambda html: extract_hrefs(parse_html(html)),
            "hrefs",
            "array<array<string>>",
        )
    page_type = f"struct<hrefs:array<array<string>>, nodes:{_NODES_TYPE}>"
    parsed_df = parse_column(pages_df, "html", parse_page, "page", page_type).select(
        "*", "page.*"
    )
    record = F.when(F.expr(_HAS_CONTENT_SQL), _to_json_record()).alias("record")
    return _with_header(_with_fields(parsed_df)).select(
        *pages_df.drop("html").columns, "hrefs", record
    )
