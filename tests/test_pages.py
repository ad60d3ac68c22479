"""Tests for malformed HTML, URL resolution and robots.txt. All pages and hosts are synthetic."""

import pytest
from pyspark.sql import functions as F

from sightline.functions.urls import resolve_url, url_host
from sightline.operators import pages
from sightline.operators.robots import with_permission
from tests.support import NOON, collect_tuples


def make_pages_df(spark, bodies):
    rows = [
        (n, "http://a.example/b/c.html", NOON, html) for n, html in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "n int, url string, fetched_at timestamp_ntz, html string"
    )


def field_label(text):
    return f'<span class="field">{text}</span>'


X_LABEL = field_label("X:")

FIELD_CASES = {
    f"<p>{X_LABEL} Tracks.<br> Then <b>two</b> knocks.</p>": {
        "x": "Tracks. Then knocks."
    },
    f"<p>{X_LABEL}a<br> <br>b</p>": {"x": "a  b"},
    f"<p>{field_label('DATE:')} 4</p><p>{field_label('UPDATE:')} 5</p>": {
        "date": "4",
        "update": "5",
    },
    f"<p>{X_LABEL} a</p><p>{field_label('x')} b</p>": {"x": "a b"},
    f"<p>{X_LABEL}{X_LABEL} once{field_label('Y')}</p>": {"x": "once", "y": "once"},
    f"<p>{field_label('NEAREST TOWN:')} <a href=t> Elm <i>Hill</i></a></p>": {
        "nearest_town": " Elm Hill"
    },
    f"<p>{X_LABEL} <a>link</a> </p>": {"x": " "},
    f"<p>{X_LABEL}<b><a>deep</a></b></p>": {"x": None},
    f"<p>{X_LABEL}</p><p>{X_LABEL}<a>second</a></p>": {"x": "second"},
    f"<p>{field_label(' A &amp; G: ')}&nbsp;caf&eacute; &#176;\u2003</p>": {
        "_a_&_g_": "café °"
    },
    "<P><SPAN CLASS=field>X</SPAN>a<p><span class='field'>Y</span>b": {
        "x": "a",
        "y": "b",
    },
    f"<div><p>{X_LABEL}in</div>out": {"x": "in"},
    f"<p>{X_LABEL}in<ul><li>item</ul>out": {"x": "in"},
    f"<table><tr><td><p>{X_LABEL}in<td>out</table>": {"x": "in"},
    f"<p>{X_LABEL}a<!-- <p>hidden</p> -->b<script>'</p>'</script>c</p>": {"x": "a b c"},
    f"<script>'<p>{X_LABEL} no</p>'</script><textarea><p>{X_LABEL} no</textarea><!-- <p>{X_LABEL} no": {},
    f"<p>{X_LABEL}1 < 2 </i>and 3 > 2</p>": {"x": "1 < 2 and 3 > 2"},
    f"<p title='a > b'>{X_LABEL}a<img alt=\"</p>\">b</p>": {"x": "a b"},
    f'<p><b>{X_LABEL}</b>a</p><p><span class="field wide">Y</span>b</p><p>{field_label(":")}c</p>': {},
    f"<p>{X_LABEL}cut <a href='": {"x": "cut"},
    f"<p>{X_LABEL}&#{'9' * 5000};": {"x": "\ufffd"},
    "": {},
}


def test_extracts_labeled_fields(spark):
    actual = {html: {} for html in FIELD_CASES}
    fields_df = pages.extract_page_fields(make_pages_df(spark, FIELD_CASES))
    for n, label, value in collect_tuples(fields_df, "n", "label", "value"):
        actual[list(FIELD_CASES)[n]][label] = value
    assert actual == FIELD_CASES


def crawl_links(spark, responses, with_records):
    """Return the listing links and report links for each ``(status, html)`` response."""
    rows = [
        (n, NOON, "http://a.example/", *response)
        for n, response in enumerate(responses)
    ]
    schema = "n int, fetched_at timestamp_ntz, url string, status int, html string"
    selectors = [pages.LISTING_LINKS, pages.REPORT_LINKS]
    parsed_df = pages.parse_fetches(
        spark.createDataFrame(rows, schema), selectors, with_records
    )
    return [hrefs for _, hrefs in sorted(collect_tuples(parsed_df, "n", "hrefs"))]


@pytest.mark.parametrize("with_records", [True, False])
def test_extracts_links_regardless_of_class_attribute_syntax(spark, with_records):
    class_attrs = [
        "class=reportcaption",
        'class="wide&#32;reportcaption"',
        'class="a>b report&#99;aption"',
        "CLASS\n=\t'&#x72;eportcaption'",
        "class=&#114;eportcaption",
        "class=report&#1;caption",
        "class=a='>'&#32;report&#99;aption",
        'class="unclosed&Tab;report&#99;aption',
    ]
    bodies = [
        f"<span {attr}><a name=top></a><a href=r></a><a href>" for attr in class_attrs
    ]
    bodies.append("<table class=countytbl><tr><td class='&#99;&#115;'><a href=s>")
    actual = crawl_links(spark, [(200, html) for html in bodies], with_records)
    assert actual == [[[], ["r", ""]]] * len(class_attrs) + [[["s"], []]]


def test_skips_link_parsing_for_pages_without_crawlable_links(spark):
    responses = [
        (200, f"<p>{X_LABEL} It&#39;s <a href='c?a=1&amp;b=2'>here</a>"),
        (200, "<table class=countytbl><tr><td><a href=s>"),
        (404, "<span class=reportcaption><a href=r>"),
        (None, "<span class=reportcaption><a href=r>"),
        *[(200, ""), (200, None)],
    ]
    assert crawl_links(spark, responses, with_records=False) == [None] * len(responses)


def test_parses_report_headers_and_drops_empty_records(spark):
    number_span = '<span class="x reportheader">{}</span>'
    class_span = "<span class=reportclassification>{}</span>"
    nested_header = number_span.format("report # 1<b>Report # 2</b>Report # 003")
    cases = {
        nested_header + number_span.format("Report # 4"): (3, None),
        class_span.format("(Class A) (revised)"): (None, "Class A) (revised"),
        class_span.format("(open\n( B )"): (None, " B "),
        number_span.format("Report # 0") + class_span.format("()"): (0, ""),
        f"<p>{field_label('UNKNOWN')}value": (None, None),
        number_span.format("Report # 9223372036854775808")
        + class_span.format("()")
        + f"<p>{X_LABEL} ": None,
    }
    records_df = pages.select_report_columns(
        pages.extract_page_records(make_pages_df(spark, cases))
    )
    actual = {
        n: tuple(rest)
        for n, *rest in collect_tuples(records_df, "n", "report_number", "report_class")
    }
    assert [actual.get(n) for n in range(len(cases))] == list(cases.values())


def test_link_kinds_positions_and_entities(spark):
    html = """
        <a name=top></a><A HREF=" x?a=1&amp;b=2&copy=3#part\n">one</A>
        <table class="wide countytbl"><tr><td class="odd cs"><b><a href=/s href=/t>two</a></b>
        <td><a href>three</a><tr><td class=CS><a href=../up>four</table>
        <table><tr><td class=cs><a href=//other.example>five</a></table>
        <ul><li><span class=reportcaption><i><a href=r>six</a><li><a href=r>seven</a></ul>
        <!-- <a href=no> --><script>"<a href=no>"</script>"""
    assert collect_tuples(
        pages.extract_page_links(make_pages_df(spark, [html])), "pos", "target", "kind"
    ) == [
        (0, "http://a.example/b/x?a=1&b=2&copy=3", "other"),
        (1, "http://a.example/s", "listing"),
        (2, "http://a.example/b/c.html", "other"),
        (3, "http://a.example/up", "other"),
        (4, "http://other.example", "other"),
        (5, "http://a.example/b/r", "report"),
        (6, "http://a.example/b/r", "other"),
    ]


def test_resolve_url_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "?": "http://a/b/c/d;p?",
        "#s": "http://a/b/c/d;p?q",
        "g;x?y#s": "http://a/b/c/g;x?y",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g//../h": "http://a/b/c/g/h",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
        "HTTP://A/x/../y": "HTTP://A/y",
    }
    hrefs_df = spark.createDataFrame([(href,) for href in examples], "href string")
    resolved_df = hrefs_df.select(
        "href", resolve_url(F.lit("http://a/b/c/d;p?q#f"), "href")
    )
    assert dict(collect_tuples(resolved_df)) == examples


@pytest.mark.parametrize(
    "base", ["http://a", "http://a/", "http://a?b/c", "http://a/b/../c#d/e"]
)
def test_relative_link_on_top_level_page_preserves_host(spark, base):
    assert collect_tuples(
        spark.range(1).select(resolve_url(F.lit(base), F.lit("g")))
    ) == [("http://a/g",)]


@pytest.mark.parametrize(
    "body, allowed, forbidden",
    [
        (None, ["/x"], []),
        ("User-agent: *\r\nDisallow:\r\n", ["/x"], []),
        ("Disallow: /\nUser-agent: other\nDisallow: /", ["/x"], []),
        (
            "\ufeffuser-agent : * # all\rDISALLOW:/ # all",
            ["/robots.txt"],
            ["", "/x", "?q"],
        ),
        (
            "User-agent: *\nDisallow: /p/\nAllow: /p/open/",
            ["/p", "/P/", "/p/open/1"],
            ["/p/1"],
        ),
        (
            "User-agent: *\nDisallow: /tie\nAllow: /tie\nDisallow: /tie2",
            ["/tie"],
            ["/tie2"],
        ),
        ("User-agent: *\nUser-agent: b\n\nSitemap: s\nDisallow: /a", ["/b"], ["/a"]),
        (
            "User-agent: *\nDisallow: /a\nUser-agent: b\nDisallow: /b\nUser-agent: *\nDisallow: /c",
            ["/b"],
            ["/a", "/c"],
        ),
        (
            "User-agent: *\nDisallow: /*.gif$\nDisallow: /*?id=*&x\nDisallow: /a$b",
            ["/a.gifs", "/agif", "/r?id=1", "/a"],
            ["/a.gif/b.gif", "/r?id=1&x=2", "/a$b"],
        ),
        (
            "User-agent: *\nDisallow: /%7Ea+\nDisallow: /é\nDisallow: /x%2Fy",
            ["/x/y", "/~a%20", "/100%"],
            ["/~a+", "/%C3%A9", "/x%2Fy"],
        ),
    ],
)
def test_robots_rules(spark, body, allowed, forbidden):
    paths_df = spark.createDataFrame(
        [(path,) for path in allowed + forbidden], "path string"
    )
    urls_df = paths_df.withColumn(
        "url", F.concat(F.lit("http://me@a.example:81"), "path")
    )
    robots_df = spark.createDataFrame([("a.example", body)], "host string, body string")
    permissions_df = with_permission(
        urls_df.withColumn("host", url_host("url")), robots_df
    )
    assert dict(collect_tuples(permissions_df, "path", "allowed")) == {
        p: p in allowed for p in allowed + forbidden
    }
