"""Edge cases of link matching, routing, anchor extraction and label cutting.

The hosts and pages below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvestline.functions import html as H
from harvestline.functions.paths import route_format
from harvestline.operators import discovery as D

HOST = "https://h.example"


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "href,url,fmt",
    [
        (f"{HOST}/a.zip", f"{HOST}/a.zip", "zip"),
        (f"{HOST}/a.csv", f"{HOST}/a.csv", "csv"),
        (f"{HOST}/a.zip?v=2", f"{HOST}/a.zip", "zip"),
        (f"{HOST}/a.zip?m=b.zip", f"{HOST}/a.zip?m=b.zip", "zip"),
        (f"{HOST}/a.csv.zip", f"{HOST}/a.csv.zip", "csv"),
        (f"{HOST}/a.csv.gz", f"{HOST}/a.csv", "csv"),
        (f"{HOST}/a.zip/b.csv", f"{HOST}/a.zip", "zip"),
        (f"/go?to={HOST}/a.zip", f"{HOST}/a.zip", "zip"),
        (f"{HOST}/gzip-help", f"{HOST}/gzip", "unsupported"),
    ],
)
def test_link_rule_and_routing(spark, href, url, fmt):
    assert _one(spark, href, H.file_link) == url
    assert _one(spark, url, route_format) == fmt


@pytest.mark.parametrize("href", ["http://h.example/a.zip", "/files/a.zip", f"{HOST}/A.ZIP", f"{HOST}/a.txt", None])
def test_link_rule_drops(spark, href):
    assert _one(spark, href, H.file_link) is None


def test_link_rule_dot_stops_only_at_line_feed(spark):
    # A U+2028 inside the link is matched through, as Python's dot would.
    assert _one(spark, f"{HOST}/a b.zip", H.file_link) == f"{HOST}/a b.zip"
    assert _one(spark, f"{HOST}/a\nb.zip", H.file_link) is None


def _anchors(spark, html):
    pages = spark.createDataFrame([(1, 1, "ds", html)], "snapshot_id long, page_id long, datasource string, html string")
    return [(r["link_pos"], r["href"]) for r in D.extract_anchors(pages).orderBy("link_pos").collect()]


@pytest.mark.parametrize(
    "html,hrefs",
    [
        ('<a href="u">x</a>', ["u"]),
        ("<A HREF='u'>x</A>", ["u"]),
        ("<a href=u>x</a>", ["u"]),
        ('<a title="1>0" href="u">x</a>', ["u"]),
        ('<a data-href="v" href="u">x</a>', ["u"]),
        ('<a href="u?a=1&amp;b=2">x</a>', ["u?a=1&b=2"]),
        ('<a name="n">x</a>', [None]),
        ('<a href="u">x</a><a href="u">x</a>', ["u", "u"]),
        ('<!-- <a href="u">x</a> --><script>var s = \'<a href="u">x</a>\';</script>', []),
        ("<article><abbr>x</abbr></article>", []),
        ('<a href="u">x', []),
        ('<STYLE>a{}</STYLE><a href="u">x</a>', ["u"]),
    ],
)
def test_anchor_extraction(spark, html, hrefs):
    assert [h for _, h in _anchors(spark, html)] == hrefs


def test_null_page_has_no_anchors(spark):
    assert _anchors(spark, None) == []


def test_unclosed_anchor_runs_to_next_close(spark):
    got = _anchors(spark, '<a href="u">x <a href="v">y</a>')
    assert got == [(0, "u")]


@pytest.mark.parametrize(
    "anchor,label",
    [
        ('<a href="u">Data 2021</a>', "Data 2021"),
        ('<a href="u"><b>Data</b> 2021</a>', "<b>Data</b> 2021"),
        ('<a href="u">  A &amp; B  </a>', "  A &amp; B  "),
        ("<A HREF='u'>x</A>", "x"),
        ('<a title="1>0" href="u">x</a>', "x"),
        ('<a href="u"></a>', ""),
        ('<a href="u">\n<b>Data</b></a>', "Data</b>"),
        ('<a href="u">Data\n2021</a>', None),
        ('<a href="u">Data\r\n2021</a>', None),
        ('<a href="u">Data\r 2021</a>', "Data\r 2021"),
    ],
)
def test_label(spark, anchor, label):
    assert _one(spark, anchor, H.anchor_label) == label


def test_manifest_keeps_duplicates_and_null_labels(spark):
    html = (
        f'<a href="{HOST}/a.zip">A</a>'
        f'<a href="{HOST}/a.zip">A again</a>'
        f'<a href="{HOST}/b.csv">two\nlines</a>'
        '<a href="/rel.zip">rel</a>'
    )
    pages = spark.createDataFrame([(1, 7, "ds", html)], "snapshot_id long, page_id long, datasource string, html string")
    rows = D.build_manifest(pages).orderBy("link_pos").collect()
    assert [(r.link_pos, r.url, r.display_name) for r in rows] == [
        (0, f"{HOST}/a.zip", "A"),
        (1, f"{HOST}/a.zip", "A again"),
        (2, f"{HOST}/b.csv", None),
    ]


def test_check_status_raise(spark):
    df = spark.createDataFrame([(200,), (206,)], "status int")
    assert [r.ok for r in D.check_status(df).collect()] == [True, False]
    with pytest.raises(Exception, match="not usable"):
        D.check_status(df, on_error="raise").collect()


def test_listing_urls_join_without_separator(spark):
    ds = spark.createDataFrame(
        [("a", "https://x.example/m/", True), ("b", "https://x.example/m", True), ("c", "https://x.example/m/", False)],
        "datasource string, base_url string, enabled boolean",
    )
    got = {r.datasource: r.url for r in D.listing_urls(ds).collect()}
    assert got == {"a": "https://x.example/m/a", "b": "https://x.example/mb"}


def test_nth_link_spans_pages_and_counts_duplicates(spark):
    rows = [
        ("ds", 1, 3, "u1"),
        ("ds", 1, 5, "u1"),
        ("ds", 2, 0, "u2"),
        ("other", 9, 1, "u9"),
    ]
    m = spark.createDataFrame(rows, "datasource string, page_id long, link_pos int, url string")
    assert [(r.datasource, r.page_id, r.link_pos) for r in D.nth_link(m, 1).collect()] == [("ds", 1, 5)]
    assert [(r.page_id, r.link_pos) for r in D.nth_link(m, 2).collect()] == [(2, 0)]
    assert D.nth_link(m, 3).count() == 0
