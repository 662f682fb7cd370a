"""Anchor, href, link and label extraction on generated pages, against Python's ``re``.

The pages are made up for the test: random mixes of anchors with odd
quoting, comments, scripts, style blocks, line breaks and unclosed tags.
Python's ``re`` dot also stops only at a line feed, so the same patterns
state the same rules.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from harvestline.functions.html import anchor_label
from harvestline.operators import discovery as D

HIDDEN = re.compile(r"<!--.*?-->|<script.*?</script>|<style.*?</style>", re.I | re.S)
ANCHOR = re.compile(r"""<a(?:\s(?:[^>"']|"[^"]*"|'[^']*')*)?>.*?</a>""", re.I | re.S)
HREF = re.compile(r"""^<a(?:[^>"']|"[^"]*"|'[^']*')*?\shref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I | re.S)
OPEN = re.compile(r"""^<a(?:[^>"']|"[^"]*"|'[^']*')*>""", re.I | re.S)
LABEL = re.compile(r">(.*)</a>", re.I)
LINK = re.compile(r"https.*.zip|https.*.csv")

PIECES = [
    '<a href="https://h.example/a.zip">A</a>',
    "<A HREF='https://h.example/b.csv?x=1'>B\r\nb</A>",
    "<a href=https://h.example/c.ZIP>C</a>",
    '<a title="x>y" href="https://h.example/d.csv.zip">D <b>d</b></a>',
    '<a data-href="https://h.example/no.zip" href="/rel/e.zip">E</a>',
    '<a href="https://h.example/f.zip?a=1&amp;b=2">\n<i>F</i></a>',
    '<a name="top">no href</a>',
    '<a href="https://h.example/g.csv">unclosed ',
    "<!-- <a href='https://h.example/hidden.zip'>H</a> -->",
    "<script>var s = '<a href=\"https://h.example/s.zip\">S</a>';</script>",
    "<STYLE>a { color: red }</STYLE>",
    "<abbr>x</abbr>",
    "</a>",
    "text é ç ",
    "\n",
    "\r\n",
    '<a href = "https://h.example/gzip-help">gzip</a>',
    "<a\thref='http://h.example/plain.zip'>P</a>",
]


def _expected(html):
    rows = []
    for pos, m in enumerate(ANCHOR.finditer(HIDDEN.sub("", html))):
        anchor = m.group(0)
        h = HREF.match(anchor)
        href = None
        if h:
            v = h.group(1)
            if v[:1] in ("'", '"'):
                v = v[1:-1]
            href = v.replace("&amp;", "&")
        link = LINK.search(href) if href is not None else None
        label = LABEL.search(OPEN.sub(">", anchor, count=1))
        rows.append((pos, anchor, href, link.group(0) if link else None, label.group(1) if label else None))
    return rows


def test_generated_pages_match_python_re(spark):
    rng = random.Random(7)
    pages = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(300)]
    df = spark.createDataFrame([(i, i, "ds", p) for i, p in enumerate(pages)], "snapshot_id long, page_id long, datasource string, html string")
    got = {}
    rows = D.extract_anchors(df).withColumn("label", anchor_label(F.col("anchor"))).collect()
    for r in rows:
        got.setdefault(r.snapshot_id, []).append((r.link_pos, r.anchor, r.href, r.url, r.label))
    for i, page in enumerate(pages):
        assert sorted(got.get(i, [])) == _expected(page), page
    assert sum(len(v) for v in got.values()) > 300
