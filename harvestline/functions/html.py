"""Column expressions that read anchors out of listing-page HTML.

Everything here is a built-in Spark regex expression, so discovery runs inside
whole-stage code generation with no Python worker.

Java regex notes: ``(?d)`` (UNIX_LINES) makes ``.`` stop only at ``\\n``, as in
Python, instead of also at ``\\r``, U+0085, U+2028 and U+2029. ``(?s)`` lets
``.`` cross line breaks and ``(?i)`` ignores case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The file-link rule of the ingestion job: unanchored, greedy, case-sensitive,
# https only, the zip alternative tried first at each start. The dots are not
# escaped, so any character may stand before "zip" or "csv".
LINK_PATTERN = r"(?d)https.*.zip|https.*.csv"

# The label rule: from the first ">" that reaches a closing "</a>" (any case)
# on the same line, to the last "</a>" of that line; group 1 is the label.
LABEL_PATTERN = r"(?di)>(.*)</a>"

# Page regions whose anchors are not part of the page: comments, scripts and
# style blocks, each to its nearest end.
HIDDEN_PATTERN = r"(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>"

# One anchor element: "<a", optional attributes (quoted values may hold ">"),
# ">", then the shortest text up to "</a>".
ANCHOR_PATTERN = r"""(?is)<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?>.*?</a>"""

# The opening tag of an anchor, up to the ">" that ends it.
OPEN_TAG_PATTERN = r"""(?is)^<a(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""

# The first href attribute of an anchor's opening tag; group 1 is its value.
# Possessive groups here and above keep Java from recursing once per character.
HREF_PATTERN = (
    r"""(?is)^<a(?:(?!\shref\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]))(?:[^>"']|"[^"]*+"|'[^']*+'))*+"""
    r"""\shref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)


def visible_html(html: Column) -> Column:
    """The page without comments, scripts and style blocks."""
    return F.regexp_replace(html, HIDDEN_PATTERN, "")


def anchors(html: Column) -> Column:
    """All anchor elements of a page, in document order, as an array."""
    return F.regexp_extract_all(visible_html(html), F.lit(ANCHOR_PATTERN), 0)


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and apply ``fn`` to it.

    Catalyst copies an expression into every place that uses it; passing it
    through a one-element array binds it to a lambda variable instead, so an
    expensive regular expression is not run several times.
    """
    return F.transform(F.array(value), fn)[0]


def href(anchor: Column) -> Column:
    """The anchor's first href value: quotes removed, ``&amp;`` decoded; NULL if absent."""
    value = bind(F.regexp_extract(anchor, HREF_PATTERN, 1), _strip_quotes)
    return F.when(anchor.rlike(HREF_PATTERN), F.replace(value, F.lit("&amp;"), F.lit("&")))


def _strip_quotes(value: Column) -> Column:
    quoted = value.startswith('"') | value.startswith("'")
    return F.when(quoted, value.substr(F.lit(2), F.length(value) - 2)).otherwise(value)


def anchor_records(html: Column) -> Column:
    """The page's anchors as an array of ``struct(anchor, href, url)``, in document order.

    ``url`` is the file link the href holds, or NULL. Each field is computed
    once per anchor inside the array, before any explode, so later filters on
    ``url`` do not run the expressions again.
    """
    with_href = F.transform(anchors(html), lambda a: F.struct(a.alias("anchor"), href(a).alias("href")))
    return F.transform(
        with_href,
        lambda r: F.struct(r["anchor"].alias("anchor"), r["href"].alias("href"), file_link(r["href"]).alias("url")),
    )


def file_link(href_col: Column) -> Column:
    """The text the file-link rule matches in an href, NULL when none.

    A match is never empty (it starts with "https"), so an empty extract
    means no match.
    """
    return bind(F.regexp_extract(href_col, LINK_PATTERN, 0), lambda m: F.when(m != "", m))


def anchor_label(anchor: Column) -> Column:
    """The anchor's displayed label as inner HTML, NULL when it cannot be cut.

    The opening tag is replaced by a single ``>``; the label is the text between
    the first ``>`` that reaches a ``</a>`` on the same line and the last
    ``</a>`` of that line. Nothing is trimmed or decoded.
    """
    opened = F.regexp_replace(anchor, OPEN_TAG_PATTERN, ">")
    return bind(opened, lambda o: F.when(o.rlike(LABEL_PATTERN), F.regexp_extract(o, LABEL_PATTERN, 1)))


def file_link_urls(html: Column) -> Column:
    """The file-link URLs of a page, in anchor order, as an array (repeats kept).

    Computed per row with higher-order functions, so counting or comparing the
    links of a snapshot needs no explode and no shuffle.
    """
    return F.filter(F.transform(anchor_records(html), lambda r: r["url"]), lambda u: u.isNotNull())
