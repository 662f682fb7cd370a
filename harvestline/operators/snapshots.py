"""History of the saved listing snapshots: what changed, appeared and vanished.

Each snapshot's set of file-link URLs is computed per row as an array
(``file_link_urls``), so comparing a snapshot with its predecessor is a
column expression after one window over the page's snapshots. A page is
fetched once a month, so a page's snapshots are a small, bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.functions import html as H
from harvestline.functions.time import utc_month_start
from harvestline.operators import discovery as D
from harvestline.operators.common import pick_per_key, spread


def usable(snapshots: DataFrame) -> DataFrame:
    """Snapshots a history can trust: status 200 and non-empty html."""
    return D.saved_pages(snapshots, allow_empty=False)


def latest_snapshot_per_page(snapshots: DataFrame) -> DataFrame:
    """Each page's newest usable snapshot by (fetched_at, snapshot_id); late backfills never win."""
    narrow = usable(snapshots).select("page_id", "snapshot_id", "datasource", "fetched_at")
    return pick_per_key(narrow, ["page_id"], order=["fetched_at", "snapshot_id"], values=["snapshot_id", "datasource", "fetched_at"])


def _with_link_sets(snapshots: DataFrame) -> DataFrame:
    """Usable snapshots with the distinct file-link URLs and a digest of the html, html dropped."""
    pages = spread(usable(snapshots).select("snapshot_id", "page_id", "datasource", "fetched_at", "html"))
    return pages.select(
        "snapshot_id",
        "page_id",
        "datasource",
        "fetched_at",
        F.array_distinct(H.file_link_urls(F.col("html"))).alias("urls"),
        F.sha2(F.col("html"), 256).alias("html_sha256"),
        F.length("html").alias("html_len"),
    )


def _page_order():
    return Window.partitionBy("page_id").orderBy(F.col("fetched_at").asc(), F.col("snapshot_id").asc())


def _paired(snapshots: DataFrame) -> DataFrame:
    """Usable snapshots next to their predecessor's id, digest and URL set."""
    w = _page_order()
    s = _with_link_sets(snapshots)
    return s.select(
        "*",
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
        F.lag("urls").over(w).alias("prev_urls"),
        F.lag("html_sha256").over(w).alias("prev_sha256"),
        F.lag("html_len").over(w).alias("prev_len"),
    )


def changed_pages(snapshots: DataFrame) -> DataFrame:
    """Each usable snapshot against the page's previous one: html changed, links added and removed.

    The html is compared by SHA-256 digest and length rather than carrying the
    full text through the window.
    """
    p = _paired(snapshots).where(F.col("prev_snapshot_id").isNotNull())
    changed = (F.col("html_sha256") != F.col("prev_sha256")) | (F.col("html_len") != F.col("prev_len"))
    return p.select(
        "snapshot_id",
        "page_id",
        "prev_snapshot_id",
        changed.alias("changed"),
        F.size(F.array_except("urls", "prev_urls")).cast("long").alias("links_added"),
        F.size(F.array_except("prev_urls", "urls")).cast("long").alias("links_removed"),
    )


def removed_links(snapshots: DataFrame) -> DataFrame:
    """File links present in a usable snapshot and absent from the page's next one."""
    p = _paired(snapshots).where(F.col("prev_snapshot_id").isNotNull())
    return p.select(
        "page_id",
        F.explode(F.array_except("prev_urls", "urls")).alias("url"),
        F.col("prev_snapshot_id").alias("last_snapshot_id"),
        F.col("snapshot_id").alias("removed_in_snapshot_id"),
    )


def new_links_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """For each page and URL, the first usable snapshot (by fetched_at, snapshot_id) listing it."""
    s = _with_link_sets(snapshots).select("page_id", "snapshot_id", "fetched_at", F.explode("urls").alias("url"))
    first = pick_per_key(s, ["page_id", "url"], order=["fetched_at", "snapshot_id"], values=["snapshot_id", "fetched_at"], greatest=False)
    return first.select("snapshot_id", "url", "page_id", "fetched_at")


def link_first_last_seen(manifest_with_time: DataFrame) -> DataFrame:
    """Per URL: first and last fetched_at of snapshots listing it, distinct snapshots and pages."""
    return manifest_with_time.groupBy("url").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("snapshot_id").alias("n_snapshots"),
        F.countDistinct("page_id").alias("n_pages"),
    )


def snapshot_link_counts(snapshots: DataFrame) -> DataFrame:
    """Anchors, file links and distinct file URLs of every saved snapshot (empty html gives zeros)."""
    pages = spread(D.saved_pages(snapshots).select("snapshot_id", "page_id", "html"))
    links = H.file_link_urls(F.col("html"))
    return pages.select(
        "snapshot_id",
        "page_id",
        F.size(H.anchors(F.col("html"))).cast("long").alias("n_anchors"),
        F.size(links).cast("long").alias("n_file_links"),
        F.size(F.array_distinct(links)).cast("long").alias("n_urls"),
    )


def validate_snapshots(snapshots: DataFrame, datasources: DataFrame) -> DataFrame:
    """Flag snapshots discovery must not trust, with the first rule that applies.

    'not_ok' (status not 200), 'no_html' (NULL or empty), 'unknown_datasource',
    'repeat' (an earlier snapshot_id of the page has equal fetched_at and html),
    'late' (an earlier snapshot_id of the page was fetched later).
    """
    known = datasources.select(F.col("datasource").alias("__known")).distinct()
    s = snapshots.select(
        "snapshot_id",
        "page_id",
        "datasource",
        "status",
        "fetched_at",
        F.sha2(F.col("html"), 256).alias("__h"),
        F.length("html").alias("__len"),
    )
    s = s.join(known, s["datasource"] == known["__known"], "left")
    by_arrival = Window.partitionBy("page_id").orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, -1)
    same_capture = Window.partitionBy("page_id", "fetched_at", "__h", "__len")
    s = s.select(
        "*",
        F.max("fetched_at").over(by_arrival).alias("__prev_max"),
        F.min("snapshot_id").over(same_capture).alias("__first_same"),
    )
    reason = (
        F.when(~F.col("status").eqNullSafe(200), F.lit("not_ok"))
        .when(F.col("__h").isNull() | (F.col("__len") == 0), F.lit("no_html"))
        .when(F.col("__known").isNull(), F.lit("unknown_datasource"))
        .when(F.col("__first_same") < F.col("snapshot_id"), F.lit("repeat"))
        .when(F.col("__prev_max") > F.col("fetched_at"), F.lit("late"))
    )
    return s.select("snapshot_id", "page_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def page_fetch_failures(snapshots: DataFrame) -> DataFrame:
    """Snapshots and unusable snapshots per datasource and UTC month."""
    failed = ~F.col("status").eqNullSafe(200) | F.col("html").isNull() | (F.length("html") == 0)
    return snapshots.groupBy("datasource", utc_month_start(F.col("fetched_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count(F.when(failed, F.lit(1))).alias("n_failed"),
    )


def url_label_conflicts(manifest: DataFrame) -> DataFrame:
    """URLs listed under two or more labels (NULL counting as one label)."""
    g = manifest.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("display_name")).alias("labels"),
        F.max(F.col("display_name").isNull()).alias("has_null"),
    )
    n_labels = F.size("labels") + F.when(F.col("has_null"), 1).otherwise(0)
    return g.where(n_labels >= 2).select("url", "n_rows", "labels", "has_null")


def link_pattern_misses(anchors: DataFrame) -> DataFrame:
    """Anchors that look like data-file links but the https-only, case-sensitive rule ignores."""
    low = F.lower("href")
    looks = F.col("href").isNotNull() & (low.contains(".zip") | low.contains(".csv"))
    url = F.col("url") if "url" in anchors.columns else H.file_link(F.col("href"))
    missed = anchors.where(looks & url.isNull())
    reason = (
        F.when(low.startswith("http://"), F.lit("http"))
        .when(~F.col("href").contains("://"), F.lit("relative"))
        .otherwise(F.lit("case"))
    )
    return missed.select("snapshot_id", "link_pos", "datasource", "href", reason.alias("reason"))
