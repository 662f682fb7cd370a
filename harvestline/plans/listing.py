"""Jobs over the saved listing pages: discovery, manifests and page history.

Each job takes ``(spark, tables_dir)``, reads the input tables it needs from
that folder and returns a DataFrame; nothing is computed until the caller
runs an action.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline import config
from harvestline.operators import discovery as D
from harvestline.operators import snapshots as S
from harvestline.sources.tables import Tables

log = logging.getLogger(__name__)

MANIFEST_COLUMNS = ["page_id", "link_pos", "snapshot_id", "datasource", "url", "display_name"]


def _saved_anchors(spark: SparkSession, tables_dir: str, keys=D.SNAPSHOT_KEYS) -> DataFrame:
    return D.extract_anchors(D.saved_pages(Tables(spark, tables_dir).listing_snapshots), keys)


def listing_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-page URL of every enabled datasource."""
    return D.listing_urls(Tables(spark, tables_dir).datasources)


def check_status(spark: SparkSession, tables_dir: str, on_error: str = "report") -> DataFrame:
    """Usable (status exactly 200) flag for every page fetch and file response."""
    t = Tables(spark, tables_dir)
    pages = D.check_status(
        t.listing_snapshots.select(F.lit("page").alias("kind"), F.col("snapshot_id").alias("id"), "status"),
        on_error=on_error,
        label="page fetch",
    )
    files = D.check_status(
        t.file_responses.select(F.lit("file").alias("kind"), F.col("response_id").alias("id"), "status"),
        on_error=on_error,
        label="file response",
    )
    return pages.unionByName(files)


def extract_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor of every successfully saved page, in document order, with its href."""
    return _saved_anchors(spark, tables_dir).select("snapshot_id", "page_id", "datasource", "link_pos", "anchor", "href")


def anchor_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anchor's label as inner HTML, as the ledger records it."""
    from harvestline.functions.html import anchor_label as label

    a = _saved_anchors(spark, tables_dir)
    return a.select("snapshot_id", "link_pos", label(F.col("anchor")).alias("display_name"))


def file_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors holding a file link, with the matched text as url."""
    return D.file_links(_saved_anchors(spark, tables_dir)).select("snapshot_id", "link_pos", "href", "url")


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items of every file link of every saved page, duplicates kept."""
    pages = D.saved_pages(Tables(spark, tables_dir).listing_snapshots)
    m = D.build_manifest(pages)
    return m.select("snapshot_id", "link_pos", "page_id", "datasource", "url", "display_name")


def current_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of each page's newest snapshot (no writes)."""
    manifest, _ = D.discover_files(Tables(spark, tables_dir).listing_snapshots)
    return manifest


def run_discovery(spark: SparkSession, snapshots: DataFrame, datasources: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Discover the current file links, write the manifest and the failed pages, log counts.

    Writes ``<out_dir>/manifest`` and ``<out_dir>/failed_pages`` and returns
    them read back, so later steps start from the written tables rather than
    recomputing discovery.
    """
    manifest, failed = D.discover_files(snapshots)
    manifest.select(*MANIFEST_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/manifest")
    failed.write.mode("errorifexists").parquet(f"{out_dir}/failed_pages")
    written = spark.read.parquet(f"{out_dir}/manifest")
    failed_back = spark.read.parquet(f"{out_dir}/failed_pages")
    for row in D.link_counts(datasources, written).orderBy("datasource").collect():
        log.info("datasource %s: %d file links", row["datasource"], row["n_links"])
    for row in failed_back.groupBy("status").count().orderBy("status").collect():
        log.warning("%d pages whose newest fetch failed with status %s, listed in %s/failed_pages", row["count"], row["status"], out_dir)
    return written, failed_back


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file links each page offers now, written as this run's manifest."""
    t = Tables(spark, tables_dir)
    out = config.run_folder(spark, "discovery")
    manifest, _ = run_discovery(spark, t.listing_snapshots, t.datasources, out)
    return manifest.select(*MANIFEST_COLUMNS)


def link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current file links per datasource, repeats counted, zeros reported."""
    t = Tables(spark, tables_dir)
    return D.link_counts(t.datasources, current_manifest(spark, tables_dir))


def first_link_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One work item per URL, under its first label."""
    w = D.first_link_per_url(current_manifest(spark, tables_dir))
    return w.select("url", "display_name", "datasource", "page_id", "link_pos", "snapshot_id")


def nth_link(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The link at zero-based position n of each datasource's listing."""
    picked = D.nth_link(current_manifest(spark, tables_dir), n)
    return picked.select("datasource", "page_id", "link_pos", "url", "display_name")


def latest_snapshot_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's newest usable snapshot; a late backfill of an older capture never wins."""
    return S.latest_snapshot_per_page(Tables(spark, tables_dir).listing_snapshots)


def changed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable snapshot against its page's previous one: html changed, file links added and removed."""
    return S.changed_pages(Tables(spark, tables_dir).listing_snapshots)


def removed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File links that vanished from a page between consecutive usable snapshots."""
    return S.removed_links(Tables(spark, tables_dir).listing_snapshots)


def new_links_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File links each usable snapshot offered that its page had never listed before."""
    return S.new_links_per_snapshot(Tables(spark, tables_dir).listing_snapshots)


def first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of every file URL over all saved snapshots."""
    pages = D.saved_pages(Tables(spark, tables_dir).listing_snapshots)
    links = D.file_links(D.extract_anchors(pages, ("snapshot_id", "page_id", "fetched_at")))
    return S.link_first_last_seen(links)


def link_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, snapshots and pages of every file URL ever listed."""
    return first_sightings(spark, tables_dir).select("url", "first_seen", "last_seen", "n_snapshots", "n_pages")


def snapshot_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors, file links and distinct file URLs per saved snapshot, to spot broken pages."""
    return S.snapshot_link_counts(Tables(spark, tables_dir).listing_snapshots)


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots discovery must not trust, with the reason; written apart from the readable ones."""
    t = Tables(spark, tables_dir)
    flagged = quarantine_snapshots(spark, t.listing_snapshots, t.datasources, config.run_folder(spark, "snapshots"))
    return flagged.select("snapshot_id", "page_id", "reason")


def quarantine_snapshots(spark: SparkSession, snapshots: DataFrame, datasources: DataFrame, out_dir: str) -> DataFrame:
    """Write flagged snapshots to ``<out_dir>/quarantine`` and the trusted ones to ``<out_dir>/readable``."""
    flags = S.validate_snapshots(snapshots, datasources)
    flagged = snapshots.join(flags, ["snapshot_id", "page_id"], "inner")
    flagged.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    snapshots.join(flags.select("snapshot_id"), "snapshot_id", "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/readable")
    return spark.read.parquet(f"{out_dir}/quarantine")


def page_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing fetches and unusable fetches per datasource and month."""
    return S.page_fetch_failures(Tables(spark, tables_dir).listing_snapshots)


def null_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File links whose label cannot be cut (the ledger stores them with a NULL label)."""
    pages = D.saved_pages(Tables(spark, tables_dir).listing_snapshots)
    m = D.build_manifest(pages)
    return m.where(F.col("display_name").isNull()).select("snapshot_id", "link_pos", "datasource", "url", "anchor")


def url_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs the current listings offer under two or more labels."""
    return S.url_label_conflicts(current_manifest(spark, tables_dir))


def link_pattern_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors that look like data files but the https-only, case-sensitive link rule ignores."""
    return S.link_pattern_misses(_saved_anchors(spark, tables_dir))


# --- reference SQL (DuckDB dialect) -----------------------------------------
#
# Independent statements of what the jobs above return, over the input tables
# registered as views under their own names. The test suite runs them with
# DuckDB and compares. DuckDB's RE2 dot already stops only at "\n", so the
# patterns drop Java's "d" flag.

SAVED_ANCHORS_SQL = r"""
WITH pages AS (
  SELECT snapshot_id, page_id, datasource, fetched_at,
         regexp_extract_all(
           regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g'),
           '(?is)<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>.*?</a>') AS anchors
  FROM listing_snapshots WHERE status = 200 AND html IS NOT NULL
), exploded AS (
  SELECT snapshot_id, page_id, datasource, fetched_at,
         unnest(range(len(anchors))) AS link_pos, unnest(anchors) AS anchor
  FROM pages
), with_href AS (
  SELECT *, CASE WHEN regexp_matches(anchor, '(?is)^<a(?:[^>"'']|"[^"]*"|''[^'']*'')*?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)')
            THEN regexp_extract(anchor, '(?is)^<a(?:[^>"'']|"[^"]*"|''[^'']*'')*?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1) END AS raw_href
  FROM exploded
), anchors AS (
  SELECT snapshot_id, page_id, datasource, fetched_at, CAST(link_pos AS INTEGER) AS link_pos, anchor,
         replace(CASE WHEN left(raw_href, 1) IN ('"', '''') THEN substring(raw_href, 2, length(raw_href) - 2) ELSE raw_href END,
                 '&amp;', '&') AS href,
         nullif(regexp_extract(regexp_replace(anchor, '(?is)^<a(?:[^>"'']|"[^"]*"|''[^'']*'')*>', '>'), '(?i)>.*</a>'), '') AS label_match
  FROM with_href
), labelled AS (
  SELECT *, substring(label_match, 2, length(label_match) - 5) AS display_name,
         nullif(regexp_extract(href, 'https.*.zip|https.*.csv'), '') AS url
  FROM anchors
)
"""

EXTRACT_ANCHORS_SQL = SAVED_ANCHORS_SQL + "SELECT snapshot_id, page_id, datasource, link_pos, anchor, href FROM labelled"

ANCHOR_LABEL_SQL = SAVED_ANCHORS_SQL + "SELECT snapshot_id, link_pos, display_name FROM labelled"

FILE_LINKS_SQL = SAVED_ANCHORS_SQL + "SELECT snapshot_id, link_pos, href, url FROM labelled WHERE url IS NOT NULL"

BUILD_MANIFEST_SQL = SAVED_ANCHORS_SQL + (
    "SELECT snapshot_id, link_pos, page_id, datasource, url, display_name FROM labelled WHERE url IS NOT NULL"
)

CURRENT_MANIFEST_CTES_SQL = SAVED_ANCHORS_SQL + r"""
, newest AS (
  SELECT snapshot_id FROM (
    SELECT snapshot_id, status, html,
           row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM listing_snapshots) WHERE rn = 1 AND status = 200 AND html IS NOT NULL
), manifest AS (
  SELECT page_id, link_pos, snapshot_id, datasource, url, display_name
  FROM labelled WHERE url IS NOT NULL AND snapshot_id IN (SELECT snapshot_id FROM newest)
)
"""

CURRENT_FILE_LINKS_SQL = CURRENT_MANIFEST_CTES_SQL + "SELECT * FROM manifest"

LINKS_PER_DATASOURCE_SQL = CURRENT_MANIFEST_CTES_SQL + """
SELECT d.datasource, coalesce(m.n, 0)::BIGINT AS n_links
FROM datasources d LEFT JOIN (SELECT datasource, count(*) AS n FROM manifest GROUP BY datasource) m USING (datasource)
"""

FIRST_LINK_PER_URL_SQL = CURRENT_MANIFEST_CTES_SQL + """
SELECT url, display_name, datasource, page_id, link_pos, snapshot_id FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY datasource, page_id, link_pos) AS rn FROM manifest
) WHERE rn = 1
"""

SECOND_LINK_PER_DATASOURCE_SQL = CURRENT_MANIFEST_CTES_SQL + """
SELECT datasource, page_id, link_pos, url, display_name FROM (
  SELECT *, row_number() OVER (PARTITION BY datasource ORDER BY page_id, link_pos) AS rn FROM manifest
) WHERE rn = 2
"""

URL_LABEL_CONFLICTS_SQL = CURRENT_MANIFEST_CTES_SQL + """
SELECT url, count(*) AS n_rows,
       list_sort(list_distinct(list(display_name) FILTER (WHERE display_name IS NOT NULL))) AS labels,
       bool_or(display_name IS NULL) AS has_null
FROM manifest GROUP BY url
HAVING count(DISTINCT display_name) + max(CASE WHEN display_name IS NULL THEN 1 ELSE 0 END) >= 2
"""

NULL_LABELS_SQL = SAVED_ANCHORS_SQL + """
SELECT snapshot_id, link_pos, datasource, url, anchor FROM labelled WHERE url IS NOT NULL AND display_name IS NULL
"""

LINK_PATTERN_MISSES_SQL = SAVED_ANCHORS_SQL + """
SELECT snapshot_id, link_pos, datasource, href,
       CASE WHEN lower(href) LIKE 'http://%' THEN 'http' WHEN NOT contains(href, '://') THEN 'relative' ELSE 'case' END AS reason
FROM labelled
WHERE href IS NOT NULL AND (contains(lower(href), '.zip') OR contains(lower(href), '.csv')) AND url IS NULL
"""

FIRST_LAST_SEEN_SQL = SAVED_ANCHORS_SQL + """
SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT snapshot_id) AS n_snapshots, count(DISTINCT page_id) AS n_pages
FROM labelled WHERE url IS NOT NULL GROUP BY url
"""

SNAPSHOT_LINK_COUNTS_SQL = SAVED_ANCHORS_SQL + """
SELECT s.snapshot_id, s.page_id, count(l.link_pos) AS n_anchors, count(l.url) AS n_file_links, count(DISTINCT l.url) AS n_urls
FROM listing_snapshots s LEFT JOIN labelled l USING (snapshot_id)
WHERE s.status = 200 AND s.html IS NOT NULL
GROUP BY s.snapshot_id, s.page_id
"""

_USABLE_ORDER_SQL = """
WITH usable AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at, snapshot_id) AS seq
  FROM listing_snapshots WHERE status = 200 AND length(html) > 0
)
"""

LATEST_USABLE_SNAPSHOT_SQL = _USABLE_ORDER_SQL + """
SELECT page_id, snapshot_id, datasource, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY seq DESC) AS rn FROM usable) WHERE rn = 1
"""

LISTING_URLS_SQL = """
SELECT datasource, CAST(0 AS BIGINT) AS page_id, base_url || datasource AS url FROM datasources WHERE enabled
"""

STATUS_OK_SQL = """
SELECT 'page' AS kind, snapshot_id AS id, status, coalesce(status = 200, false) AS ok FROM listing_snapshots
UNION ALL
SELECT 'file', response_id, status, coalesce(status = 200, false) FROM file_responses
"""

FETCH_HEALTH_PER_MONTH_SQL = """
SELECT datasource, date_trunc('month', fetched_at AT TIME ZONE 'UTC') AS month, count(*) AS n_snapshots,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200 OR html IS NULL OR html = '') AS n_failed
FROM listing_snapshots GROUP BY ALL
"""

_PAGE_HISTORY_SQL = SAVED_ANCHORS_SQL + """
, usable AS (
  SELECT snapshot_id, page_id, fetched_at, html FROM listing_snapshots WHERE status = 200 AND length(html) > 0
), ordered AS (
  SELECT *, lag(snapshot_id) OVER w AS prev_id, lag(html) OVER w AS prev_html
  FROM usable WINDOW w AS (PARTITION BY page_id ORDER BY fetched_at, snapshot_id)
), links AS (
  SELECT DISTINCT snapshot_id, url FROM labelled WHERE url IS NOT NULL
)
"""

SNAPSHOT_CHANGES_SQL = _PAGE_HISTORY_SQL + """
SELECT o.snapshot_id, o.page_id, o.prev_id AS prev_snapshot_id, o.html <> o.prev_html AS changed,
       (SELECT count(*) FROM links a WHERE a.snapshot_id = o.snapshot_id
          AND NOT EXISTS (SELECT 1 FROM links b WHERE b.snapshot_id = o.prev_id AND b.url = a.url)) AS links_added,
       (SELECT count(*) FROM links b WHERE b.snapshot_id = o.prev_id
          AND NOT EXISTS (SELECT 1 FROM links a WHERE a.snapshot_id = o.snapshot_id AND a.url = b.url)) AS links_removed
FROM ordered o WHERE o.prev_id IS NOT NULL
"""

VANISHED_LINKS_SQL = _PAGE_HISTORY_SQL + """
SELECT o.page_id, b.url, o.prev_id AS last_snapshot_id, o.snapshot_id AS removed_in_snapshot_id
FROM ordered o JOIN links b ON b.snapshot_id = o.prev_id
WHERE NOT EXISTS (SELECT 1 FROM links a WHERE a.snapshot_id = o.snapshot_id AND a.url = b.url)
"""

FIRST_LISTING_OF_LINK_SQL = _PAGE_HISTORY_SQL + """
SELECT snapshot_id, url, page_id, fetched_at FROM (
  SELECT u.snapshot_id, l.url, u.page_id, u.fetched_at,
         row_number() OVER (PARTITION BY u.page_id, l.url ORDER BY u.fetched_at, u.snapshot_id) AS rn
  FROM links l JOIN usable u USING (snapshot_id)
) WHERE rn = 1
"""

UNTRUSTED_SNAPSHOTS_SQL = """
SELECT snapshot_id, page_id, reason FROM (
  SELECT s.snapshot_id, s.page_id,
    CASE WHEN s.status IS DISTINCT FROM 200 THEN 'not_ok'
         WHEN s.html IS NULL OR s.html = '' THEN 'no_html'
         WHEN s.datasource NOT IN (SELECT datasource FROM datasources) THEN 'unknown_datasource'
         WHEN EXISTS (SELECT 1 FROM listing_snapshots e WHERE e.page_id = s.page_id AND e.snapshot_id < s.snapshot_id
                      AND e.fetched_at = s.fetched_at AND e.html = s.html) THEN 'repeat'
         WHEN EXISTS (SELECT 1 FROM listing_snapshots e WHERE e.page_id = s.page_id AND e.snapshot_id < s.snapshot_id
                      AND e.fetched_at > s.fetched_at) THEN 'late'
    END AS reason
  FROM listing_snapshots s
) WHERE reason IS NOT NULL
"""
