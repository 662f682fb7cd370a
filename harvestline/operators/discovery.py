"""Link discovery: from saved listing pages to a manifest of file links.

The chain is ``extract_anchors -> file_links -> build_manifest`` and runs as
one narrow stage per page row (regex expressions plus ``posexplode``); the
only shuffles are the ones that pick the newest snapshot of a page or one
row per URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.functions import html as H
from harvestline.operators.common import checked_broadcast, pick_per_key, spread

SNAPSHOT_KEYS = ("snapshot_id", "page_id", "datasource")


def listing_urls(datasources: DataFrame) -> DataFrame:
    """One listing URL per enabled datasource: base URL and slug joined with no separator.

    Every datasource has one listing page, so ``page_id`` is 0.
    """
    return datasources.where(F.col("enabled")).select(
        "datasource",
        F.lit(0).cast("long").alias("page_id"),
        F.concat("base_url", "datasource").alias("url"),
    )


def check_status(responses: DataFrame, *, on_error: str = "report", label: str | None = None) -> DataFrame:
    """Add ``ok``: true exactly when ``status`` is 200 (NULL, 204, 206, 3xx all fail).

    ``on_error="raise"`` fails the job on the first row that is not 200.
    """
    ok = F.col("status").eqNullSafe(200)
    if on_error == "raise":
        what = F.lit(label or "response")
        message = F.concat(what, F.lit(" not usable, status "), F.coalesce(F.col("status").cast("string"), F.lit("NULL")))
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    elif on_error != "report":
        raise ValueError(f"on_error must be 'report' or 'raise', not {on_error!r}")
    return responses.withColumn("ok", ok)


def saved_pages(snapshots: DataFrame, *, allow_empty: bool = True) -> DataFrame:
    """Snapshots whose fetch succeeded: status 200 and html present (optionally non-empty)."""
    cond = F.col("status").eqNullSafe(200) & F.col("html").isNotNull()
    if not allow_empty:
        cond = cond & (F.length("html") > 0)
    return snapshots.where(cond)


def extract_anchors(pages: DataFrame, keys: tuple[str, ...] = SNAPSHOT_KEYS) -> DataFrame:
    """Every anchor of every page in document order: ``keys + (link_pos, anchor, href, url)``.

    Comments, scripts and style blocks are removed first; ``link_pos`` counts
    all anchors of the page from 0; ``url`` is the file link the href holds,
    or NULL.
    """
    pages = spread(pages.select(*keys, "html"))
    exploded = pages.select(*keys, F.posexplode(H.anchor_records(F.col("html"))).alias("link_pos", "a"))
    return exploded.select(
        *keys, F.col("link_pos").cast("int").alias("link_pos"), F.col("a.anchor").alias("anchor"), F.col("a.href").alias("href"),
        F.col("a.url").alias("url"),
    )


def file_links(anchors: DataFrame) -> DataFrame:
    """Anchors whose href holds a file link; ``url`` is the matched text, not the whole href."""
    if "url" not in anchors.columns:
        anchors = anchors.withColumn("url", H.file_link(F.col("href")))
    return anchors.where(F.col("url").isNotNull())


def build_manifest(pages: DataFrame, keys: tuple[str, ...] = SNAPSHOT_KEYS) -> DataFrame:
    """Work items of every file link of the given pages, duplicates kept.

    Columns: ``keys + (link_pos, url, display_name, anchor, href)``; the label
    is the anchor's inner HTML and NULL when it cannot be cut.
    """
    links = file_links(extract_anchors(pages, keys))
    return links.withColumn("display_name", H.anchor_label(F.col("anchor")))


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The newest saved fetch of each page (greatest ``fetched_at``, then ``snapshot_id``), any status.

    The choice is made on the narrow key columns; the html of the winners is
    then fetched with a semi-join, so the wide column is never shuffled by the
    aggregation. The winner set has one row per page and is broadcast after a
    size check.
    """
    winners = pick_per_key(
        snapshots.select("page_id", "fetched_at", "snapshot_id"),
        keys=["page_id"],
        order=["fetched_at", "snapshot_id"],
        values=["snapshot_id"],
    )
    ids = checked_broadcast(winners.select("snapshot_id"), row_bytes=16)
    return snapshots.join(ids, "snapshot_id", "left_semi")


def discover_files(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The file links each page offers now, from its newest snapshot.

    Returns ``(manifest, failed)``. ``manifest`` has page_id, link_pos,
    snapshot_id, datasource, url, display_name. ``failed`` lists pages whose
    newest fetch is unusable (status not 200 or no html), with status and error.
    """
    newest = newest_snapshots(snapshots)
    ok = F.col("status").eqNullSafe(200) & F.col("html").isNotNull()
    manifest = build_manifest(newest.where(ok)).select(
        "page_id", "link_pos", "snapshot_id", "datasource", "url", "display_name"
    )
    failed = newest.where(~ok).select("page_id", "snapshot_id", "datasource", "url", "status", "error", "fetched_at")
    return manifest, failed


def link_counts(datasources: DataFrame, manifest: DataFrame) -> DataFrame:
    """Links per datasource, repeats counted, 0 for datasources with none.

    Manifest rows of datasources the table does not know are not reported.
    """
    counts = manifest.groupBy("datasource").agg(F.count(F.lit(1)).alias("n_links"))
    return (
        datasources.select("datasource")
        .join(counts, "datasource", "left")
        .select("datasource", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def first_link_per_url(manifest: DataFrame) -> DataFrame:
    """One work item per URL: the first by (datasource, page_id, link_pos), so it is fetched once."""
    values = [c for c in manifest.columns if c != "url"]
    return pick_per_key(manifest, ["url"], order=["datasource", "page_id", "link_pos"], values=values, greatest=False)


def nth_link(manifest: DataFrame, n: int = 1) -> DataFrame:
    """The link at zero-based position ``n`` of each datasource's listing, ordered by (page_id, link_pos).

    A datasource with ``n`` or fewer links gives no row.

    No task ranks a whole datasource: links are ranked within their page (one
    page's links), and each page's starting offset comes from a running sum
    over per-page link counts (one small row per page).
    """
    from pyspark.sql import Window

    if n < 0:
        raise ValueError("n must be zero or positive")
    per_page = manifest.groupBy("datasource", "page_id").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("datasource").orderBy(F.col("page_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_page.withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # Only the page holding position n survives, so the ranking sees one page's links.
    target = offsets.where((F.col("__start") <= n) & (F.col("__start") + F.col("__n") > n))
    joined = manifest.join(target.select("datasource", "page_id", "__start"), ["datasource", "page_id"])
    in_page = Window.partitionBy("datasource", "page_id").orderBy(F.col("link_pos").asc_nulls_first())
    ranked = joined.withColumn("__rn", F.row_number().over(in_page))
    return ranked.where(F.col("__start") + F.col("__rn") - 1 == n).drop("__rn", "__start")
