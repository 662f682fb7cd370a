"""The download ledger: current rows, merges, audits and the skip check.

The stored ledger is append-only: runs add rows and superseded rows stay.
Its *current* view keeps one row per URL, the latest by ``downloaded_at``
with fixed tie-breaks. Every rule here is a grouped aggregate or a join, so
it scales with the ledger and a hot URL is pre-aggregated on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.functions.paths import DEFAULT_SOURCE, object_key
from harvestline.functions.time import utc_month_start, whole_days_between
from harvestline.operators.common import materialize, pick_per_key, rank_in_groups
from harvestline.schemas import LEDGER, LEDGER_COLUMNS

# Tie-break order after the key: latest record first, then these columns.
CURRENT_ORDER = ("downloaded_at", "filename", "display_name", "datasource", "source")


def conform(rows: DataFrame) -> DataFrame:
    """Project to the six ledger columns with their declared types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER.fields])


def current_rows(ledger: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """The ledger's current row per key: greatest downloaded_at (NULL lowest), then
    greatest filename, display_name, datasource, source (code-point order, NULL lowest).

    ``keys=("url", "filename")`` keeps every landed member of an archive.
    """
    order = [c for c in CURRENT_ORDER if c not in keys]
    values = [c for c in LEDGER_COLUMNS if c not in keys]
    picked = pick_per_key(conform(ledger), list(keys), order=order, values=values)
    return picked.select(*LEDGER_COLUMNS)


def ledger_as_of(ledger: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The current ledger as it stood at ``as_of``: rows recorded by then, current rule applied."""
    limit = F.lit(as_of).cast("timestamp")
    return current_rows(ledger.where(F.col("downloaded_at").isNotNull() & (F.col("downloaded_at") <= limit)))


def reduce_incoming(incoming: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """One incoming record per key: highest member_pos (NULL lowest), then the current-row order.

    An archive produces one record per member; the last member stands for the URL.
    """
    order = ["member_pos"] + [c for c in CURRENT_ORDER if c not in keys]
    values = [c for c in LEDGER_COLUMNS if c not in keys]
    picked = pick_per_key(incoming, list(keys), order=order, values=values)
    return picked.select(*LEDGER_COLUMNS)


def upsert_ledger(target: DataFrame, incoming: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """Merge on ``keys``: a matched key is replaced whole, a new key inserted, the rest kept.

    ``target`` is reduced to its current rows and ``incoming`` to one row per
    key first, so merging the same batch twice gives the same result.
    """
    if "member_pos" not in incoming.columns:
        incoming = incoming.withColumn("member_pos", F.lit(None).cast("int"))
    source = reduce_incoming(incoming, keys)
    kept = current_rows(target, keys).join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source)


def ledger_lookup(ledger: DataFrame, url: str | None = None) -> DataFrame:
    """Labels ever recorded per URL (NULL a label of its own), with counts and last time."""
    rows = ledger if url is None else ledger.where(F.col("url") == F.lit(url))
    return rows.groupBy("url", "display_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("downloaded_at").alias("last_at"),
    )


def exact_duplicates(ledger: DataFrame) -> DataFrame:
    """Rows identical in all six columns (NULL equal to NULL) written more than once."""
    g = conform(ledger).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return g.where(F.col("n_copies") > 1)


def label_pieces(ledger: DataFrame) -> DataFrame:
    """Runs of equal labels per URL, each found within one range of rows.

    The ledger is dealt to tasks by ranges of (url, time, label), so a URL with
    very many recordings spans several; a run that crosses a border appears
    once in each range (``part``), numbered there by ``piece``.
    """
    order = [F.col("downloaded_at").asc(), F.col("display_name").asc_nulls_first()]
    # Equal rows sit next to each other in the order, so they are counted before they are dealt out.
    collapsed = (
        ledger.where(F.col("downloaded_at").isNotNull())
        .groupBy("url", "downloaded_at", "display_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = collapsed.repartitionByRange(n, F.col("url").asc_nulls_first(), *order).withColumn("part", F.spark_partition_id())
    within = Window.partitionBy("part", "url").orderBy(*order)
    same = F.col("display_name").eqNullSafe(F.lag("display_name").over(within)) & (F.row_number().over(within) > 1)
    numbered = ranged.withColumn("new", (~same).cast("long")).withColumn(
        "piece", F.sum("new").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("part", "url", "piece", "display_name").agg(
        F.min("downloaded_at").alias("from_at"), F.sum("n").alias("n_rows")
    )


def label_changes(ledger: DataFrame) -> DataFrame:
    """Segments of consecutive equal labels per URL over time.

    Segments are found per range of rows and stitched where a range begins with
    the label the one before it ended with. Only one row per range and URL is
    brought together for that, however many recordings a URL has.
    """
    pieces = materialize(label_pieces(ledger))  # range borders are sampled, so both uses must see the same
    at = F.struct("piece", "display_name")
    ranges = pieces.groupBy("part", "url").agg(F.max("piece").alias("n"), F.min(at).alias("head"), F.max(at).alias("tail"))
    along = Window.partitionBy("url").orderBy("part")
    tail = F.lag("tail").over(along)
    ranges = ranges.withColumn("joined", (tail.isNotNull() & F.col("head.display_name").eqNullSafe(tail["display_name"])).cast("long"))
    upto = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum(F.col("n") - F.col("joined")).over(upto) - F.col("n")
    offsets = ranges.select(F.col("part").alias("in_part"), F.col("url").alias("of_url"), before.alias("before"))
    placed = pieces.join(offsets, (F.col("part") == F.col("in_part")) & F.col("url").eqNullSafe(F.col("of_url")))
    seq = (F.col("piece") + F.col("before")).cast("int").alias("seq")
    return placed.groupBy("url", seq, "display_name").agg(
        F.min("from_at").alias("from_at"), F.sum("n_rows").alias("n_rows")
    )


def downloads_per_month(ledger: DataFrame) -> DataFrame:
    """Records and distinct URLs per datasource and UTC month."""
    rows = ledger.where(F.col("downloaded_at").isNotNull())
    return rows.groupBy("datasource", utc_month_start(F.col("downloaded_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("url").alias("n_urls"),
    )


def datasource_freshness(datasources: DataFrame, ledger: DataFrame, now: dt.datetime | str, stale_days: int = 31) -> DataFrame:
    """Last recorded download per datasource and whether it is stale for a monthly schedule."""
    last = ledger.groupBy("datasource").agg(F.max("downloaded_at").alias("last_download"))
    days = whole_days_between(F.col("last_download"), F.lit(now).cast("timestamp"))
    return (
        datasources.select("datasource", "enabled")
        .join(last, "datasource", "left")
        .select(
            "datasource",
            "enabled",
            "last_download",
            days.alias("days_since"),
            (F.col("last_download").isNull() | (days > stale_days)).alias("stale"),
        )
    )


def approx_distinct_urls(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs per datasource (NULL a group of its own)."""
    return ledger.groupBy("datasource").agg(F.approx_count_distinct("url", rsd=rsd).cast("double").alias("n_urls"))


def validate_ledger(ledger: DataFrame, datasources: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every ledger row with the first rule it fails, or NULL ``reason`` when it passes.

    Rules in order: null_url, not_https, null_time, bad_filename (NULL, empty or
    holding '/'), unknown_datasource, bad_source (not exactly ``source``).
    """
    known = datasources.select(F.col("datasource").alias("__known")).distinct()
    rows = conform(ledger)
    rows = rows.join(known, rows["datasource"] == known["__known"], "left")
    reason = (
        F.when(F.col("url").isNull(), F.lit("null_url"))
        .when(~F.col("url").startswith("https"), F.lit("not_https"))
        .when(F.col("downloaded_at").isNull(), F.lit("null_time"))
        .when(F.col("filename").isNull() | (F.col("filename") == "") | F.col("filename").contains("/"), F.lit("bad_filename"))
        .when(F.col("__known").isNull(), F.lit("unknown_datasource"))
        .when(~F.col("source").eqNullSafe(F.lit(source)), F.lit("bad_source"))
    )
    return rows.select(*LEDGER_COLUMNS, reason.alias("reason"))


def validate_incoming(incoming: DataFrame, datasources: DataFrame) -> DataFrame:
    """Every incoming record with the first rule it fails, or NULL ``reason`` when it passes.

    Rules: null_field (url, downloaded_at or filename NULL), bad_member_pos
    (NULL or negative), unknown_datasource, duplicate (of k rows equal in all
    seven columns, k-1 are flagged; the copy kept is arbitrary since they are
    indistinguishable).
    """
    cols = LEDGER_COLUMNS + ["member_pos"]
    known = datasources.select(F.col("datasource").alias("__known")).distinct()
    # Copies of one row can be a large share of a batch, so they are numbered
    # across tasks rather than in one window partition. Identical copies are
    # told apart by an id taken straight off the input, before any shuffle,
    # so a retried task gives every row the same id again.
    rows = incoming.select(*cols).withColumn("__row", F.monotonically_increasing_id())
    rows = rank_in_groups(rows, cols, ["__row"], name="__copy")
    rows = rows.join(known, rows["datasource"] == known["__known"], "left")
    reason = (
        F.when(F.col("url").isNull() | F.col("downloaded_at").isNull() | F.col("filename").isNull(), F.lit("null_field"))
        .when(F.col("member_pos").isNull() | (F.col("member_pos") < 0), F.lit("bad_member_pos"))
        .when(F.col("__known").isNull(), F.lit("unknown_datasource"))
        .when(F.col("__copy") > 1, F.lit("duplicate"))
    )
    return rows.select(*cols, reason.alias("reason"))


def migrate_legacy(legacy: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Rows of the older tool in the six-column schema: link→url, file_name→filename, database→datasource."""
    return conform(
        legacy.select(
            F.col("link").alias("url"),
            "display_name",
            F.lit(source).alias("source"),
            "downloaded_at",
            F.col("file_name").alias("filename"),
            F.col("database").alias("datasource"),
        )
    )


def legacy_ledger_diff(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Each legacy link against the current ledger: 'missing', 'same' label or 'relabelled'."""
    latest_legacy = pick_per_key(
        legacy,
        ["link"],
        order=["downloaded_at", "file_name", "display_name", "database"],
        values=["display_name"],
    )
    cur = current.select(F.col("url").alias("link"), F.col("display_name").alias("ledger_label"), F.lit(True).alias("__hit"))
    joined = latest_legacy.join(cur, "link", "left")
    status = (
        F.when(F.col("__hit").isNull(), F.lit("missing"))
        .when(F.col("display_name").eqNullSafe(F.col("ledger_label")), F.lit("same"))
        .otherwise(F.lit("relabelled"))
    )
    return joined.select("link", F.col("display_name").alias("legacy_label"), "ledger_label", status.alias("status"))


def with_object_key(rows: DataFrame) -> DataFrame:
    """Add the raw-layer key 'bronze/<source>/<datasource>/<filename>' (NULL if a part is NULL)."""
    return rows.withColumn("object_key", object_key(F.col("source"), F.col("datasource"), F.col("filename")))


# --- the skip check ---------------------------------------------------------


def _label_match(manifest: DataFrame, current: DataFrame):
    cur = current.select(F.col("url").alias("__url"), F.col("display_name").alias("__label"))
    cond = (manifest["url"] == cur["__url"]) & manifest["display_name"].eqNullSafe(cur["__label"])
    return cur, cond


def pending_links(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """Manifest rows the current ledger does not hold with both the same URL and label."""
    cur, cond = _label_match(manifest, current)
    return manifest.join(cur, cond, "left_anti")


def skipped_links(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """Manifest rows already recorded under the same URL and label; the complement of pending."""
    cur, cond = _label_match(manifest, current)
    return manifest.join(cur, cond, "left_semi")


def relabelled_links(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """Pending rows whose URL is recorded under another label, with that label and time."""
    cur = current.select(
        F.col("url").alias("__url"),
        F.col("display_name").alias("recorded_label"),
        F.col("downloaded_at").alias("recorded_at"),
    )
    pending = pending_links(manifest, current)
    return pending.join(cur, pending["url"] == cur["__url"], "inner").drop("__url")


def pending_by_datasource(datasources: DataFrame, work_items: DataFrame, current: DataFrame) -> DataFrame:
    """Work items, pending and skipped per datasource (all datasources, zeros included)."""
    cur, cond = _label_match(work_items, current)
    flagged = work_items.join(cur.withColumn("__hit", F.lit(1)), cond, "left")
    counts = flagged.groupBy("datasource").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("__hit").isNull(), 1)).alias("n_pending"),
        F.count(F.col("__hit")).alias("n_skipped"),
    )
    zero = F.lit(0).cast("long")
    return (
        datasources.select("datasource")
        .join(counts, "datasource", "left")
        .select(
            "datasource",
            F.coalesce("n_links", zero).alias("n_links"),
            F.coalesce("n_pending", zero).alias("n_pending"),
            F.coalesce("n_skipped", zero).alias("n_skipped"),
        )
    )


def never_ingested(work_items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Work items whose URL has no ledger row at all, under any label."""
    recorded = ledger.select("url").distinct()
    return work_items.join(recorded, "url", "left_anti")
