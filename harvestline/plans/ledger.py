"""Jobs over the download ledger: current view, merges, audits and the skip check.

Jobs that must write (append, merge, compaction, quarantine) put their tables
in a fresh folder under the cluster's shared checkpoint directory and return
what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline import config
from harvestline.operators import ledger as LG
from harvestline.plans.listing import CURRENT_MANIFEST_CTES_SQL, current_manifest, first_sightings
from harvestline.schemas import LEDGER_COLUMNS
from harvestline.sources.ledger_store import VersionedTable, append_ledger as append_rows, read_ledger_rows
from harvestline.sources.tables import Tables, table_path

UTC = dt.timezone.utc
FRESHNESS_NOW = dt.datetime(2027, 1, 1, tzinfo=UTC)
AUDIT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=UTC)
MANIFEST_COLUMNS = ["page_id", "link_pos", "snapshot_id", "datasource", "url", "display_name"]


def stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ledger row (superseded ones included); a missing ledger reads as empty."""
    return read_ledger_rows(spark, table_path(tables_dir, "download_ledger"))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's current rows: the latest record per URL."""
    return LG.current_rows(stored_ledger(spark, tables_dir))


def ledger_current_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row per (url, filename): every landed member of an archive."""
    return LG.current_rows(stored_ledger(spark, tables_dir), keys=("url", "filename"))


def ledger_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AUDIT_AS_OF) -> DataFrame:
    """The current ledger as it stood at ``as_of``, for audits and reruns."""
    return LG.ledger_as_of(stored_ledger(spark, tables_dir), as_of)


def ledger_lookup(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Every label ever recorded per URL (optionally one URL), with counts and last time."""
    return LG.ledger_lookup(stored_ledger(spark, tables_dir), url).select("url", "display_name", "n_rows", "last_at")


def ledger_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows written more than once, identical in every column."""
    return LG.exact_duplicates(stored_ledger(spark, tables_dir))


def label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each URL's recorded label changed over time, as segments of equal labels."""
    return LG.label_changes(stored_ledger(spark, tables_dir)).select("url", "seq", "display_name", "from_at", "n_rows")


def downloads_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger records and distinct URLs per datasource and month."""
    return LG.downloads_per_month(stored_ledger(spark, tables_dir))


def datasource_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """Last recorded download per datasource and whether it is stale for a monthly run."""
    t = Tables(spark, tables_dir)
    return LG.datasource_freshness(t.datasources, stored_ledger(spark, tables_dir), now)


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs per datasource (HyperLogLog, about 1% error)."""
    return LG.approx_distinct_urls(stored_ledger(spark, tables_dir))


def object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-layer key of each current ledger record."""
    return LG.with_object_key(read_ledger(spark, tables_dir)).select("url", "object_key")


# --- writes -----------------------------------------------------------------


def append_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the newest run's records to a copy of the ledger and return the result.

    The copy lives in a fresh folder: the stored rows are appended first (which
    creates the table), then the incoming records, member_pos dropped.
    """
    t = Tables(spark, tables_dir)
    path = f"{config.run_folder(spark, 'ledger')}/ledger"
    append_rows(stored_ledger(spark, tables_dir), path)
    append_rows(t.ledger_incoming, path)
    return read_ledger_rows(spark, path)


def merge_into(spark: SparkSession, table: VersionedTable, incoming: DataFrame, keys=("url",)) -> str:
    """Merge ``incoming`` into a versioned ledger and publish the result as its next version."""
    return table.publish(LG.conform(LG.upsert_ledger(table.read(), incoming, keys)))


def upsert_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest run's records into the ledger on url; return the merged ledger."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, config.run_folder(spark, "ledger-table"))
    table.publish(LG.conform(LG.current_rows(stored_ledger(spark, tables_dir))))
    merge_into(spark, table, t.ledger_incoming)
    return table.read()


def compact(spark: SparkSession, rows: DataFrame, table: VersionedTable) -> DataFrame:
    """Publish the current rows of ``rows`` as a new version; verify one row per URL."""
    path = table.publish(LG.conform(LG.current_rows(rows)))
    written = read_ledger_rows(spark, path)
    n_rows = written.count()
    n_urls = rows.select("url").distinct().count()
    if n_rows != n_urls:
        raise RuntimeError(f"compaction wrote {n_rows} rows for {n_urls} distinct urls")
    return written


def compact_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rewritten as its current rows, one per URL, as a new table version."""
    table = VersionedTable(spark, config.run_folder(spark, "ledger-table"))
    return compact(spark, stored_ledger(spark, tables_dir), table)


def migrate_legacy_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the older tool's rows to the ledger schema and append them to a ledger."""
    path = f"{config.run_folder(spark, 'ledger')}/ledger"
    append_rows(LG.migrate_legacy(Tables(spark, tables_dir).legacy_ledger), path)
    return read_ledger_rows(spark, path)


def legacy_ledger_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL the older tool recorded against the current ledger: missing, same or relabelled."""
    t = Tables(spark, tables_dir)
    return LG.legacy_ledger_diff(t.legacy_ledger, read_ledger(spark, tables_dir))


def quarantine(spark: SparkSession, checked: DataFrame, out_dir: str, columns: list[str]) -> DataFrame:
    """Write rows with a NULL reason to ``<out_dir>/accepted`` and the others to ``<out_dir>/quarantine``."""
    checked = checked.cache()
    try:
        checked.where(F.col("reason").isNull()).select(*columns).write.mode("errorifexists").parquet(f"{out_dir}/accepted")
        checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def validate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows failing a rule, with the reason; passing rows go to a clean ledger."""
    t = Tables(spark, tables_dir)
    checked = LG.validate_ledger(stored_ledger(spark, tables_dir), t.datasources)
    return quarantine(spark, checked, config.run_folder(spark, "validate-ledger"), LEDGER_COLUMNS)


def validate_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming records failing a rule; the rest (one copy per duplicate) are passed on."""
    t = Tables(spark, tables_dir)
    checked = LG.validate_incoming(t.ledger_incoming, t.datasources)
    return quarantine(spark, checked, config.run_folder(spark, "validate-incoming"), LEDGER_COLUMNS + ["member_pos"])


# --- the skip check -------------------------------------------------------------


def pending_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links whose url and label are not both recorded in the current ledger."""
    m = current_manifest(spark, tables_dir)
    return LG.pending_links(m, read_ledger(spark, tables_dir)).select(*MANIFEST_COLUMNS)


def skipped_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links already recorded under the same label; a run will not fetch them."""
    m = current_manifest(spark, tables_dir)
    return LG.skipped_links(m, read_ledger(spark, tables_dir)).select(*MANIFEST_COLUMNS)


def relabelled_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links whose URL is recorded under another label, so they are fetched again."""
    m = current_manifest(spark, tables_dir)
    r = LG.relabelled_links(m, read_ledger(spark, tables_dir))
    return r.select("page_id", "link_pos", "url", "display_name", "recorded_label", "recorded_at")


def work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One work item per URL from the current listings."""
    from harvestline.operators.discovery import first_link_per_url

    return first_link_per_url(current_manifest(spark, tables_dir))


def pending_by_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items, pending and skipped per datasource, to size the next run."""
    t = Tables(spark, tables_dir)
    return LG.pending_by_datasource(t.datasources, work_items(spark, tables_dir), read_ledger(spark, tables_dir))


def never_ingested_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current work items whose URL the ledger has never recorded, with first sighting."""
    fresh = LG.never_ingested(work_items(spark, tables_dir), stored_ledger(spark, tables_dir))
    seen = first_sightings(spark, tables_dir).select("url", "first_seen")
    return fresh.join(seen, "url", "left").select("url", "display_name", "datasource", "first_seen")


# --- reference SQL (DuckDB dialect) -------------------------------------------

_CURRENT_ORDER = "downloaded_at DESC NULLS LAST, filename DESC NULLS LAST, display_name DESC NULLS LAST, datasource DESC NULLS LAST, source DESC NULLS LAST"

CURRENT_LEDGER_SQL = f"""
SELECT url, display_name, source, downloaded_at, filename, datasource FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY {_CURRENT_ORDER}) AS rn FROM download_ledger
) WHERE rn = 1
"""

CURRENT_MEMBERS_SQL = """
SELECT url, display_name, source, downloaded_at, filename, datasource FROM (
  SELECT *, row_number() OVER (PARTITION BY url, filename ORDER BY downloaded_at DESC NULLS LAST,
         display_name DESC NULLS LAST, datasource DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM download_ledger
) WHERE rn = 1
"""

LEDGER_AS_OF_2024_07_SQL = f"""
SELECT url, display_name, source, downloaded_at, filename, datasource FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY {_CURRENT_ORDER}) AS rn FROM download_ledger
  WHERE downloaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
) WHERE rn = 1
"""

LABELS_PER_URL_SQL = """
SELECT url, display_name, count(*) AS n_rows, max(downloaded_at) AS last_at FROM download_ledger GROUP BY url, display_name
"""

EXACT_DUPLICATES_SQL = """
SELECT url, display_name, source, downloaded_at, filename, datasource, count(*) AS n_copies
FROM download_ledger GROUP BY ALL HAVING count(*) > 1
"""

LABEL_SEGMENTS_SQL = """
WITH ordered AS (
  SELECT url, display_name, downloaded_at,
         row_number() OVER (PARTITION BY url ORDER BY downloaded_at, display_name NULLS FIRST) AS rn,
         lag(display_name) OVER (PARTITION BY url ORDER BY downloaded_at, display_name NULLS FIRST) AS prev,
  FROM download_ledger WHERE downloaded_at IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN rn = 1 OR display_name IS DISTINCT FROM prev THEN 1 ELSE 0 END AS new_seg FROM ordered
), numbered AS (
  SELECT *, CAST(sum(new_seg) OVER (PARTITION BY url ORDER BY rn ROWS UNBOUNDED PRECEDING) AS INTEGER) AS seq FROM flagged
)
SELECT url, seq, any_value(display_name) AS display_name, min(downloaded_at) AS from_at, count(*) AS n_rows
FROM numbered GROUP BY url, seq
"""

RECORDS_PER_MONTH_SQL = """
SELECT datasource, date_trunc('month', downloaded_at AT TIME ZONE 'UTC') AS month, count(*) AS n_records, count(DISTINCT url) AS n_urls
FROM download_ledger WHERE downloaded_at IS NOT NULL GROUP BY ALL
"""

FRESHNESS_AT_2027_SQL = """
WITH last AS (SELECT datasource, max(downloaded_at) AS last_download FROM download_ledger GROUP BY datasource)
SELECT d.datasource, d.enabled, l.last_download,
       CAST(floor(epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00' - l.last_download) / 86400000000.0) AS INTEGER) AS days_since,
       l.last_download IS NULL OR floor(epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00' - l.last_download) / 86400000000.0) > 31 AS stale
FROM datasources d LEFT JOIN last l USING (datasource)
"""

CURRENT_OBJECT_KEYS_SQL = f"""
SELECT url, 'bronze/' || source || '/' || datasource || '/' || filename AS object_key FROM ({CURRENT_LEDGER_SQL})
"""

APPENDED_LEDGER_SQL = """
SELECT url, display_name, source, downloaded_at, filename, datasource FROM download_ledger
UNION ALL
SELECT url, display_name, source, downloaded_at, filename, datasource FROM ledger_incoming
"""

MERGED_LEDGER_SQL = f"""
WITH target AS ({CURRENT_LEDGER_SQL}),
source AS (
  SELECT url, display_name, source, downloaded_at, filename, datasource FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY member_pos DESC NULLS LAST, {_CURRENT_ORDER}) AS rn
    FROM ledger_incoming) WHERE rn = 1
)
SELECT * FROM target WHERE url NOT IN (SELECT url FROM source)
UNION ALL SELECT * FROM source
"""

MIGRATED_LEGACY_SQL = """
SELECT link AS url, display_name, 'inep' AS source, downloaded_at, file_name AS filename, database AS datasource FROM legacy_ledger
"""

LEGACY_DIFF_SQL = f"""
WITH legacy AS (
  SELECT link, display_name FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY downloaded_at DESC NULLS LAST, file_name DESC NULLS LAST,
           display_name DESC NULLS LAST, database DESC NULLS LAST) AS rn FROM legacy_ledger) WHERE rn = 1
), cur AS ({CURRENT_LEDGER_SQL})
SELECT l.link, l.display_name AS legacy_label, c.display_name AS ledger_label,
       CASE WHEN c.url IS NULL THEN 'missing' WHEN l.display_name IS NOT DISTINCT FROM c.display_name THEN 'same' ELSE 'relabelled' END AS status
FROM legacy l LEFT JOIN cur c ON c.url = l.link
"""

LEDGER_RULE_FAILURES_SQL = """
SELECT * FROM (
  SELECT l.url, l.display_name, l.source, l.downloaded_at, l.filename, l.datasource,
    CASE WHEN l.url IS NULL THEN 'null_url'
         WHEN NOT starts_with(l.url, 'https') THEN 'not_https'
         WHEN l.downloaded_at IS NULL THEN 'null_time'
         WHEN l.filename IS NULL OR l.filename = '' OR contains(l.filename, '/') THEN 'bad_filename'
         WHEN l.datasource IS NULL OR l.datasource NOT IN (SELECT datasource FROM datasources) THEN 'unknown_datasource'
         WHEN l.source IS DISTINCT FROM 'inep' THEN 'bad_source' END AS reason
  FROM download_ledger l
) WHERE reason IS NOT NULL
"""

INCOMING_RULE_FAILURES_SQL = """
SELECT * FROM (
  SELECT url, display_name, source, downloaded_at, filename, datasource, member_pos,
    CASE WHEN url IS NULL OR downloaded_at IS NULL OR filename IS NULL THEN 'null_field'
         WHEN member_pos IS NULL OR member_pos < 0 THEN 'bad_member_pos'
         WHEN datasource IS NULL OR datasource NOT IN (SELECT datasource FROM datasources) THEN 'unknown_datasource'
         WHEN row_number() OVER (PARTITION BY url, display_name, source, downloaded_at, filename, datasource, member_pos) > 1
           THEN 'duplicate' END AS reason
  FROM ledger_incoming
) WHERE reason IS NOT NULL
"""


_WITH_CURRENT = CURRENT_MANIFEST_CTES_SQL + f", cur AS ({CURRENT_LEDGER_SQL})\n"

PENDING_LINKS_SQL = _WITH_CURRENT + """
SELECT * FROM manifest m WHERE NOT EXISTS (
  SELECT 1 FROM cur c WHERE c.url = m.url AND c.display_name IS NOT DISTINCT FROM m.display_name)
"""

SKIPPED_LINKS_SQL = _WITH_CURRENT + """
SELECT * FROM manifest m WHERE EXISTS (
  SELECT 1 FROM cur c WHERE c.url = m.url AND c.display_name IS NOT DISTINCT FROM m.display_name)
"""

RELABELLED_LINKS_SQL = _WITH_CURRENT + """
SELECT m.page_id, m.link_pos, m.url, m.display_name, c.display_name AS recorded_label, c.downloaded_at AS recorded_at
FROM manifest m JOIN cur c ON c.url = m.url WHERE c.display_name IS DISTINCT FROM m.display_name
"""

_WORK_ITEMS = """, work AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY datasource, page_id, link_pos) AS rn FROM manifest) WHERE rn = 1)
"""

PENDING_PER_DATASOURCE_SQL = _WITH_CURRENT + _WORK_ITEMS + """
, flagged AS (
  SELECT w.datasource, EXISTS (SELECT 1 FROM cur c WHERE c.url = w.url AND c.display_name IS NOT DISTINCT FROM w.display_name) AS skipped
  FROM work w)
SELECT d.datasource, coalesce(count(f.datasource), 0) AS n_links,
       coalesce(count(f.datasource) FILTER (WHERE NOT f.skipped), 0) AS n_pending,
       coalesce(count(f.datasource) FILTER (WHERE f.skipped), 0) AS n_skipped
FROM datasources d LEFT JOIN flagged f USING (datasource) GROUP BY d.datasource
"""

NEVER_INGESTED_SQL = _WITH_CURRENT + _WORK_ITEMS + """
, seen AS (SELECT url, min(fetched_at) AS first_seen FROM labelled WHERE url IS NOT NULL GROUP BY url)
SELECT w.url, w.display_name, w.datasource, s.first_seen FROM work w LEFT JOIN seen s USING (url)
WHERE w.url NOT IN (SELECT url FROM download_ledger)
"""
