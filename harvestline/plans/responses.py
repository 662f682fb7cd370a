"""Jobs over the recorded file downloads and the raw-layer inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestline.operators import inventory as INV
from harvestline.operators import redirects as RD
from harvestline.operators import responses as R
from harvestline.plans.ledger import ledger_current_members, stored_ledger
from harvestline.sources.tables import Tables


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).file_responses


def route_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed format of every requested URL: csv, zip or unsupported."""
    return R.url_formats(_responses(spark, tables_dir))


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, URLs and body bytes per datasource and HTTP status."""
    return R.response_status_summary(_responses(spark, tables_dir))


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: attempts, successes, first success, highest attempt and latest status."""
    return R.retry_outcomes(_responses(spark, tables_dir))


def failing_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs whose latest download failed, with the failure and failures since the last success."""
    return R.failing_urls(_responses(spark, tables_dir))


def host_request_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and time spent per publisher host and month, to cap parallel downloads."""
    return R.host_request_load(_responses(spark, tables_dir))


def fetch_error_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed downloads per datasource and kind of error, transport or HTTP."""
    return R.fetch_error_kinds(_responses(spark, tables_dir))


def approx_fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 download time of successful fetches per host."""
    return R.approx_fetch_latency_quantiles(_responses(spark, tables_dir))


def payload_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, MD5 and SHA-256 of every successful body, and whether Content-Length agrees."""
    return R.payload_checksums(_responses(spark, tables_dir))


def payload_type_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful downloads whose bytes contradict the routed format."""
    return R.payload_type_mismatch(_responses(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different URLs currently serving byte-identical files."""
    return R.duplicate_payloads(_responses(spark, tables_dir)).select("sha256", "size", "n_urls", "urls")


def csv_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful direct CSV download as one object named after the URL's last segment."""
    return R.csv_objects(_responses(spark, tables_dir))


def redirect_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each redirected URL's chain ends and after how many hops; loops flagged."""
    return RD.redirect_resolution(_responses(spark, tables_dir))


def redirect_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL on a redirect cycle with the members of its cycle."""
    return RD.redirect_loops(_responses(spark, tables_dir))


def ledger_inventory_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every current ledger member exists in the bucket under its key."""
    t = Tables(spark, tables_dir)
    rec = INV.reconcile(ledger_current_members(spark, tables_dir), t.object_inventory)
    return rec.select("url", "filename", "object_key", "status", "size")


def orphan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects under the data prefix that no ledger row accounts for."""
    return INV.orphan_objects(Tables(spark, tables_dir).object_inventory, stored_ledger(spark, tables_dir))


def cold_storage_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded files whose objects sit in archival storage classes."""
    t = Tables(spark, tables_dir)
    return INV.cold_storage_objects(INV.reconcile(ledger_current_members(spark, tables_dir), t.object_inventory))


def inventory_by_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes, missing checksums and latest write per datasource folder."""
    return INV.inventory_by_datasource(Tables(spark, tables_dir).object_inventory)


# --- reference SQL (DuckDB dialect) ---------------------------------------------

URL_FORMATS_SQL = """
SELECT DISTINCT url, CASE WHEN contains(url, '.csv') THEN 'csv' WHEN contains(url, '.zip') THEN 'zip' ELSE 'unsupported' END AS format
FROM file_responses
"""

STATUS_SUMMARY_SQL = """
SELECT datasource, status, count(*) AS n_responses, count(DISTINCT url) AS n_urls,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM file_responses GROUP BY datasource, status
"""

RETRY_OUTCOMES_SQL = """
SELECT url, count(*) AS n_requests, count(*) FILTER (WHERE status = 200) AS n_ok,
       min(requested_at) FILTER (WHERE status = 200) AS first_ok_at, max(attempt) AS max_attempt,
       max_by({'s': status}, (requested_at, response_id)).s AS last_status
FROM file_responses GROUP BY url
"""

FAILING_URLS_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rn FROM file_responses
), last_ok AS (
  SELECT url, max((requested_at, response_id)) AS k FROM file_responses WHERE status = 200 GROUP BY url
)
SELECT o.url, o.status AS last_status, o.error AS last_error, o.requested_at AS last_at,
       (SELECT count(*) FROM file_responses f LEFT JOIN last_ok l USING (url)
        WHERE f.url = o.url AND (l.k IS NULL OR (f.requested_at, f.response_id) > l.k)) AS n_failures
FROM ordered o WHERE o.rn = 1 AND o.status IS DISTINCT FROM 200
"""

HOST_LOAD_SQL = """
SELECT lower(split_part(split_part(url, '://', 2), '/', 1)) AS host,
       date_trunc('month', requested_at AT TIME ZONE 'UTC') AS month,
       count(*) AS n_requests, count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS n_failed,
       sum(elapsed_ms)::BIGINT AS total_elapsed_ms
FROM file_responses GROUP BY ALL
"""

ERROR_KINDS_SQL = """
SELECT datasource, trim(split_part(error, ':', 1)) AS kind, count(*) AS n_responses, count(DISTINCT url) AS n_urls,
       bool_and(status IS NULL) AS transport
FROM file_responses WHERE error IS NOT NULL GROUP BY ALL
"""

PAYLOAD_CHECKSUMS_SQL = """
SELECT response_id, url, octet_length(body)::BIGINT AS size, md5(body) AS md5, sha256(body) AS sha256,
       CASE WHEN content_length IS NULL THEN NULL ELSE content_length = octet_length(body) END AS content_length_ok
FROM file_responses WHERE status = 200 AND body IS NOT NULL
"""

PAYLOAD_TYPE_MISMATCH_SQL = r"""
WITH r AS (
  SELECT response_id, url, content_type,
         CASE WHEN contains(url, '.csv') THEN 'csv' WHEN contains(url, '.zip') THEN 'zip' ELSE 'unsupported' END AS format,
         CASE WHEN hex(body[1:4]) IN ('504B0304', '504B0506') THEN 'zip'
              WHEN regexp_matches(lower(ltrim(decode(body, 'replace'), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '^(<!doctype html|<html)') THEN 'html'
              ELSE 'other' END AS body_kind
  FROM file_responses WHERE status = 200 AND octet_length(body) > 0
)
SELECT response_id, url, format, body_kind, content_type FROM r
WHERE (format = 'zip' AND body_kind <> 'zip') OR (format = 'csv' AND body_kind <> 'other')
"""

NEWEST_BODY_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM file_responses WHERE status = 200 AND body IS NOT NULL) WHERE rn = 1
)
"""

DUPLICATE_PAYLOADS_SQL = NEWEST_BODY_SQL + """
SELECT sha256(body) AS sha256, any_value(octet_length(body))::BIGINT AS size, count(DISTINCT url) AS n_urls,
       list_sort(list_distinct(list(url))) AS urls
FROM newest GROUP BY sha256(body) HAVING count(DISTINCT url) >= 2
"""

CSV_OBJECTS_SQL = """
SELECT response_id, url, split_part(url, '/', -1) AS filename, octet_length(body)::BIGINT AS size, sha256(body) AS sha256
FROM file_responses WHERE status = 200 AND body IS NOT NULL AND contains(url, '.csv')
"""

_CURRENT_MEMBERS = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url, filename ORDER BY downloaded_at DESC NULLS LAST,
           display_name DESC NULLS LAST, datasource DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM download_ledger
  ) WHERE rn = 1
), rec AS (
  SELECT c.url, c.filename, 'bronze/' || c.source || '/' || c.datasource || '/' || c.filename AS object_key
  FROM cur c
), joined AS (
  SELECT r.url, r.filename, r.object_key,
         CASE WHEN r.object_key IS NULL THEN 'no_key' WHEN o.object_key IS NOT NULL THEN 'present' ELSE 'missing' END AS status,
         o.size, o.storage_class
  FROM rec r LEFT JOIN object_inventory o ON o.object_key = r.object_key
)
"""

RECONCILE_SQL = _CURRENT_MEMBERS + "SELECT url, filename, object_key, status, size FROM joined"

COLD_STORAGE_SQL = _CURRENT_MEMBERS + """
SELECT url, filename, object_key, storage_class FROM joined
WHERE status = 'present' AND storage_class NOT IN ('STANDARD', 'STANDARD_IA')
"""

ORPHANS_SQL = """
SELECT object_key, size, last_modified FROM object_inventory
WHERE starts_with(object_key, 'bronze/inep/') AND object_key NOT IN (
  SELECT 'bronze/' || source || '/' || datasource || '/' || filename FROM download_ledger
  WHERE source IS NOT NULL AND datasource IS NOT NULL AND filename IS NOT NULL)
"""

INVENTORY_PER_DATASOURCE_SQL = """
SELECT split_part(substr(object_key, 13), '/', 1) AS datasource, count(*) AS n_objects, sum(size)::BIGINT AS total_size,
       count(*) FILTER (WHERE sha256 IS NULL) AS n_without_sha256, max(last_modified) AS last_modified
FROM object_inventory WHERE starts_with(object_key, 'bronze/inep/') AND contains(substr(object_key, 13), '/')
GROUP BY 1
"""

REDIRECT_EDGES_SQL = """
WITH RECURSIVE edges AS (
  SELECT url, CASE WHEN contains(location, '://') THEN location
                   ELSE split_part(url, '://', 1) || '://' || split_part(split_part(url, '://', 2), '/', 1) || location END AS target
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rn
        FROM file_responses WHERE status IN (301, 302, 303, 307, 308) AND location IS NOT NULL) WHERE rn = 1
), walk AS (
  SELECT url AS start, target AS node, 1 AS hops, [url] AS seen, false AS looped FROM edges
  UNION ALL
  SELECT w.start, e.target, w.hops + 1, list_append(w.seen, w.node), list_contains(list_append(w.seen, w.node), e.target)
  FROM walk w JOIN edges e ON e.url = w.node WHERE NOT w.looped
), ends AS (
  SELECT start, node, hops, looped,
         NOT EXISTS (SELECT 1 FROM edges e WHERE e.url = node) AS terminal FROM walk
)
"""

REDIRECT_RESOLUTION_SQL = REDIRECT_EDGES_SQL + """
SELECT e.url,
       max(CASE WHEN n.terminal THEN n.node END) AS final_url,
       CAST(max(CASE WHEN n.terminal THEN n.hops END) AS INTEGER) AS hops,
       NOT bool_or(n.terminal) AS loop
FROM edges e JOIN ends n ON n.start = e.url GROUP BY e.url
"""

REDIRECT_CYCLES_SQL = REDIRECT_EDGES_SQL + """
, on_cycle AS (SELECT DISTINCT start AS url FROM walk WHERE node = start)
, cyc AS (
  SELECT c.url, list_sort(list_distinct(list(w.node))) AS members
  FROM on_cycle c JOIN walk w ON w.start = c.url GROUP BY c.url
)
SELECT url, CAST(len(members) AS INTEGER) AS cycle_len, members AS cycle_urls FROM cyc
"""
