"""Streaming jobs over the input tables: each table is read as a file stream.

Each job gets its own checkpoint and output folder under the shared
checkpoint directory, runs everything available, stops, and returns the
table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestline import config
from harvestline.plans.listing import SAVED_ANCHORS_SQL
from harvestline.sources.tables import table_path
from harvestline.streaming import jobs as J


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = config.run_folder(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_latest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest usable snapshot per page, kept current as snapshots stream in."""
    table, ckpt = _folders(spark, "stream-latest-snapshots")
    return J.latest_snapshots_stream(spark, table_path(tables_dir, "listing_snapshots"), table, ckpt)


def stream_new_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file URL emitted once, the first time an arriving snapshot offers it."""
    table, ckpt = _folders(spark, "stream-new-links")
    return J.new_links_stream(spark, table_path(tables_dir, "listing_snapshots"), table, ckpt)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running response counts per datasource and status as responses stream in."""
    table, ckpt = _folders(spark, "stream-status-counts")
    return J.status_counts_stream(spark, table_path(tables_dir, "file_responses"), table, ckpt)


def stream_ledger_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ledger row per URL, kept current as records stream in."""
    table, ckpt = _folders(spark, "stream-ledger-current")
    return J.ledger_current_stream(spark, table_path(tables_dir, "download_ledger"), table, ckpt)


# --- reference SQL (DuckDB dialect): the final state each stream must reach ------

FIRST_OFFER_PER_URL_SQL = SAVED_ANCHORS_SQL + """
SELECT url, first_snapshot_id, page_id, datasource, display_name FROM (
  SELECT l.url, l.snapshot_id AS first_snapshot_id, l.page_id, l.datasource, l.display_name,
         row_number() OVER (PARTITION BY l.url ORDER BY l.snapshot_id, l.link_pos) AS rn
  FROM labelled l JOIN listing_snapshots s USING (snapshot_id)
  WHERE l.url IS NOT NULL AND length(s.html) > 0
) WHERE rn = 1
"""

RESPONSE_COUNTS_SQL = """
SELECT datasource, status, count(*) AS n_responses FROM file_responses GROUP BY datasource, status
"""
