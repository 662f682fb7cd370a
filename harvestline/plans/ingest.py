"""One ingestion run, end to end, as a chain of Spark jobs.

``ingest`` discovers the file links the listing snapshots offer now, drops
those the ledger already holds under the same label, fetches the rest in
parallel, unpacks archives, lands the data files byte for byte and appends
the ledger records of every URL that landed completely. Each side-effecting
step (fetch, land, record) is materialised once in the run folder and read
back, so no later action repeats a download or a write.

Order of effects: objects are written before their ledger records, so a
crash in between repeats harmless work on the next run and never records a
file that is not there.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.functions.paths import route_format
from harvestline.operators import discovery as D
from harvestline.operators import fetch as FT
from harvestline.operators import ledger as LG
from harvestline.plans.landing import land, record
from harvestline.plans.listing import run_discovery
from harvestline.schemas import OBJECT_INVENTORY
from harvestline.sources.ledger_store import read_ledger_rows
from harvestline.sources.transport import Transport

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ["url", "display_name", "datasource", "format", "status", "attempts", "n_files", "outcome", "detail"]
REPORT = "url string, display_name string, datasource string, format string, status int, attempts int, n_files bigint, outcome string, detail string"
LANDED_COLUMNS = ["url", "display_name", "datasource", "filename", "object_key", "size", "sha256"]


def ingest(
    spark: SparkSession,
    snapshots: DataFrame,
    ledger_path: str,
    raw_root: str,
    run_dir: str,
    transport: Transport,
    *,
    datasources: DataFrame | None = None,
    inventory: DataFrame | None = None,
    on_exists: str = "error",
    run_ts: dt.datetime | None = None,
    retries: int = 2,
    retry_delay: float = 30.0,
    parallelism: int | None = None,
) -> DataFrame:
    """Run one ingestion over ``snapshots``; return one outcome row per work item.

    Files of one datasource are downloaded one at a time, from at most
    ``parallelism`` datasources at once.

    Outcomes: 'skipped' (recorded under the same label), 'unsupported' (URL
    neither csv nor zip; not fetched), 'fetch_failed', 'landed' (recorded),
    'empty' (archive without data files; not recorded, so tried again next
    run) and 'not_landed' (an error, conflict or collision kept the URL from
    being recorded; ``detail`` says which).
    """
    if datasources is None:
        datasources = snapshots.select("datasource").distinct()
    manifest, _ = run_discovery(spark, snapshots, datasources, f"{run_dir}/discovery")
    report, _ = _ingest_links(
        spark, manifest, ledger_path, raw_root, run_dir, transport, inventory, on_exists, run_ts, retries, retry_delay, parallelism
    )
    return report


def ingest_datasources(
    spark: SparkSession,
    datasources: DataFrame,
    ledger_path: str,
    raw_root: str,
    run_dir: str,
    transport: Transport,
    *,
    inventory: DataFrame | None = None,
    on_exists: str = "error",
    run_ts: dt.datetime | None = None,
    retries: int = 2,
    retry_delay: float = 30.0,
    parallelism: int | None = None,
) -> DataFrame:
    """Run one ingestion that starts from the publishers: fetch their listing pages, then as ``ingest``.

    Returns one row per file of every URL that was recorded: ``url,
    display_name, datasource, filename, object_key, size, sha256``. Pages that
    could not be fetched are listed in ``<run_dir>/discovery/failed_pages``,
    the outcome of every link in ``<run_dir>/report``.
    """
    pages = FT.fetch_pages(D.listing_urls(datasources), transport, retries, retry_delay)
    # Every datasource has its own page, and a page is fetched once.
    numbered = pages.drop("page_id").withColumn("page_id", F.monotonically_increasing_id()).withColumn("snapshot_id", F.col("page_id"))
    numbered.write.mode("errorifexists").parquet(f"{run_dir}/pages")
    manifest, _ = run_discovery(spark, spark.read.parquet(f"{run_dir}/pages"), datasources, f"{run_dir}/discovery")
    _, landed = _ingest_links(
        spark, manifest, ledger_path, raw_root, run_dir, transport, inventory, on_exists, run_ts, retries, retry_delay, parallelism
    )
    return landed


def _ingest_links(
    spark: SparkSession, manifest: DataFrame, ledger_path: str, raw_root: str, run_dir: str, transport: Transport,
    inventory: DataFrame | None, on_exists: str, run_ts: dt.datetime | None, retries: int, retry_delay: float,
    parallelism: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Ingest the links of a manifest; return one outcome row per link and one row per file recorded."""
    work = D.first_link_per_url(manifest).select("url", "display_name", "datasource", "page_id", "link_pos")
    current = LG.current_rows(read_ledger_rows(spark, ledger_path))
    pending = LG.pending_links(work, current).withColumn("format", route_format(F.col("url")))
    skipped = LG.skipped_links(work, current)

    to_fetch = pending.where(F.col("format") != "unsupported").select("url", "datasource")
    staging = f"{run_dir}/staging"
    fetched = FT.fetch_files(to_fetch, staging, transport, retries, retry_delay, parallelism, queue="datasource")
    fetched.withColumn("response_id", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(f"{run_dir}/fetches")
    fetched = spark.read.parquet(f"{run_dir}/fetches")

    if inventory is None:
        inventory = spark.createDataFrame([], OBJECT_INVENTORY)
    staged = fetched.where(F.col("status").eqNullSafe(200)).select("response_id", "url", "datasource", "path", "size", "sha256")
    outcomes = land(spark, staged, inventory, f"{run_dir}/landing", on_exists, raw_root)
    complete_as = ("new", "identical", "replaced") if on_exists == "overwrite" else ("new", "identical")
    recorded = record(spark, outcomes, work, ledger_path, run_ts, complete_as)

    per_url = outcomes.groupBy("url").agg(
        F.count(F.col("filename")).alias("n_files"),
        F.bool_and(F.col("outcome").isin("new", "identical", "replaced")).alias("__ok"),
        F.concat_ws(",", F.array_sort(F.collect_set("outcome"))).alias("__kinds"),
    )
    done = recorded.select("url").distinct().withColumn("__recorded", F.lit(True))
    fetch_view = fetched.select("url", "status", "attempts", F.col("error").alias("__fetch_error"))
    report = (
        pending.join(fetch_view, "url", "left")
        .join(per_url, "url", "left")
        .join(done, "url", "left")
        .select(
            "url",
            "display_name",
            "datasource",
            "format",
            "status",
            "attempts",
            F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
            F.when(F.col("format") == "unsupported", F.lit("unsupported"))
            .when(~F.col("status").eqNullSafe(200), F.lit("fetch_failed"))
            .when(F.col("__recorded"), F.lit("landed"))
            .when(F.col("__kinds").isNull(), F.lit("empty"))
            .otherwise(F.lit("not_landed"))
            .alias("outcome"),
            F.coalesce("__fetch_error", "__kinds").alias("detail"),
        )
    )
    skipped_rows = skipped.select(
        "url",
        "display_name",
        "datasource",
        route_format(F.col("url")).alias("format"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("int").alias("attempts"),
        F.lit(0).cast("long").alias("n_files"),
        F.lit("skipped").alias("outcome"),
        F.lit(None).cast("string").alias("detail"),
    )
    report.unionByName(skipped_rows).write.mode("errorifexists").parquet(f"{run_dir}/report")
    result = spark.read.parquet(f"{run_dir}/report")
    for row in result.groupBy("outcome").count().collect():
        log.info("ingest %s: %d links", row["outcome"], row["count"])
    labelled = work.select("url", "display_name").join(done.select("url"), "url")
    landed = outcomes.join(labelled, "url").select(*LANDED_COLUMNS)
    landed.write.mode("errorifexists").parquet(f"{run_dir}/landed")
    return result.select(*OUTCOME_COLUMNS), spark.read.parquet(f"{run_dir}/landed")
