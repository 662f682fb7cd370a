"""Repairing what a run relies on: a lost download ledger, and objects lost from the bucket.

Both jobs work from the recorded downloads, so nothing is requested again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline import config
from harvestline.functions.members import is_data_member
from harvestline.functions.paths import DEFAULT_SOURCE, base_name, object_key, route_format
from harvestline.operators import archives as A
from harvestline.operators import discovery as D
from harvestline.operators import landing as LD
from harvestline.operators import responses as R
from harvestline.operators.common import checked_broadcast, pick_per_key
from harvestline.plans.landing import newest_payloads
from harvestline.plans.ledger import ledger_current_members
from harvestline.schemas import LEDGER_COLUMNS
from harvestline.sources.ledger_store import append_ledger, read_ledger_rows
from harvestline.sources.tables import Tables

log = logging.getLogger(__name__)


def labels_as_of(moments: DataFrame, listings: DataFrame) -> DataFrame:
    """``url, at, display_name``: the label each URL was last listed under at each moment, NULL if never before.

    ``moments`` has distinct ``url, at``; ``listings`` has ``url, fetched_at,
    snapshot_id, link_pos, display_name``. Of listings at one time the greatest
    snapshot and then the first link counts.

    A URL that every page lists is split by day: its newest listing of each day
    is found first, so that a moment is only compared with the listings of its
    own day and with one row for each earlier day.
    """
    day = lambda moment: F.date_trunc("day", moment)
    listing = F.struct("fetched_at", "snapshot_id", (-F.col("link_pos")).alias("order"), "display_name").alias("listing")
    known = listings.join(checked_broadcast(moments.select("url").distinct(), row_bytes=512), "url", "left_semi").select("url", day("fetched_at").alias("day"), listing)
    days = known.groupBy("url", "day").agg(F.max("listing").alias("last"))
    asked = moments.select("url", "at", day("at").alias("day"))
    same_day = asked.join(known, ["url", "day"]).where(F.col("listing.fetched_at") <= F.col("at")).groupBy("url", "at").agg(F.max("listing").alias("today"))
    earlier = (
        asked.select("url", F.col("day").alias("until")).distinct().join(days, "url").where("day < until")
        .groupBy("url", "until").agg(F.max("last").alias("before")).withColumnRenamed("until", "day")
    )
    found = asked.join(same_day, ["url", "at"], "left").join(earlier, ["url", "day"], "left")
    return found.select("url", "at", F.coalesce("today", "before").getField("display_name").alias("display_name"))


def rebuild_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new ledger from the bucket's content, so that the next run skips what is already there.

    A URL is recovered when the bucket holds exactly the bytes of all its
    files. Its records get the label that was listed when each object was
    written, so a file relabelled since then is downloaded again.
    """
    t = Tables(spark, tables_dir)
    landed = LD.land_outcomes(LD.candidate_objects(newest_payloads(spark, tables_dir)), t.object_inventory).checkpoint()
    whole = landed.groupBy("url").agg(F.bool_and(F.col("outcome") == "identical").alias("whole")).where("whole")
    written = t.object_inventory.select("object_key", F.col("last_modified").alias("at"))
    files = landed.join(whole.select("url"), "url", "left_semi").join(written, "object_key").select("url", "filename", "datasource", "at").checkpoint()

    saved = D.saved_pages(t.listing_snapshots)
    listings = D.build_manifest(saved, ("snapshot_id", "fetched_at"))
    labels = labels_as_of(files.select("url", "at").distinct(), listings)
    records = files.join(labels, ["url", "at"]).withColumn("source", F.lit(DEFAULT_SOURCE)).withColumnRenamed("at", "downloaded_at")
    path = f"{config.run_folder(spark, 'rebuilt')}/ledger"
    append_ledger(records.select(*LEDGER_COLUMNS), path)
    return read_ledger_rows(spark, path)


def file_index(payloads: DataFrame) -> DataFrame:
    """``url, response_id, member_pos, filename`` of every data file in ``payloads``; no archive entry is unpacked."""
    kind = route_format(F.col("url"))
    whole = payloads.where(kind == "csv").select("url", "response_id", F.lit(None).cast("int").alias("member_pos"), base_name(F.col("url")).alias("filename"))
    entries = A.list_members(payloads.where(kind == "zip")).where(is_data_member(F.col("member")))
    return whole.unionByName(entries.select("url", "response_id", "member_pos", base_name(F.col("member")).alias("filename")))


def restore_objects(spark: SparkSession, missing: DataFrame, payloads: DataFrame, out_dir: str) -> DataFrame:
    """Write the objects that ``missing`` names (``object_key, url, filename``) from ``payloads``, below ``<out_dir>/raw``.

    Returns ``object_key, url, member_pos, size, sha256``, one row per key; the
    last four are NULL where no download holds the file. Of several fitting
    files the first by URL and place in the archive is taken, and only those
    are unpacked.
    """
    index = file_index(payloads)
    fitting = missing.join(index, ["url", "filename"])
    chosen = pick_per_key(fitting.select("object_key", "url", "member_pos", "response_id"), ["object_key"], order=["url", "member_pos"], greatest=False).checkpoint()
    LD.write_objects(payloads, chosen.select("response_id", "member_pos", "object_key"), f"{out_dir}/raw").write.parquet(f"{out_dir}/writes")
    written = spark.read.parquet(f"{out_dir}/writes").where("written <> 'failed'").select("object_key", "written_size", "written_sha256")
    restored = chosen.join(written, "object_key").select("object_key", "url", "member_pos", F.col("written_size").alias("size"), F.col("written_sha256").alias("sha256"))
    missing.select("object_key").distinct().join(restored, "object_key", "left").write.parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    log.warning("%d recorded files are in no download; see %s/report", report.where("url is null").count(), out_dir)
    return report


def restore_missing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put back recorded files whose objects are gone from the bucket; ordinary runs would skip them for ever."""
    t = Tables(spark, tables_dir)
    key = object_key(F.lit(DEFAULT_SOURCE), F.col("datasource"), F.col("filename"))
    members = ledger_current_members(spark, tables_dir).withColumn("object_key", key).where("object_key is not null")
    missing = members.join(t.object_inventory.select("object_key"), "object_key", "left_anti").select("object_key", "url", "filename").checkpoint()
    urls = checked_broadcast(missing.select("url").distinct(), row_bytes=512)
    payloads = R.newest_successful(t.file_responses.join(urls, "url", "left_semi")).select("response_id", "url", "datasource", "body")
    return restore_objects(spark, missing, payloads, config.run_folder(spark, "restored"))
