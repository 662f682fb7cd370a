"""Jobs that land downloaded files in the raw layer and record them.

The payloads are the recorded successful downloads (newest per URL); the
bucket's current content is described by the object inventory. Objects are
written under a fresh folder in the shared checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline import config
from harvestline.operators import landing as LD
from harvestline.operators import responses as R
from harvestline.operators import staged as ST
from harvestline.plans.ledger import work_items
from harvestline.sources.ledger_store import append_ledger, read_ledger_rows
from harvestline.sources.tables import Tables

RUN_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def newest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL the newest successful download: response_id, url, datasource, body."""
    responses = Tables(spark, tables_dir).file_responses
    return R.newest_successful(responses).select("response_id", "url", "datasource", "body")


def land(
    spark: SparkSession,
    payloads: DataFrame,
    inventory: DataFrame,
    out_dir: str,
    on_exists: str = "error",
    raw_root: str | None = None,
) -> DataFrame:
    """Decide, write and report one run's objects; return the outcome rows as stored.

    ``payloads`` hold the downloads' bytes (``response_id, url, datasource,
    body``) or name the files they were staged in (``path, size, sha256``
    instead of ``body``), which may have any size.

    Writes the objects under ``raw_root`` (default ``<out_dir>/raw``), unreadable archives to
    ``<out_dir>/quarantine`` and the outcome rows to ``<out_dir>/outcomes``.
    A write that fails, or finds other bytes that appeared after the
    inventory was taken, turns the object's outcome into 'error' or 'conflict'.
    """
    steps = ST if "path" in payloads.columns else LD
    candidates = steps.candidate_objects(payloads)
    candidates.write.mode("errorifexists").parquet(f"{out_dir}/candidates")
    candidates = spark.read.parquet(f"{out_dir}/candidates")
    decided = LD.land_outcomes(candidates, inventory, on_exists)
    to_write = ("new",) if on_exists == "error" else ("new", "replaced")
    plan = decided.where(F.col("outcome").isin(*to_write)).select("response_id", "member_pos", "object_key", "size", "sha256")
    root = raw_root or f"{out_dir}/raw"
    written = steps.write_objects(payloads, plan, root, overwrite=on_exists == "overwrite")
    written.write.mode("errorifexists").parquet(f"{out_dir}/writes")
    writes = spark.read.parquet(f"{out_dir}/writes").select(
        "response_id", "member_pos", "written", "write_error"
    )
    joined = decided.join(
        writes, (decided["response_id"] == writes["response_id"]) & decided["member_pos"].eqNullSafe(writes["member_pos"]), "left"
    ).drop(writes["response_id"]).drop(writes["member_pos"])
    final = (
        F.when(F.col("written") == "failed", F.lit("error"))
        .when((F.col("written") == "conflict") & (F.col("outcome") == "new"), F.lit("conflict"))
        .when((F.col("written") == "identical") & F.col("outcome").isin("new", "replaced"), F.lit("identical"))
        .otherwise(F.col("outcome"))
    )
    outcomes = joined.select(*LD.CANDIDATE_COLUMNS, final.alias("outcome"), F.coalesce("write_error", "error").alias("detail"))
    outcomes.write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    stored.where(F.col("outcome") == "error").select("url", "response_id", "detail").write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    return stored


def land_fetched_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the newest successful downloads: first claimant of a key wins, existing keys are kept."""
    t = Tables(spark, tables_dir)
    stored = land(spark, newest_payloads(spark, tables_dir), t.object_inventory, config.run_folder(spark, "landing"))
    return stored.select("url", "member_pos", "filename", "object_key", "size", "sha256", "outcome")


def land_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land with overwrite semantics: last claimant wins, keys holding other bytes are replaced."""
    t = Tables(spark, tables_dir)
    out = config.run_folder(spark, "landing")
    stored = land(spark, newest_payloads(spark, tables_dir), t.object_inventory, out, on_exists="overwrite")
    readable = stored.where(F.col("error").isNull() | F.col("member_pos").isNotNull())
    return readable.select("url", "member_pos", "object_key", "size", "sha256", "outcome")


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object keys claimed by more than one candidate object of the run."""
    return LD.key_collisions(LD.candidate_objects(newest_payloads(spark, tables_dir)))


def record(spark: SparkSession, outcomes: DataFrame, items: DataFrame, ledger_path: str, run_ts: dt.datetime | None, complete_as: tuple[str, ...] = ("new", "identical")) -> DataFrame:
    """Append the ledger records of completely landed URLs; return the records appended."""
    records = LD.ledger_records(outcomes, items, run_ts, complete_as=complete_as)
    staged = f"{ledger_path}.records-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    records.write.mode("errorifexists").parquet(staged)
    appended = read_ledger_rows(spark, staged)
    append_ledger(appended, ledger_path)
    return appended


def record_landings(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Land the run's files, then record every URL whose kept files all landed."""
    t = Tables(spark, tables_dir)
    out = config.run_folder(spark, "landing")
    outcomes = land(spark, newest_payloads(spark, tables_dir), t.object_inventory, out)
    return record(spark, outcomes, work_items(spark, tables_dir), f"{out}/ledger", run_ts)


def stale_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded files whose bucket object holds other bytes than their URL now serves.

    For each current ledger member (url, filename) the newest successful
    download of the URL is unpacked as a run would land it (the first entry
    with that file name wins); the member is stale when the bucket holds its
    key with a known SHA-256 different from those bytes. A later run keeps
    such keys untouched under ``on_exists="error"``, so they need a refresh.
    """
    from harvestline.operators.common import pick_per_key
    from harvestline.operators.ledger import with_object_key
    from harvestline.plans.ledger import ledger_current_members

    t = Tables(spark, tables_dir)
    served = LD.candidate_objects(newest_payloads(spark, tables_dir)).where(F.col("error").isNull())
    served = pick_per_key(
        served.select("url", "filename", "member_pos", "sha256"), ["url", "filename"], order=["member_pos"], values=["sha256"], greatest=False
    )
    members = with_object_key(ledger_current_members(spark, tables_dir)).where(F.col("object_key").isNotNull())
    stored = t.object_inventory.select("object_key", F.col("sha256").alias("stored_sha256"), "last_modified")
    joined = members.select("url", "filename", "object_key").join(served, ["url", "filename"]).join(stored, "object_key")
    stale = joined.where(F.col("stored_sha256").isNotNull() & (F.col("stored_sha256") != F.col("sha256")))
    return stale.select(
        "url", "filename", "object_key", "stored_sha256", F.col("sha256").alias("served_sha256"), "last_modified"
    )
