"""Structured Streaming versions of the stateful steps.

Every query reads its input folder as a file stream with a fixed schema,
keeps its progress (and, for aggregations, its state) in a checkpoint folder,
and is started with ``trigger(availableNow=True)``: it processes what has
arrived, in as many micro-batches as the source limits allow, then stops. A
restart from the same checkpoint takes up exactly where the last committed
batch ended.

Sinks are ``foreachBatch`` functions that publish to a ``VersionedTable``
under the version numbered by the batch id, so a batch replayed after a
failure finds its version committed and publishes nothing. Small complete
results (one row per page, or per datasource and status) are published
whole; per-URL outputs publish only the batch's own rows as an increment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestline import schemas
from harvestline.operators import discovery as D
from harvestline.operators.common import checked_broadcast, pick_per_key
from harvestline.operators.ledger import CURRENT_ORDER
from harvestline.sources.ledger_store import VersionedTable

LATEST_SNAPSHOT = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("datasource", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

STATUS_COUNT = T.StructType(
    [
        T.StructField("datasource", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("n_responses", T.LongType()),
    ]
)

NEW_LINK = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("first_snapshot_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("datasource", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]
)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


# Increments a per-URL stream table collects before a batch rewrites it whole.
COMPACT_EVERY = 32


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream of its files, oldest first.

    A table stored as a single file is streamed from its folder with a file
    name filter, since file stream sources watch folders.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, name: str) -> None:
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _publish_complete(table: VersionedTable):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch, version=batch_id + 1)

    return sink


def latest_snapshots_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain each page's newest usable snapshot as snapshots arrive; return the table.

    A streaming aggregation keeps per page the greatest (fetched_at,
    snapshot_id) in the checkpoint's state store, so a late capture arriving
    after a newer one never replaces it. The state holds one row per page.
    """
    snaps = read_stream(spark, source, schemas.LISTING_SNAPSHOTS, max_files_per_trigger)
    usable = D.saved_pages(snaps, allow_empty=False)
    latest = usable.groupBy("page_id").agg(F.max(F.struct("fetched_at", "snapshot_id", "datasource")).alias("w"))
    out = latest.select("page_id", "w.snapshot_id", "w.datasource", "w.fetched_at")
    table = VersionedTable(spark, table_root)
    writer = out.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_publish_complete(table))
    _run(writer, "latest_snapshots")
    return table.read_rows(LATEST_SNAPSHOT)


def status_counts_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of responses per (datasource, status) as responses arrive; return the table."""
    responses = read_stream(spark, source, schemas.FILE_RESPONSES, max_files_per_trigger)
    counts = responses.select("datasource", "status").groupBy("datasource", "status").agg(F.count(F.lit(1)).alias("n_responses"))
    table = VersionedTable(spark, table_root)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_publish_complete(table))
    _run(writer, "status_counts")
    return table.read_rows(STATUS_COUNT)


def ledger_current_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current ledger row per URL as records arrive, in any order; return the table.

    The state store keeps the greatest row per URL by the current-row order,
    so an older record arriving late never wins. Each batch emits only the
    URLs it touched (update mode) and publishes just those rows as the
    batch's increment: a trigger costs in proportion to the batch, not to the
    whole table. Readers take each URL's row from its latest increment
    (``read_current_ledger``).
    """
    rows = read_stream(spark, source, schemas.LEDGER, max_files_per_trigger)
    order = list(CURRENT_ORDER)
    values = [c for c in schemas.LEDGER_COLUMNS if c != "url"]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in values])
    latest = rows.groupBy("url").agg(F.max(packed).alias("w")).select("url", *[F.col(f"w.{c}").alias(c) for c in values])

    table = VersionedTable(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*schemas.LEDGER_COLUMNS, F.lit(batch_id).cast("long").alias("batch"))
        if table.increments_since_full() >= COMPACT_EVERY:
            # Every so often the batch writes the whole current table instead.
            whole = _latest_per_url(table.read_all(_LEDGER_UPDATES).unionByName(rows))
            table.publish(whole, version=batch_id + 1, full=True)
        else:
            table.publish(rows, version=batch_id + 1)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    _run(writer, "ledger_current")
    return read_current_ledger(spark, table_root)


_LEDGER_UPDATES = T.StructType(schemas.LEDGER.fields + [T.StructField("batch", T.LongType())])


def _latest_per_url(updates: DataFrame) -> DataFrame:
    values = [c for c in schemas.LEDGER_COLUMNS if c != "url"] + ["batch"]
    return pick_per_key(updates, ["url"], order=["batch"], values=values).select(*_LEDGER_UPDATES.fieldNames())


def read_current_ledger(spark: SparkSession, table_root: str) -> DataFrame:
    """The table ``ledger_current_stream`` maintains: per URL, its row from the latest batch."""
    updates = VersionedTable(spark, table_root).read_all(_LEDGER_UPDATES)
    return _latest_per_url(updates).select(*schemas.LEDGER_COLUMNS)


def new_links_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each file URL once, the first time an arriving usable snapshot offers it.

    Within a batch the first sighting is the least (snapshot_id, link_pos);
    URLs already emitted are dropped with an anti-join against the output
    table. Each batch publishes its rows as an increment under its batch id,
    so a replayed batch adds nothing.
    """
    snaps = read_stream(spark, source, schemas.LISTING_SNAPSHOTS, max_files_per_trigger)
    table = VersionedTable(spark, out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in table.versions():
            return
        pages = D.saved_pages(batch, allow_empty=False)
        links = D.build_manifest(pages)
        first = pick_per_key(
            links.select("url", "snapshot_id", "link_pos", "page_id", "datasource", "display_name"),
            ["url"],
            order=["snapshot_id", "link_pos"],
            values=["snapshot_id", "page_id", "datasource", "display_name"],
            greatest=False,
        )
        emitted = table.read_all(NEW_LINK)
        fresh = first.join(emitted.select("url"), "url", "left_anti").select(
            "url", F.col("snapshot_id").alias("first_snapshot_id"), "page_id", "datasource", "display_name"
        )
        if table.increments_since_full() >= COMPACT_EVERY:
            # Every so often the batch writes everything emitted so far instead.
            table.publish(emitted.unionByName(fresh), version=batch_id + 1, full=True)
        else:
            table.publish(fresh, version=batch_id + 1)

    writer = snaps.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    _run(writer, "new_links")
    return table.read_all(NEW_LINK)


def ingest_stream(
    spark: SparkSession,
    source: str,
    ledger_path: str,
    raw_root: str,
    work_root: str,
    checkpoint: str,
    transport,
    max_files_per_trigger: int | None = None,
    **ingest_options,
) -> DataFrame:
    """Run ``ingest`` on every micro-batch of arriving listing snapshots; return all batch reports.

    The ledger is one part of the state: links a previous batch recorded are
    skipped, so only new links are fetched. The other part is the newest capture
    of every page so far. A capture that arrives late, after a newer one of its
    page was taken in, is ignored, so an old label never comes back.

    A batch whose report is already complete is not run again after a restart;
    a batch interrupted halfway is rerun in a fresh attempt folder, and landing
    identical bytes again is harmless. Each attempt stores the whole page state,
    which counts once its report is complete. Before the first batch the result
    is empty.
    """
    from harvestline.plans.ingest import REPORT, ingest

    snaps = read_stream(spark, source, schemas.LISTING_SNAPSHOTS, max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def finished() -> dict[int, str]:
        """The attempt folder of every batch whose report is complete."""
        pattern = jvm.org.apache.hadoop.fs.Path(f"{work_root}/batch=*/*/report/_SUCCESS")
        found = pattern.getFileSystem(conf).globStatus(pattern) or []
        attempts = [f.getPath().getParent().getParent() for f in found]
        return {int(a.getParent().getName().removeprefix("batch=")): a.toString() for a in attempts}

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = finished()
        if batch_id in done:
            return
        attempt = f"{work_root}/batch={batch_id}/attempt-{uuid.uuid4().hex[:8]}"
        pages = batch.select("page_id", "fetched_at", "snapshot_id")
        if done:
            pages = pages.unionByName(spark.read.schema(_PAGE_STATE).parquet(f"{done[max(done)]}/pages"))
        pick_per_key(pages, ["page_id"], order=["fetched_at", "snapshot_id"], values=["fetched_at", "snapshot_id"]).write.parquet(f"{attempt}/pages")
        newest = checked_broadcast(spark.read.schema(_PAGE_STATE).parquet(f"{attempt}/pages").select("snapshot_id"), row_bytes=16)
        ingest(spark, batch.join(newest, "snapshot_id", "left_semi"), ledger_path, raw_root, attempt, transport, **ingest_options)

    writer = snaps.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    _run(writer, "ingest")
    if not finished():
        return spark.createDataFrame([], f"{REPORT}, batch int")
    return spark.read.parquet(f"{work_root}/batch=*/*/report")


_PAGE_STATE = "page_id bigint, fetched_at timestamp, snapshot_id bigint"
