"""The contents of the landed files as tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline import config
from harvestline.operators import records as RC
from harvestline.operators.common import checked_broadcast
from harvestline.plans.landing import newest_payloads

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["url", "member_pos", "record_pos", "names", "values"]


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _write_by_fit(records: DataFrame, path: str) -> None:
    """Write ``records`` partitioned by ``fits``, with a file open for either value, so that tasks need not sort their rows by it."""
    conf = records.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "2")
    try:
        records.write.partitionBy("fits").parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def load_records(spark: SparkSession, payloads: DataFrame, out_dir: str, chunk_bytes: int = RC.CHUNK_BYTES) -> DataFrame:
    """Read all data files of ``payloads`` into one table of records under ``out_dir``.

    The first record of a file names its fields. Later records go to
    ``records``: those with as many fields to the part ``fits=true``, which is
    returned, the others to ``fits=false``, to be looked at. ``skipped_files``
    lists the files that give no records, with the reason.
    """
    RC.file_chunks(payloads, chunk_bytes).write.parquet(f"{out_dir}/chunks")
    chunks = spark.read.parquet(f"{out_dir}/chunks")
    unread = chunks.where("error is not null").select(*RC.FILE, "error").checkpoint()
    bad = unread.select(F.col("response_id").alias("bad"), F.col("member_pos").alias("bad_pos")).distinct()
    same = (F.col("response_id") == F.col("bad")) & (F.col("member_pos").eqNullSafe(F.col("bad_pos")))
    RC.read_records(chunks.where("error is null").join(bad, same, "left_anti")).write.parquet(f"{out_dir}/parsed")

    parsed = spark.read.parquet(f"{out_dir}/parsed")
    headers = checked_broadcast(
        parsed.where("record = 0").select(F.col("response_id").alias("of"), F.col("member_pos").alias("of_pos"), F.col("values").alias("names")), row_bytes=4096, hashed=True
    )
    same = (F.col("response_id") == F.col("of")) & (F.col("member_pos").eqNullSafe(F.col("of_pos")))
    named = parsed.where("record > 0").join(headers.where(F.size("names") >= 2), same).withColumn("record_pos", F.col("record") - 1)
    fits = F.size("values") == F.size("names")
    _write_by_fit(named.withColumn("fits", fits).select(*RECORD_COLUMNS, "fits"), f"{out_dir}/records")
    narrow = parsed.where((F.col("record") == 0) & (F.size("values") < 2)).select(*RC.FILE, F.lit("a header of one field").alias("error"))
    unread.unionByName(narrow).write.parquet(f"{out_dir}/skipped_files")
    for row in spark.read.parquet(f"{out_dir}/skipped_files").groupBy("error").count().collect():
        log.info("%d files without records: %s", row["count"], row["error"])
    stored = spark.read.schema("url string, member_pos int, record_pos bigint, names array<string>, values array<string>, fits boolean")
    return stored.parquet(f"{out_dir}/records").where("fits").select(*RECORD_COLUMNS)


def load_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every data file that the newest downloads hold, with their field names."""
    return load_records(spark, newest_payloads(spark, tables_dir), config.run_folder(spark, "data-files"))
