"""The raw-layer bucket's inventory against the ledger.

Object keys are joined exactly (case and spaces matter). Both sides are
reduced to their key columns before the join, so the shuffle carries keys
and sizes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.functions.paths import DEFAULT_SOURCE, RAW_PREFIX, object_key

# Folder of the landed data files: one subfolder per datasource.
DATA_PREFIX = f"{RAW_PREFIX}{DEFAULT_SOURCE}/"
READY_CLASSES = ("STANDARD", "STANDARD_IA")


def reconcile(current_members: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each current (url, filename) with its key and whether the object is 'present', 'missing' or has 'no_key'."""
    rows = current_members.select(
        "url", "filename", object_key(F.col("source"), F.col("datasource"), F.col("filename")).alias("object_key")
    )
    objects = inventory.select(F.col("object_key").alias("__key"), F.col("size").alias("__size"), "storage_class")
    joined = rows.join(objects, rows["object_key"] == objects["__key"], "left")
    status = (
        F.when(F.col("object_key").isNull(), F.lit("no_key"))
        .when(F.col("__key").isNotNull(), F.lit("present"))
        .otherwise(F.lit("missing"))
    )
    return joined.select("url", "filename", "object_key", status.alias("status"), F.col("__size").alias("size"), "storage_class")


def orphan_objects(inventory: DataFrame, ledger: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Objects under the data prefix that no ledger row (superseded ones included) names."""
    keys = ledger.select(object_key(F.col("source"), F.col("datasource"), F.col("filename")).alias("object_key"))
    keys = keys.where(F.col("object_key").isNotNull()).distinct()
    objects = inventory.where(F.col("object_key").startswith(prefix))
    return objects.join(keys, "object_key", "left_anti").select("object_key", "size", "last_modified")


def cold_storage_objects(reconciled: DataFrame) -> DataFrame:
    """Present objects whose storage class needs a restore before reading."""
    cold = (F.col("status") == "present") & ~F.col("storage_class").isin(*READY_CLASSES)
    return reconciled.where(cold).select("url", "filename", "object_key", "storage_class")


def inventory_by_datasource(inventory: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Objects, bytes, missing checksums and latest write per datasource folder."""
    rest = F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30)
    rows = inventory.where(F.col("object_key").startswith(prefix) & (F.instr(rest, "/") > 0))
    return rows.groupBy(F.substring_index(rest, "/", 1).alias("datasource")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("size").cast("long").alias("total_size"),
        F.count(F.when(F.col("sha256").isNull(), 1)).alias("n_without_sha256"),
        F.max("last_modified").alias("last_modified"),
    )
