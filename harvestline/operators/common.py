"""Reusable relational building blocks.

"Latest row per key" appears everywhere in this project (current ledger row,
newest snapshot, newest response). It is written as a grouped ``max`` over a
struct whose leading fields are the ordering columns, not as a ranked window:
the aggregate is computed partially on each map task before the shuffle, so a
hot key (one URL holding a third of all rows) reaches the reducer as one row
per map task instead of as a single enormous window partition.

Struct ordering compares fields left to right; a NULL field sorts lowest, and
strings compare by UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None = None,
    *,
    greatest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the greatest (or least) by ``order``, NULL lowest.

    ``values`` are the columns carried from the chosen row (default: all other
    columns). Remaining ties are broken by the value columns themselves, so the
    result is deterministic.
    """
    keys = list(keys)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in values]
    agg = F.max if greatest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("__pick"))
    return picked.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in values])


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy stage at least one partition per core.

    Regex extraction over whole pages and ZIP reading in Python cost far more
    per byte than moving the bytes, so when the input arrives in fewer
    partitions than the cluster has cores (a small table in one file), the
    rows are spread round-robin first. Large inputs already have more splits
    than cores and pass through untouched, with no shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def rank_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """Add ``name``: each row's 1-based position within its ``keys`` group by ``order``.

    A ranking window would hand a whole group to one task; here a group that
    holds a third of all rows is still split. Rows are range-partitioned on
    (keys, order), so a large group spans consecutive partitions; each
    partition ranks its own rows, and the counts of the group's rows in
    earlier partitions (one small row per partition and group) give the
    offset. ``order`` must order the rows of a group totally (add a unique
    column to break ties): rows equal in every sort column cannot be split.
    Keys compare NULL-safely.
    """
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order_cols).withColumn(
        "__part", F.spark_partition_id()
    )
    within = Window.partitionBy("__part", *keys).orderBy(*order_cols)
    # Range bounds are sampled, so both branches below must see the same partitioned rows.
    local = materialize(ranged.withColumn("__local", F.row_number().over(within)))
    counts = local.groupBy("__part", *keys).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    cond = local["__part"] == offsets["__part"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[k])
    joined = local.join(offsets, cond, "inner").select(local["*"], offsets["__offset"])
    ranked = joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
    return ranked.drop("__part", "__local", "__offset")


# Largest side broadcast after a size check: it is collected on the driver and
# copied to every executor, so it stays well below their memory.
BROADCAST_LIMIT_BYTES = 128 << 20


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: a checkpoint in the shared
    checkpoint folder when one is set (it survives lost executors), else a cache.

    Nothing reads the shuffle files behind a checkpoint again, so Spark is told
    to remove them at once. A job of many steps then needs disk for its
    checkpoints and one step's shuffles, not for those of all steps.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        return df.cache()
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for queries made after it
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def checked_broadcast(df: DataFrame, row_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES, hashed: bool = False) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under ``limit_bytes``.

    Used for the key side of joins that filter a wide table (response
    bodies, page html) by a narrow set of keys. The side is computed once and
    counted; rows times ``row_bytes`` bounds its size. Under the limit the
    wide side is filtered where it is read and never shuffled; beyond it the
    join stays a sort-merge join, which scales with both sides. With
    ``hashed`` each task then holds its part of the keys in a hash table
    instead, and the wide rows stream past without being sorted in memory.
    """
    fixed = materialize(df)
    if fixed.count() * row_bytes <= limit_bytes:
        return F.broadcast(fixed)
    return fixed.hint("shuffle_hash") if hashed else fixed
