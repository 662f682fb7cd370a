"""Where jobs put the tables they write when the caller gives no location.

Ready-made jobs (``harvestline.plans``) that must write something, such as a
ledger append or a stream's checkpoint, place it in a fresh folder under the
cluster's shared checkpoint directory (``spark.checkpoint.dir``). That folder
is visible to every executor, survives the loss of any one of them and is the
place the cluster operator has set aside for job state. A machine-local
temporary folder would not be.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs shared scratch space and none is configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session.

    Reads the directory set on the context (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting, in that order.
    """
    ctx_dir = None
    try:
        ctx_dir = spark.sparkContext.getCheckpointDir()
    except Exception:  # not available on Spark Connect sessions
        ctx_dir = None
    if ctx_dir:
        return ctx_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "harvestline writes run state and scratch tables there"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark)}/harvestline/{name}-{uuid.uuid4().hex[:12]}"
