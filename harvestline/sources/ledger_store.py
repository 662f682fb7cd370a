"""Storage of the download ledger as Parquet.

Two layouts are supported:

* a plain Parquet folder, which runs append to (``append_ledger``) and the
  current view is computed from (``read_ledger``);
* a versioned table (``VersionedTable``): every rewrite (compaction, merge)
  goes to a new folder that becomes visible only once its commit marker is
  created, after Spark has finished writing it, so readers always see one
  whole version, never a mix of two.

Folder listing and the writer lock go through Hadoop's FileSystem API, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from harvestline.operators.ledger import conform, current_rows
from harvestline.schemas import LEDGER


def empty_ledger(spark: SparkSession) -> DataFrame:
    """An empty DataFrame with the ledger schema."""
    return spark.createDataFrame([], LEDGER)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(err))


def read_ledger_rows(spark: SparkSession, path: str) -> DataFrame:
    """All stored ledger rows at ``path`` with the fixed schema.

    Only a missing path reads as an empty ledger; any other failure (a corrupt
    file, a permission error) propagates, so a broken ledger never makes a run
    re-download everything.
    """
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_ledger(spark)
        raise


def read_ledger(spark: SparkSession, path: str, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """The ledger's current rows at ``path``: the latest record per ``keys``."""
    return current_rows(read_ledger_rows(spark, path), keys)


def append_ledger(records: DataFrame, path: str) -> None:
    """Append records (projected to the six columns) to the ledger, creating it on first use."""
    conform(records).write.mode("append").parquet(path)


# --- versioned tables ---------------------------------------------------------


class WriterBusy(RuntimeError):
    """Another writer holds the table's lock."""


class VersionedTable:
    """A Parquet table whose rewrites publish whole new versions.

    Every write goes to a fresh attempt folder, ``<root>/v00000003-<token>/``,
    and becomes version 3 only when its commit marker
    ``<root>/_commits/00000003-<token>`` is created. Readers see committed
    versions only, so they never read a half-written one, and nothing is ever
    overwritten or deleted: an attempt that failed before its commit is simply
    never read. A writer creates ``<root>/_writer.lock`` exclusively first, so
    two writers never race. A writer removes only its own lock; a lock left by
    a writer that died is reported with its age and must be removed by the
    operator.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root_path = self._Path(self.root)
        self._fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _commit_marks(self) -> dict[int, tuple[str, bool]]:
        """Committed version number -> (attempt folder name, whether it is a full version)."""
        folder = f"{self.root}/_commits"
        if not self._exists(folder):
            return {}
        found: dict[int, tuple[str, bool]] = {}
        for status in self._fs.listStatus(self._Path(folder)):
            number, _, rest = status.getPath().getName().partition("-")
            token, _, kind = rest.partition("-")
            if number.isdigit() and token:
                found.setdefault(int(number), (f"v{number}-{token}", kind == "full"))
        return found

    def _commits(self) -> dict[int, str]:
        """Committed version number -> attempt folder name."""
        return {v: folder for v, (folder, _) in self._commit_marks().items()}

    def increments_since_full(self) -> int:
        """Committed increments after the latest full version."""
        marks = self._commit_marks()
        fulls = [v for v, (_, full) in marks.items() if full]
        last = max(fulls, default=0)
        return sum(1 for v, (_, full) in marks.items() if v > last and not full)

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        return sorted(self._commits())

    def committed_paths(self) -> list[str]:
        """Folders of all committed versions, oldest first."""
        commits = self._commits()
        return [f"{self.root}/{commits[v]}" for v in sorted(commits)]

    def current_path(self) -> str | None:
        paths = self.committed_paths()
        return paths[-1] if paths else None

    def read(self) -> DataFrame:
        path = self.current_path()
        return empty_ledger(self.spark) if path is None else read_ledger_rows(self.spark, path)

    def read_rows(self, schema) -> DataFrame:
        """The current version with the given schema (empty when there is none)."""
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_all(self, schema) -> DataFrame:
        """For tables whose versions are increments: the latest full version
        (see ``publish(full=True)``) and every increment committed after it."""
        marks = self._commit_marks()
        last_full = max((v for v, (_, full) in marks.items() if full), default=0)
        paths = [f"{self.root}/{marks[v][0]}" for v in sorted(marks) if v >= last_full]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def _lock(self):
        lock = self._Path(f"{self.root}/_writer.lock")
        self._fs.mkdirs(self._Path(self.root))
        if not self._fs.createNewFile(lock):
            age = time.time() - self._fs.getFileStatus(lock).getModificationTime() / 1000.0
            raise WriterBusy(
                f"another writer holds {self.root}/_writer.lock (taken {age / 60:.0f} minutes ago); "
                "remove it only if that writer is known to have stopped"
            )
        try:
            yield
        finally:
            self._fs.delete(lock, False)

    def publish(self, rows: DataFrame, version: int | None = None, full: bool = False) -> str:
        """Write ``rows`` as a new version and return its folder.

        ``rows`` may be computed from the current version: the new version is a
        different folder, so the input is never overwritten while it is read.
        With an explicit ``version`` (a stream's batch number, say) a version
        that is already committed is left as it is, so replaying the same batch
        publishes nothing twice. For tables kept as increments, ``full=True``
        marks a version that holds everything up to it, so ``read_all`` can
        skip the increments before it.
        """
        with self._lock():
            commits = self._commits()
            if version is None:
                version = max(commits, default=0) + 1
            elif version in commits:
                return f"{self.root}/{commits[version]}"
            token = uuid.uuid4().hex[:12]
            folder = f"v{version:08d}-{token}"
            rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
            self._fs.mkdirs(self._Path(f"{self.root}/_commits"))
            mark = f"{version:08d}-{token}" + ("-full" if full else "")
            self._fs.createNewFile(self._Path(f"{self.root}/_commits/{mark}"))
            return f"{self.root}/{folder}"
