"""Landing downloads from the files they were staged in, whatever their size.

A staged body is never a column's value. Rows name its file; the tasks open it
there, read an archive's directory, and then only the entries that will land.
The entries of one archive are rows of their own, so a large archive is shared
among tasks, and bytes pass through in pieces of a few MB.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.functions.members import is_data_member
from harvestline.functions.paths import DEFAULT_SOURCE, base_name, object_key, route_format
from harvestline.operators import archives as A
from harvestline.operators.common import materialize
from harvestline.operators.landing import CANDIDATE_COLUMNS, WRITE_RESULT, put_object
from harvestline.schemas import arrow_schema
from harvestline.sources import storage

FILE_COLUMNS = ["response_id", "url", "datasource", "path"]
# Larger entries are read by a task of their own, smaller ones with their neighbours in the archive.
ALONE_BYTES = 64 << 20
NEIGHBOURS = 64

_LISTED = "response_id bigint, url string, datasource string, path string, member_pos int, member string, size bigint, error string"
_HASHED = _LISTED + ", sha256 string"


def open_staged(location: str) -> io.BufferedReader:
    """A seekable stream over a staged file."""
    filesystem, path = storage.filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


class OpenArchive:
    """The archive that was asked for last, kept open while a task reads its entries in turn."""

    def __init__(self) -> None:
        self.path: str | None = None
        self.archive: zipfile.ZipFile | None = None

    def __call__(self, path: str) -> zipfile.ZipFile:
        if self.path != path:
            self.close()
            self.archive, self.path = A.open_archive(open_staged(path)), path
        return self.archive

    def close(self) -> None:
        if self.archive is not None:
            stream = self.archive.fp
            self.archive.close()
            stream.close()
        self.archive = self.path = None


def _error(err: Exception) -> str:
    return f"{type(err).__name__}: {err}"


def _rows(rows: list[dict], arrow: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=arrow)


def staged_members(files: DataFrame) -> DataFrame:
    """Entries of staged archives: ``FILE_COLUMNS + (member_pos, member, size, error)``, one error row if unreadable."""
    arrow = pa.schema([("response_id", pa.int64()), ("url", pa.string()), ("datasource", pa.string()), ("path", pa.string()),
                       ("member_pos", pa.int32()), ("member", pa.string()), ("size", pa.int64()), ("error", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenArchive()
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    entries = [row | {"member_pos": i, "member": e.filename, "size": e.file_size} for i, e in enumerate(opened(row["path"]).infolist())]
                except Exception as err:
                    entries = [row | {"error": _error(err)}]
                yield _rows(entries, arrow)
        opened.close()

    return files.select(*FILE_COLUMNS).repartition(_tasks(files)).mapInArrow(run, _LISTED)


def _tasks(df: DataFrame) -> int:
    """Rows that stand for many bytes are spread over a few tasks per core, whatever the rows' own size."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def _shared_out(entries: DataFrame) -> DataFrame:
    """Entries placed so that large ones have a task of their own and small neighbours are read together."""
    group: Column = F.when(F.col("size") >= ALONE_BYTES, F.col("member_pos")).otherwise(-1 - F.floor(F.col("member_pos") / NEIGHBOURS))
    return entries.repartition(_tasks(entries), F.col("path"), group).sortWithinPartitions("path", "member_pos")


def _hashed(entries: DataFrame) -> DataFrame:
    arrow = pa.schema([("response_id", pa.int64()), ("url", pa.string()), ("datasource", pa.string()), ("path", pa.string()), ("member_pos", pa.int32()),
                       ("member", pa.string()), ("size", pa.int64()), ("error", pa.string()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenArchive()
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    archive = opened(row["path"])
                    with archive.open(archive.infolist()[row["member_pos"]]) as data:
                        row["size"], row["sha256"] = A.stream_digest(data)
                except Exception as err:
                    row["error"] = _error(err)
                yield _rows([row], arrow)
        opened.close()

    return _shared_out(entries).mapInArrow(run, _HASHED)


def candidate_objects(files: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Objects that staged downloads yield, in the columns of ``landing.candidate_objects``.

    ``files`` has ``FILE_COLUMNS`` and the ``size`` and ``sha256`` of each file,
    one row per URL. Only data files are unpacked. An archive with a damaged
    data file gives one error row and nothing else, as one that cannot be read:
    a release lands whole or not at all.
    """
    kind = route_format(F.col("url"))
    whole = files.where(kind == "csv").select(
        "url", "response_id", "datasource", F.lit(None).cast("int").alias("member_pos"), base_name(F.col("url")).alias("filename"),
        "size", "sha256", F.lit(None).cast("string").alias("error"),
    )
    listed = staged_members(files.where(kind == "zip"))
    unreadable = listed.where("error is not null").withColumn("sha256", F.lit(None).cast("string"))
    entries = _hashed(listed.where(F.col("error").isNull() & is_data_member(F.col("member")))).unionByName(unreadable)
    # An archive may have any number of entries; the first error is found by a grouped minimum, not by gathering them.
    entries = entries.select("url", "response_id", "datasource", "member_pos", base_name(F.col("member")).alias("filename"), "size", "sha256", "error")
    entries = materialize(entries)
    failed = entries.where("error is not null").groupBy("response_id").agg(
        F.min(F.struct("member_pos", "url", "datasource", "error")).alias("first")
    )
    errors = failed.select(
        "first.url", "response_id", "first.datasource", F.lit(None).cast("int").alias("member_pos"), F.lit(None).cast("string").alias("filename"),
        F.lit(None).cast("bigint").alias("size"), F.lit(None).cast("string").alias("sha256"), "first.error",
    )
    rows = whole.unionByName(entries.join(failed.select("response_id"), "response_id", "left_anti")).unionByName(errors)
    key = F.when(F.col("filename").isNotNull(), object_key(F.lit(source), F.col("datasource"), F.col("filename")))
    return rows.withColumn("object_key", key).select(*CANDIDATE_COLUMNS)


def write_objects(files: DataFrame, plan: DataFrame, root: str, overwrite: bool = False) -> DataFrame:
    """Write the planned objects under ``root``; one row per object, as ``landing.write_objects`` returns.

    ``plan`` has ``response_id, member_pos, object_key, size, sha256``; the
    last two are what the written bytes must have.
    """
    arrow = arrow_schema(WRITE_RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = storage.filesystem(root)
        opened = OpenArchive()
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    if row["member_pos"] is None:
                        source = partial(open_staged, row["path"])
                    else:
                        archive = opened(row["path"])
                        source = partial(archive.open, archive.infolist()[row["member_pos"]])
                    result = put_object(filesystem, f"{base}/{row['object_key']}", source, overwrite, (row["size"], row["sha256"]))
                except Exception as err:
                    result = ("failed", None, None, _error(err))
                values = (row["response_id"], row["member_pos"], row["object_key"], *result)
                yield _rows([dict(zip(arrow.names, values))], arrow)
        opened.close()

    work = plan.join(files.select("response_id", "path"), "response_id")
    return _shared_out(work).select("response_id", "path", "member_pos", "object_key", "size", "sha256").mapInArrow(run, WRITE_RESULT)
