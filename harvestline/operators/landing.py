"""Landing downloaded files in the raw layer and recording them in the ledger.

The flow is metadata first, bytes last:

1. ``candidate_objects`` lists what a run would land: a direct CSV whole, an
   archive as its kept data entries, each with its key, size and SHA-256
   (entries are hashed inside the Python stage, their bytes stay there).
2. ``land_outcomes`` decides per object, with joins and grouped aggregates:
   which claimant of a shared key wins and whether the bucket already holds
   the same bytes.
3. ``write_objects`` writes only the objects that must be written, straight
   from the payload to storage on the executors: temporary name, rename,
   then a re-read to verify size and digest. A retried or speculative task
   finds identical bytes already in place and reports success.
4. ``ledger_records`` records a URL only when every kept file of it landed.
"""

from __future__ import annotations

import datetime as dt
import io
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestline.functions.paths import DEFAULT_SOURCE, base_name, object_key, route_format
from harvestline.functions.members import is_data_member
from harvestline.operators import archives as A
from harvestline.operators.common import checked_broadcast, rank_in_groups
from harvestline.schemas import arrow_schema
from harvestline.sources import storage

CANDIDATE_COLUMNS = ["url", "response_id", "datasource", "member_pos", "filename", "object_key", "size", "sha256", "error"]

WRITE_RESULT = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("member_pos", T.IntegerType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("written", T.StringType()),
        T.StructField("written_size", T.LongType()),
        T.StructField("written_sha256", T.StringType()),
        T.StructField("write_error", T.StringType()),
    ]
)


def candidate_objects(payloads: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Objects the given payloads yield: ``url, response_id, datasource, member_pos,
    filename, object_key, size, sha256, error``.

    ``payloads`` holds one successful response per URL (``response_id, url,
    datasource, body``). CSV URLs give the body whole (``member_pos`` NULL);
    ZIP URLs give their kept data entries; an unreadable archive gives one row
    with ``error`` set and NULL entry fields. Unsupported URLs give nothing.
    """
    fmt = route_format(F.col("url"))
    csv = payloads.where(fmt == "csv").select(
        "url",
        "response_id",
        "datasource",
        F.lit(None).cast("int").alias("member_pos"),
        base_name(F.col("url")).alias("filename"),
        F.length("body").cast("long").alias("size"),
        F.sha2("body", 256).alias("sha256"),
        F.lit(None).cast("string").alias("error"),
    )
    zips = payloads.where(fmt == "zip").select("response_id", "url", "datasource", "body")
    # One pass over the archive bodies: every entry is inflated and hashed in
    # Python, then kept or dropped by name in Spark. Choosing the kept entries
    # first would need the bodies joined to a table of positions, a shuffle of
    # the largest column whenever that table is too big to broadcast.
    digests = A.member_digests(zips, keys=("response_id", "url", "datasource"))
    unreadable = F.col("member_pos").isNull()
    members = digests.where(unreadable | is_data_member(F.col("member"))).select(
        "url",
        "response_id",
        "datasource",
        "member_pos",
        F.when(~unreadable, base_name(F.col("member"))).alias("filename"),
        "size",
        "sha256",
        "error",
    )
    rows = csv.unionByName(members)
    key = F.when(F.col("filename").isNotNull(), object_key(F.lit(source), F.col("datasource"), F.col("filename")))
    return rows.withColumn("object_key", key).select(*CANDIDATE_COLUMNS)


def land_outcomes(candidates: DataFrame, inventory: DataFrame, on_exists: str = "error") -> DataFrame:
    """Outcome per candidate object.

    Unreadable archives and entries that fail to inflate get 'error'. Among
    objects sharing a key the first by (url, member_pos) wins under
    ``on_exists="error"`` and the last under ``"overwrite"``; the others get
    'collision'. A winner gets 'identical' when the bucket holds its key with
    the same SHA-256; otherwise, when the key exists, 'conflict' (left
    untouched) under "error" or 'replaced' under "overwrite"; else 'new'.

    The winner of each key comes from a grouped min/max, computed partially
    before the shuffle, so a key claimed by many objects is not ranked in one task.
    """
    if on_exists not in ("error", "overwrite"):
        raise ValueError("on_exists must be 'error' or 'overwrite'")
    ok = candidates.where(F.col("error").isNull())
    pick = F.min if on_exists == "error" else F.max
    winners = ok.groupBy("object_key").agg(pick(F.struct("url", "member_pos")).alias("__win"))
    existing = inventory.select(F.col("object_key").alias("__key"), F.col("sha256").alias("__have_sha"), F.lit(True).alias("__have"))
    judged = (
        candidates.join(winners, "object_key", "left")
        .join(existing, F.col("object_key") == F.col("__key"), "left")
    )
    is_winner = F.struct("url", "member_pos").eqNullSafe(F.col("__win"))
    exists_other = "conflict" if on_exists == "error" else "replaced"
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(~is_winner, F.lit("collision"))
        .when(F.col("__have") & F.col("__have_sha").eqNullSafe(F.col("sha256")), F.lit("identical"))
        .when(F.col("__have").isNotNull(), F.lit(exists_other))
        .otherwise(F.lit("new"))
    )
    return judged.select(*CANDIDATE_COLUMNS, outcome.alias("outcome"))


def key_collisions(candidates: DataFrame) -> DataFrame:
    """Every claimant of an object key claimed more than once, ranked by (url, member_pos).

    A key such as a read-me that every archive carries can gather a large
    share of all objects, so the ranking is split across tasks.
    """
    ok = candidates.where(F.col("error").isNull())
    claims = ok.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_claims"),
        (F.countDistinct("sha256") == 1).alias("same_bytes"),
    )
    shared = ok.join(claims.where(F.col("n_claims") > 1), "object_key")
    ranked = rank_in_groups(shared, ["object_key"], [F.col("url").asc(), F.col("member_pos").asc_nulls_first()])
    return ranked.select("object_key", "url", "member_pos", "n_claims", "rank", "same_bytes")


# --- writing ------------------------------------------------------------------


def _existing_digest(filesystem, path: str) -> str | None:
    from pyarrow import fs as pafs

    info = filesystem.get_file_info(path)
    if info.type != pafs.FileType.File:
        return None
    with filesystem.open_input_stream(path) as fh:
        return A.stream_digest(fh)[1]


def put_object(
    filesystem, path: str, source: Callable[[], BinaryIO], overwrite: bool, want: tuple[int, str] | None = None
) -> tuple[str, int | None, str | None, str | None]:
    """Copy what ``source`` opens to ``path`` through a temporary name; return (written, size, sha256, error).

    ``want`` is the size and SHA-256 that the bytes must have; without it they are read once more to find out.
    """
    if want is None:
        with source() as data:
            want = A.stream_digest(data)
    size, digest = want
    have = _existing_digest(filesystem, path)
    if have == digest:
        return "identical", size, digest, None
    if have is not None and not overwrite:
        return "conflict", None, have, None
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.part"
    try:
        with source() as data, filesystem.open_output_stream(tmp) as out:
            for chunk in A.chunks(data):
                out.write(chunk)
        got = _existing_digest(filesystem, tmp)
        if got == digest:
            filesystem.move(tmp, path)
            return "written", size, got, None
    except Exception:
        _discard(filesystem, tmp)
        raise
    _discard(filesystem, tmp)
    return "failed", None, got, "verification failed: stored bytes differ"


def _discard(filesystem, tmp: str) -> None:
    """Remove the temporary file of a failed write, if it was made at all."""
    from pyarrow import fs as pafs

    if filesystem.get_file_info(tmp).type == pafs.FileType.File:
        filesystem.delete_file(tmp)


def _writer(root: str, overwrite: bool):
    arrow = arrow_schema(WRITE_RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = storage.filesystem(root)
        for batch in batches:
            ids = batch.column("response_id").to_pylist()
            bodies = batch.column("body")
            targets = batch.column("targets").to_pylist()
            out = {name: [] for name in arrow.names}
            for i in range(batch.num_rows):
                body = bodies[i].as_py()
                wanted = targets[i] or []
                archive = None
                for target in wanted:
                    pos, key = target["member_pos"], target["object_key"]
                    try:
                        if pos is None:
                            source = partial(io.BytesIO, body)
                        else:
                            if archive is None:
                                archive = A.open_archive(io.BytesIO(body))
                            source = partial(archive.open, archive.infolist()[pos])
                        result = put_object(filesystem, f"{base}/{key}", source, overwrite)
                    except Exception as err:
                        result = ("failed", None, None, f"{type(err).__name__}: {err}")
                    for name, v in zip(arrow.names, (ids[i], pos, key) + result):
                        out[name].append(v)
                if archive is not None:
                    archive.close()
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return run


def write_objects(payloads: DataFrame, plan: DataFrame, root: str, overwrite: bool = False) -> DataFrame:
    """Write the planned objects under ``root`` (any filesystem pyarrow can open).

    ``plan`` has ``response_id, member_pos, object_key`` per object to write
    (``member_pos`` NULL for a whole body). Each payload is read once; its
    objects are written by the task that holds it. Returns one row per object:
    ``written`` is 'written', 'identical' (already there), 'conflict' (other
    bytes there and not overwriting) or 'failed'.
    """
    targets = plan.groupBy("response_id").agg(
        F.collect_list(F.struct("member_pos", "object_key")).alias("targets")
    )
    # One row per payload with objects to write; broadcast after a size check
    # so the bodies are matched where they are read.
    work = payloads.select("response_id", "body").join(checked_broadcast(targets, row_bytes=1024), "response_id")
    return work.mapInArrow(_writer(root, overwrite), WRITE_RESULT)


def ledger_records(
    landed: DataFrame,
    work_items: DataFrame,
    run_ts: dt.datetime | None,
    source: str = DEFAULT_SOURCE,
    complete_as: tuple[str, ...] = ("new", "identical"),
) -> DataFrame:
    """Ledger rows for URLs whose every kept file has an outcome in ``complete_as``.

    Runs that overwrite objects add 'replaced' to it.

    Labels and datasources come from the run's work items (one per URL); a URL
    with any error, conflict or collision row, or absent from the work items,
    gets no record. ``run_ts`` stamps every row (current time when None).
    """
    per_url = landed.groupBy("url").agg(F.bool_and(F.col("outcome").isin(*complete_as)).alias("__all_ok"))
    complete = per_url.where(F.col("__all_ok")).select("url")
    items = work_items.select("url", "display_name", F.col("datasource").alias("__item_ds"))
    stamp = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    rows = landed.join(complete, "url", "left_semi").join(items, "url")
    return rows.select(
        "url",
        "display_name",
        F.lit(source).alias("source"),
        stamp.alias("downloaded_at"),
        "filename",
        F.col("__item_ds").alias("datasource"),
    )
