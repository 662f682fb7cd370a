"""Fetching listing pages and data files on the executors.

Both operators are ``mapInArrow`` stages over a table of URLs. A task fetches
its rows one after another through a ``Transport``, so the number of partitions
caps the number of concurrent requests (``parallelism``); with ``queue`` all
rows of one publisher's datasource share a task, and so no two of its files are
requested at once. A failed fetch is tried again ``retries`` times, at least
``retry_delay`` seconds apart; it waits at the back of the task's queue while
other rows go on. Only transient failures are retried (transport errors,
408/425/429 and 5xx): a 404 or 206 will not change on the next attempt.

File bodies stream to shared staging under a name derived from the URL,
through a temporary name and a rename, so a retried or speculative task leaves
one complete file. A receipt beside it records the finished download. A task
that runs again takes over every file that still matches its receipt and
requests only the others.
"""

from __future__ import annotations

import datetime as dt
import dataclasses
import io
import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestline.operators.archives import stream_digest
from harvestline.schemas import arrow_schema
from harvestline.sources import storage
from harvestline.sources.transport import Response, Transport, url_digest

FILE_FIELDS = [
    ("status", T.IntegerType()),
    ("final_url", T.StringType()),
    ("path", T.StringType()),
    ("size", T.LongType()),
    ("sha256", T.StringType()),
    ("attempts", T.IntegerType()),
    ("error", T.StringType()),
]

PAGE_FIELDS = [
    ("status", T.IntegerType()),
    ("html", T.StringType()),
    ("error", T.StringType()),
    ("attempts", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
]


def _spread_urls(urls: DataFrame, parallelism: int | None) -> DataFrame:
    """Spread the URL rows over ``parallelism`` tasks (default: one per core).

    A URL row is a few bytes but its download may take minutes, so the
    partitioning cannot be left to size-based coalescing; the count of
    partitions is also the cap on concurrent requests to the publishers.
    """
    n = parallelism or urls.sparkSession.sparkContext.defaultParallelism
    return urls.repartition(n)


def _schema(df: DataFrame, fields) -> T.StructType:
    kept = [f for f in df.schema.fields if f.name not in {n for n, _ in fields}]
    return T.StructType(kept + [T.StructField(n, t, True) for n, t in fields])


def transient(status: int | None) -> bool:
    """Failures worth retrying: transport errors, timeouts, throttling and server errors."""
    return status is None or status in (408, 425, 429) or status >= 500


def _in_turn(rows: list[dict], fetch: Callable[[dict], Response], retries: int, retry_delay: float) -> Iterator[tuple[dict, Response, int]]:
    """Fetch rows one at a time; yield each with its last answer and the number of attempts."""
    waiting = deque((0.0, row, 1) for row in rows)
    while waiting:
        due, row, attempt = waiting.popleft()
        time.sleep(max(0.0, due - time.monotonic()))
        result = fetch(row)
        if result.status == 200 or not transient(result.status) or attempt > retries:
            yield row, result, attempt
        else:
            waiting.append((time.monotonic() + retry_delay, row, attempt + 1))


def _finished(filesystem, body: str, receipt: str) -> Response | None:
    """The answer that an earlier attempt of this task stored, if the staged file still matches it."""
    from pyarrow import fs as pafs

    if any(f.type != pafs.FileType.File for f in filesystem.get_file_info([body, receipt])):
        return None
    with filesystem.open_input_stream(receipt) as fh:
        answer = Response(**json.loads(fh.read().decode("utf-8")))
    with filesystem.open_input_stream(body) as fh:
        return answer if stream_digest(fh) == (answer.size, answer.sha256) else None


def _download(filesystem, base: str, url: str, transport: Transport) -> Response:
    """One attempt to stage ``url``; only a complete file gets its final name and a receipt."""
    name = f"{base}/{url_digest(url)}"
    done = _finished(filesystem, f"{name}.body", f"{name}.json")
    if done is not None:
        return done
    tmp = f"{base}/.{url_digest(url)}.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(tmp) as sink:
        result = transport(url, sink)
    if result.status != 200:
        filesystem.delete_file(tmp)
        return result
    filesystem.move(tmp, f"{name}.body")
    with filesystem.open_output_stream(f"{tmp}.json") as out:
        out.write(json.dumps(dataclasses.asdict(result)).encode("utf-8"))
    filesystem.move(f"{tmp}.json", f"{name}.json")
    return result


def _file_fetcher(schema: T.StructType, staging: str, transport: Transport, retries: int, retry_delay: float):
    arrow = arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = storage.filesystem(staging)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            fetched = _in_turn(batch.to_pylist(), lambda row: _download(filesystem, base, row["url"], transport), retries, retry_delay)
            for row, result, attempts in fetched:
                ok = result.status == 200
                row.update(
                    status=result.status,
                    final_url=result.final_url,
                    path=f"{staging.rstrip('/')}/{url_digest(row['url'])}.body" if ok else None,
                    size=result.size if ok else None,
                    sha256=result.sha256 if ok else None,
                    attempts=attempts,
                    error=result.error,
                )
                yield pa.RecordBatch.from_pylist([{n: row.get(n) for n in names}], schema=arrow)

    return run


def _queued(links: DataFrame, queue: str, parallelism: int | None) -> DataFrame:
    """``links`` with all rows of one ``queue`` value in one task, and up to ``parallelism`` tasks (default: one per value)."""
    numbers = links.select(F.col(queue).alias("__queue")).distinct().withColumn("__number", F.row_number().over(Window.orderBy("__queue")) - 1)
    numbers = numbers.checkpoint() if links.sparkSession.sparkContext.getCheckpointDir() else numbers.cache()
    placed = links.join(F.broadcast(numbers), F.col(queue).eqNullSafe(F.col("__queue")))
    tasks = min(max(numbers.count(), 1), parallelism or (1 << 31) - 1)
    return placed.repartitionById(tasks, (F.col("__number") % tasks).cast("int")).drop("__queue", "__number")


def fetch_files(
    links: DataFrame,
    staging: str,
    transport: Transport,
    retries: int = 2,
    retry_delay: float = 30.0,
    parallelism: int | None = None,
    queue: str | None = None,
) -> DataFrame:
    """GET each ``url`` as bytes into ``staging``: adds status, final_url, path, size, sha256, attempts, error.

    ``queue`` names a column, such as the datasource, whose equal values are
    downloaded one after the other. At most ``parallelism`` files are requested
    at once (default: one per core, or one per value of ``queue``).

    ``path`` names the staged body (NULL unless status is 200). Select only
    the columns later steps need before calling: they travel through Python.
    """
    schema = _schema(links, FILE_FIELDS)
    spread = _queued(links, queue, parallelism) if queue else _spread_urls(links, parallelism)
    return spread.mapInArrow(_file_fetcher(schema, staging, transport, retries, retry_delay), schema)


def _page_fetcher(schema: T.StructType, transport: Transport, retries: int, retry_delay: float):
    arrow = arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def fetch(row: dict) -> Response:
        held = io.BytesIO()
        result = transport(row["url"], held)
        row["html"] = _decoded(held.getvalue(), result.charset) if result.status == 200 else None
        return result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, result, attempts in _in_turn(batch.to_pylist(), fetch, retries, retry_delay):
                row.update(status=result.status, error=result.error, attempts=attempts, fetched_at=dt.datetime.now(dt.timezone.utc))
                yield pa.RecordBatch.from_pylist([{n: row.get(n) for n in names}], schema=arrow)

    return run


def _decoded(body: bytes, charset: str | None) -> str:
    """The page's text in the encoding its response declared: ISO-8859-1 if none, as HTTP has it, UTF-8 if its name is unknown."""
    try:
        return body.decode(charset or "iso-8859-1", errors="replace")
    except LookupError:
        return body.decode(errors="replace")


def fetch_pages(
    urls: DataFrame, transport: Transport, retries: int = 2, retry_delay: float = 30.0, parallelism: int | None = None
) -> DataFrame:
    """GET each listing ``url`` as text: adds status, html (only for 200), error, attempts, fetched_at."""
    schema = _schema(urls, PAGE_FIELDS)
    return _spread_urls(urls, parallelism).mapInArrow(_page_fetcher(schema, transport, retries, retry_delay), schema)
