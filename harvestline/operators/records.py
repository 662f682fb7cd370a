"""Records of delimited text files, read in parallel whatever the files' size.

Fields are parted by ``;`` and may be enclosed in double quotes, inside which
separators and line ends are text and a doubled quote stands for one. A line end
therefore only ends a record outside quotes, and nobody can tell from the
middle of a file which is the case. Files are cut into chunks after line ends;
each chunk is read for both possibilities, inside and outside quotes, and the
right one follows by chaining the chunks' results from the front of the file.
Records that span chunks are put together from their pieces.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.functions.members import DATA_EXTENSIONS
from harvestline.functions.paths import route_format
from harvestline.operators import archives as A
from harvestline.operators.common import checked_broadcast, spread

CHUNK_BYTES = 4 << 20
FILE = ["response_id", "url", "member_pos"]
_KEYS = "response_id bigint, url string, member_pos int"
_KEY_FIELDS = [("response_id", pa.int64()), ("url", pa.string()), ("member_pos", pa.int32())]
_BLANK = (b"\n", b"\r\n")
_CLOSED = re.compile(rb'(?:[^"]|"")*+"')
_CLOSED_TEXT = re.compile(r'(?:[^"]|"")*+"')


def holds_records(data: BinaryIO) -> bool:
    """Whether a file is neither an archive nor an HTML page, from its first bytes."""
    start = data.read(64)
    if start[:4] in (b"PK\x03\x04", b"PK\x05\x06"):
        return False
    while start and not start.lstrip():
        start = data.read(64)
    start = (start.lstrip() + data.read(64)).lower()
    return not start.startswith((b"<!doctype html", b"<html"))


def inside_after(line: bytes, inside: bool) -> bool:
    """Whether a line's end lies inside quotes, given whether its start does."""
    if b'"' not in line:
        return inside
    at = 0
    while True:
        if not inside and line[at:at + 1] == b'"':
            inside, at = True, at + 1
        if inside:
            closed = _CLOSED.match(line, at)
            if closed is None:
                return True
            inside, at = False, closed.end()
        at = line.find(b";", at) + 1
        if not at:
            return False


def fields(record: bytes) -> list[str]:
    """The fields of one record; a quote that is never closed reaches to the record's end."""
    text = record.removesuffix(b"\n").removesuffix(b"\r" if record.endswith(b"\r\n") else b"").decode("latin-1")
    if '"' not in text:
        return text.split(";")
    found, at = [], 0
    while True:
        value, end = "", at
        if text[at:at + 1] == '"':
            closed = _CLOSED_TEXT.match(text, at + 1)
            end = closed.end() if closed else len(text)
            value = text[at + 1:end - 1 if closed else end].replace('""', '"')
        stop = text.find(";", end)
        found.append(value + text[end:stop if stop >= 0 else len(text)])
        if stop < 0:
            return found
        at = stop + 1


def records_in(chunk: bytes, inside: bool) -> Iterator[tuple[bytes, bool, bool]]:
    """The pieces of records in a chunk: bytes, whether the record begins here and whether it ends here."""
    held, begins = [], not inside
    for line in io.BytesIO(chunk):
        if not held and begins and line in _BLANK:
            continue
        inside = inside_after(line, inside)
        held.append(line)
        if not inside:
            yield b"".join(held), begins, True
            held, begins = [], True
    if held:
        yield b"".join(held), begins, False


def file_chunks(payloads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The data files of ``payloads`` (``response_id, url, body``) in chunks: ``FILE + (chunk, data, error)``.

    Direct downloads are one file, archives one per data entry. Files that hold
    no records, and those that cannot be read to their end, have a row with ``error``.
    """
    arrow = pa.schema([*_KEY_FIELDS, ("chunk", pa.int64()), ("data", pa.binary()), ("error", pa.string())])

    def files(url: str, kind: str, body: bytes) -> Iterator[tuple[int | None, Callable[[], BinaryIO]]]:
        if kind == "csv":
            yield None, partial(io.BytesIO, body)
            return
        archive = A.open_archive(io.BytesIO(body))
        for at, entry in enumerate(archive.infolist()):
            if entry.filename.rsplit(".", 1)[-1].lower() in DATA_EXTENSIONS:
                yield at, partial(archive.open, entry)

    def cut(opened: Callable[[], BinaryIO]) -> Iterator[tuple[int | None, bytes | None, str | None]]:
        try:
            with opened() as data:
                if not holds_records(data):
                    yield None, None, "not a text file of records"
                    return
            with opened() as data:
                n = 0
                while chunk := data.read(chunk_bytes) + data.readline():
                    yield n, chunk, None
                    n += 1
            if not n:
                yield None, None, "empty file"
        except Exception as err:
            yield None, None, f"{type(err).__name__}: {err}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                key, url, kind, body = (batch.column(c)[i].as_py() for c in ("response_id", "url", "kind", "body"))
                try:
                    for pos, opened in files(url, kind, body):
                        for n, chunk, error in cut(opened):
                            yield pa.RecordBatch.from_pylist(
                                [{"response_id": key, "url": url, "member_pos": pos, "chunk": n, "data": chunk, "error": error}], schema=arrow
                            )
                except Exception as err:
                    yield pa.RecordBatch.from_pylist([{"response_id": key, "url": url, "error": f"{type(err).__name__}: {err}"}], schema=arrow)

    routed = payloads.select("response_id", "url", route_format(F.col("url")).alias("kind"), "body").where("kind <> 'unsupported'")
    return spread(routed).mapInArrow(run, f"{_KEYS}, chunk bigint, data binary, error string")


def chunk_starts(chunks: DataFrame) -> DataFrame:
    """``FILE + (chunk, inside, before)``: whether each chunk starts inside quotes, and how many records begin before it."""
    states = "out_inside boolean, out_records bigint, in_inside boolean, in_records bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {"out": ([], []), "in": ([], [])}
            for data in batch.column("data"):
                for name, (ends, counts) in made.items():
                    ended, begun = name == "in", 0
                    for _, begins, ends_here in records_in(data.as_py(), name == "in"):
                        begun, ended = begun + begins, not ends_here
                    ends.append(ended)
                    counts.append(begun)
            columns = [pa.array(ends_or_counts) for pair in made.values() for ends_or_counts in pair]
            names = ["out_inside", "out_records", "in_inside", "in_records"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in [*FILE, "chunk"]), *columns], [*FILE, "chunk", *names])

    def chain(file: pa.Table) -> pa.Table:
        inside, before, rows = False, 0, []
        for row in file.sort_by("chunk").to_pylist():  # a few numbers for every chunk of the file
            rows.append({c: row[c] for c in [*FILE, "chunk"]} | {"inside": inside, "before": before})
            name = "in" if inside else "out"
            inside, before = row[f"{name}_inside"], before + row[f"{name}_records"]
        return pa.Table.from_pylist(rows, schema=pa.schema([*_KEY_FIELDS, ("chunk", pa.int64()), ("inside", pa.bool_()), ("before", pa.int64())]))

    summed = chunks.select(*FILE, "chunk", "data").mapInArrow(read, f"{_KEYS}, chunk bigint, {states}")
    return summed.groupBy(*FILE).applyInArrow(chain, f"{_KEYS}, chunk bigint, inside boolean, before bigint")


def read_records(chunks: DataFrame) -> DataFrame:
    """``FILE + (record, values)``: all records of the files in ``chunks``, numbered from 0 per file, blank lines left out."""
    pieces = f"{_KEYS}, record bigint, chunk bigint, piece binary, values array<string>"
    arrow = pa.schema([*_KEY_FIELDS, ("record", pa.int64()), ("chunk", pa.int64()), ("piece", pa.binary()), ("values", pa.list_(pa.string()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                number, rows = row["before"] - 1, []
                for data, begins, ends in records_in(row["data"], row["inside"]):
                    number += begins
                    whole = begins and ends
                    rows.append((number, None if whole else data, fields(data) if whole else None))
                numbers, parts, values = zip(*rows) if rows else ((), (), ())
                same = [pa.array([row[c]] * len(rows), t) for c, t in _KEY_FIELDS]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(numbers, pa.int64()), pa.array([row["chunk"]] * len(rows), pa.int64()), pa.array(parts, pa.binary()),
                     pa.array(values, pa.list_(pa.string()))], schema=arrow,
                )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fields(b"".join(p["piece"] for p in record)) for record in batch.column("pieces").to_pylist()]
            kept = [*FILE, "record"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(values, pa.list_(pa.string()))], [*kept, "values"])

    starts = checked_broadcast(chunk_starts(chunks), row_bytes=512, hashed=True).withColumnRenamed("member_pos", "pos").drop("url")
    same = (chunks["response_id"] == starts["response_id"]) & chunks["member_pos"].eqNullSafe(starts["pos"]) & (chunks["chunk"] == starts["chunk"])
    placed = chunks.join(starts, same).select(*[chunks[c] for c in [*FILE, "chunk", "data"]], "inside", "before")
    found = placed.mapInArrow(split, pieces).checkpoint()
    broken = found.where("piece is not null").groupBy(*FILE, "record").agg(F.sort_array(F.collect_list(F.struct("chunk", "piece"))).alias("pieces"))
    stitched = broken.mapInArrow(joined, f"{_KEYS}, record bigint, values array<string>")
    return found.where("piece is null").select(*FILE, "record", "values").unionByName(stitched)
