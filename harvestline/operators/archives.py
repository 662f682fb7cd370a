"""ZIP archives: list entries, decompress them and profile their contents.

Reading a ZIP needs a codec Spark lacks, so the two byte-level steps run as
``mapInArrow`` over Arrow batches of ``(keys..., body)`` with the standard
library's ``zipfile``; everything after them is built-in DataFrame work on
the narrow entry rows. Callers select and filter before these steps:
Catalyst cannot push either through a Python stage.

Listing sends only each archive's central directory to Python, cut from
the body in the JVM, so it stays cheap for large archives. Decompression
reads each body once; callers keep data entries by name afterwards, or pass
the positions to inflate so the others are skipped.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestline.functions.members import (
    extension,
    is_data_member,
    is_data_member_contains,
    is_folder,
    unsafe_reason,
    zip_signature_ok,
)
from harvestline.functions.paths import base_name, route_format
from harvestline.operators.common import checked_broadcast, spread
from harvestline.schemas import arrow_schema

# Decompressed size above which an entry's bytes cannot be a column's value: a
# Spark row holds less than 2 GiB, of which 1 MiB is left to the other columns.
MAX_MEMBER_BYTES = (1 << 31) - (1 << 20)

# Bytes of an entry held at once while it is hashed or written.
CHUNK_BYTES = 8 << 20

# Rows of decompressed output gathered before a batch is handed back to Spark.
OUTPUT_BATCH_BYTES = 64 << 20


def _out_schema(df: DataFrame, keys: Sequence[str], extra: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    return T.StructType(fields + [T.StructField(n, t, True) for n, t in extra])


_LIST_FIELDS = [("member_pos", T.IntegerType()), ("member", T.StringType()), ("size", T.LongType()), ("error", T.StringType())]
_EXPLODE_FIELDS = [
    ("member_pos", T.IntegerType()),
    ("member", T.StringType()),
    ("content", T.BinaryType()),
    ("error", T.StringType()),
]


_DIGEST_FIELDS = [
    ("member_pos", T.IntegerType()),
    ("member", T.StringType()),
    ("size", T.LongType()),
    ("sha256", T.StringType()),
    ("error", T.StringType()),
]


def _error_text(err: BaseException) -> str:
    return f"{type(err).__name__}: {err}"


_LOCAL_HEADER = b"PK\x03\x04"
_LOCAL_HEADER_BYTES = 30
_MAX_HEADER = _LOCAL_HEADER_BYTES + 2 * 0xFFFF


def _enclosing_entry(before: bytes) -> bool:
    """Whether ``before``, the bytes that precede an archive, end with the header of an entry that holds it."""
    at = before.rfind(_LOCAL_HEADER)
    while at >= 0:
        header = before[at : at + _LOCAL_HEADER_BYTES]
        if len(header) == _LOCAL_HEADER_BYTES:
            names = int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little")
            holds_data = header[18:22] != bytes(4) or header[6] & 8
            if at + _LOCAL_HEADER_BYTES + names == len(before) and holds_data:
                return True
        at = before.rfind(_LOCAL_HEADER, 0, at)
    return False


def open_archive(source: BinaryIO) -> zipfile.ZipFile:
    """Open a complete archive from a seekable stream; raise ``BadZipFile`` for anything else.

    Bytes before or after the archive do no harm, such as a program that
    unpacks it or a trailing line break. ``zipfile`` alone would also accept a
    body whose end was cut off if an archive stored inside it is still whole,
    and list that one instead. Such an archive begins right after the header of
    the entry that holds it, which gives it away.
    """
    archive = zipfile.ZipFile(source)
    start = min((info.header_offset for info in archive.infolist()), default=archive.start_dir)
    if start > 0:
        source.seek(max(0, start - _MAX_HEADER))
        if _enclosing_entry(source.read(start - source.tell())):
            raise zipfile.BadZipFile("cut off: only an archive stored inside this one is complete")
    if archive.infolist():
        source.seek(start)
        if source.read(4) != _LOCAL_HEADER:
            raise zipfile.BadZipFile("the directory does not match the entries")
    return archive


def _open(body: bytes | None) -> zipfile.ZipFile:
    if body is None:
        raise zipfile.BadZipFile("no body")
    return open_archive(io.BytesIO(body))


class _TailView(io.RawIOBase):
    """Seekable read-only view of a ``size``-byte body of which only the last bytes are held.

    Enough for reading an archive's directory: ``zipfile`` seeks to the end
    record and the central directory and never reads the entries' data.
    """

    def __init__(self, tail: bytes, size: int) -> None:
        self._tail = tail
        self._size = size
        self._start = size - len(tail)
        self._pos = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._pos

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        base = {io.SEEK_SET: 0, io.SEEK_CUR: self._pos, io.SEEK_END: self._size}[whence]
        if base + offset < 0:
            raise OSError("seek before the start of the body")
        self._pos = base + offset
        return self._pos

    def read(self, n: int = -1) -> bytes:
        if self._pos >= self._size:
            return b""
        if self._pos < self._start:
            raise OSError("read before the bytes held")
        lo = self._pos - self._start
        hi = len(self._tail) if n is None or n < 0 else min(len(self._tail), lo + n)
        self._pos = self._start + hi
        return self._tail[lo:hi]


# Bytes kept before the central directory when only the end of a body is sent,
# so that looking for a zip64 locator just before the end record stays in range.
_DIRECTORY_MARGIN = 1024


def directory_tail(body: Column) -> Column:
    """The end of ``body`` that holds its central directory, or the whole body.

    When the last 22 bytes are an end-of-archive record without a comment and
    the directory lies right before it, only the bytes from the directory on
    (plus a small margin) are kept; a listing needs nothing else. Anything
    unusual (a comment, zip64, bytes before or after the archive, a damaged
    end) keeps the whole body. Done in
    the JVM, so the bulk of large archives never crosses into Python.
    """
    n = F.length(body)
    end = F.substring(body, -22, 22)

    def le32(first: int) -> Column:
        digits = [F.hex(F.substring(end, first + k, 1)) for k in (3, 2, 1, 0)]
        return F.conv(F.concat(*digits), 16, 10).cast("long")

    offset_cd = le32(17)
    span = n - offset_cd + F.lit(_DIRECTORY_MARGIN)
    plain_end = (n >= 22) & (F.hex(F.substring(end, 1, 4)) == "504B0506") & (F.hex(F.substring(end, 21, 2)) == "0000")
    use_tail = plain_end & (offset_cd + le32(13) == n - 22) & (span < n)
    return F.when(use_tail, body.substr(-span, span)).otherwise(body)


def _lister(keys: Sequence[str], schema: T.StructType):
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {k: batch.column(k).to_pylist() for k in keys}
            tails = batch.column("__tail")
            sizes = batch.column("__size").to_pylist()
            out = {f.name: [] for f in schema.fields}
            for i in range(batch.num_rows):
                key_vals = [cols[k][i] for k in keys]
                try:
                    tail = tails[i].as_py()
                    if tail is None:
                        raise zipfile.BadZipFile("no body")
                    held = _TailView(tail, sizes[i])
                    with zipfile.ZipFile(held) if len(tail) < sizes[i] else open_archive(held) as zf:
                        entries = [(pos, info.filename, info.file_size, None) for pos, info in enumerate(zf.infolist())]
                except Exception as err:
                    entries = [(None, None, None, _error_text(err))]
                for entry in entries:
                    for k, v in zip(keys, key_vals):
                        out[k].append(v)
                    for name, v in zip(("member_pos", "member", "size", "error"), entry):
                        out[name].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return run


def chunks(stream: BinaryIO) -> Iterator[bytes]:
    """The rest of a stream in pieces of bounded size."""
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk


def stream_digest(stream: BinaryIO) -> tuple[int, str]:
    """Length and SHA-256 of the rest of a stream of any length."""
    size, digest = 0, hashlib.sha256()
    for chunk in chunks(stream):
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def _exploder(keys: Sequence[str], body_col: str, schema: T.StructType, filtered: bool, max_bytes: int | None):
    """Rows of entries: their bytes up to ``max_bytes``, or their sizes and digests when that is None."""
    arrow = arrow_schema(schema)
    entry_names = [f.name for f in schema.fields][len(keys):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {f.name: [] for f in schema.fields}
        held = 0
        for batch in batches:
            cols = {k: batch.column(k).to_pylist() for k in keys}
            bodies = batch.column(body_col)
            wanted = batch.column("__keep").to_pylist() if filtered else None
            for i in range(batch.num_rows):
                key_vals = [cols[k][i] for k in keys]
                positions = set(wanted[i] or ()) if filtered else None
                for row in _entries(bodies[i].as_py(), positions, max_bytes, len(entry_names)):
                    size = 0 if max_bytes is None else len(row[2] or b"")
                    if held and held + size > OUTPUT_BATCH_BYTES:
                        yield pa.RecordBatch.from_pydict(out, schema=arrow)
                        out = {f.name: [] for f in schema.fields}
                        held = 0
                    held += size
                    for k, v in zip(keys, key_vals):
                        out[k].append(v)
                    for name, v in zip(entry_names, row):
                        out[name].append(v)
        if out[schema.fields[0].name]:
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return run


def _entries(body: bytes | None, positions: set[int] | None, max_bytes: int | None, width: int) -> Iterator[tuple]:
    """The wanted entries of one archive, or one row of ``width`` values that ends with why it is unreadable."""
    try:
        zf = _open(body)
    except Exception as err:
        yield (None,) * (width - 1) + (_error_text(err),)
        return
    with zf:
        for pos, info in enumerate(zf.infolist()):
            if positions is not None and pos not in positions:
                continue
            if max_bytes is None:
                yield pos, info.filename, *_digest_member(zf, info)
            else:
                yield pos, info.filename, *_read_member(zf, info, max_bytes)


def _digest_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, str | None, str | None]:
    try:
        with zf.open(info) as fh:
            return *stream_digest(fh), None
    except Exception as err:
        return info.file_size, None, _error_text(err)


def _read_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo, max_bytes: int) -> tuple[bytes | None, str | None]:
    if info.file_size > max_bytes:
        return None, f"too_large: {info.file_size} bytes"
    try:
        with zf.open(info) as fh:
            data = fh.read(max_bytes + 1)
        if len(data) > max_bytes:
            return None, "too_large: more bytes than declared"
        return data, None
    except Exception as err:
        return None, _error_text(err)


def zip_payloads(responses: DataFrame) -> DataFrame:
    """Successful responses (status 200, body present) routed as ZIP by their URL."""
    ok = F.col("status").eqNullSafe(200) & F.col("body").isNotNull()
    return responses.where(ok & (route_format(F.col("url")) == "zip"))


def list_members(archives: DataFrame, keys: Sequence[str] = ("response_id", "url"), body_col: str = "body") -> DataFrame:
    """One row per entry of each archive, in central-directory order, folders included.

    Columns: ``keys + (member_pos, member, size, error)``. Names are decoded as
    UTF-8 when the entry says so, else CP437. An unreadable body gives one row
    with NULL entry fields and the error text. Only each body's central
    directory is sent to Python (see ``directory_tail``).
    """
    keys = list(keys)
    schema = _out_schema(archives, keys, _LIST_FIELDS)
    body = F.col(body_col)
    narrow = archives.select(*keys, directory_tail(body).alias("__tail"), F.length(body).cast("long").alias("__size"))
    return spread(narrow).mapInArrow(_lister(keys, schema), schema)


def explode_archives(
    archives: DataFrame,
    keys: Sequence[str] = ("response_id", "url"),
    body_col: str = "body",
    keep_positions: str | None = None,
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """Decompress entries into rows of bytes: ``keys + (member_pos, member, content, error)``.

    One level only: a nested archive comes back as bytes. A folder gives empty
    content; an entry that fails to decompress or to verify its CRC, or is too
    large for a binary value, gets NULL content and an error; an unreadable
    archive gives one error row.
    ``keep_positions`` names an array column of entry positions to decompress
    (the rest are skipped), so callers filter names before paying for bytes.
    """
    return _decompress(archives, keys, body_col, keep_positions, _EXPLODE_FIELDS, max_member_bytes)


def member_digests(
    archives: DataFrame,
    keys: Sequence[str] = ("response_id", "url"),
    body_col: str = "body",
    keep_positions: str | None = None,
) -> DataFrame:
    """Like ``explode_archives`` but returns each entry's size and SHA-256 instead of its bytes.

    The bytes are hashed piece by piece inside the Python stage, so entries
    may have any size and only 64 hex characters per entry travel back to the JVM.
    """
    return _decompress(archives, keys, body_col, keep_positions, _DIGEST_FIELDS, None)


def _decompress(archives, keys, body_col, keep_positions, fields, max_bytes):
    keys = list(keys)
    schema = _out_schema(archives, keys, fields)
    cols = [*keys, body_col] + ([F.col(keep_positions).alias("__keep")] if keep_positions else [])
    fn = _exploder(keys, body_col, schema, keep_positions is not None, max_bytes)
    return spread(archives.select(*cols)).mapInArrow(fn, schema)


def data_members(listing: DataFrame, rule: str = "extension") -> DataFrame:
    """Entries that are data files: ``rule="extension"`` (csv/txt, any case) or ``"contains"`` ('.csv')."""
    named = listing.where(F.col("member").isNotNull())
    if rule == "extension":
        return named.where(is_data_member(F.col("member")))
    if rule == "contains":
        return named.where(is_data_member_contains(F.col("member")))
    raise ValueError(f"rule must be 'extension' or 'contains', not {rule!r}")


def first_member(kept: DataFrame, key: str = "response_id") -> DataFrame:
    """The kept entry with the smallest position of each archive."""
    picked = kept.groupBy(key).agg(F.min(F.struct("member_pos", "member", "url")).alias("__m"))
    return picked.select(key, "__m.url", "__m.member_pos", "__m.member")


def member_base_names(listing: DataFrame) -> DataFrame:
    """File name (text after the last '/') of every named entry."""
    named = listing.where(F.col("member").isNotNull())
    return named.select("response_id", "member_pos", base_name(F.col("member")).alias("basename"))


def archive_member_stats(listing: DataFrame) -> DataFrame:
    """Entries, folders, kept data files and uncompressed bytes per readable archive."""
    rows = listing.where(F.col("member").isNotNull())
    kept = is_data_member(F.col("member"))
    return rows.groupBy("response_id", "url").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(is_folder(F.col("member")), 1)).alias("n_folders"),
        F.count(F.when(kept, 1)).alias("n_kept"),
        F.sum("size").cast("long").alias("total_size"),
        F.coalesce(F.sum(F.when(kept, F.col("size"))), F.lit(0)).cast("long").alias("kept_size"),
    )


def empty_archives(listing: DataFrame) -> DataFrame:
    """Readable archives with no data entry: no ledger record, so they are fetched every run."""
    stats = archive_member_stats(listing)
    return stats.where(F.col("n_kept") == 0).select("response_id", "url", "n_entries")


def corrupt_payloads(zip_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """ZIP-routed downloads that cannot be opened, with 'not_zip' (bad signature) or 'damaged'."""
    unreadable = listing.where(F.col("member_pos").isNull() & F.col("error").isNotNull()).select("response_id")
    rows = zip_rows.join(checked_broadcast(unreadable, row_bytes=16), "response_id", "left_semi")
    return rows.select(
        "response_id",
        "url",
        F.length("body").cast("long").alias("size"),
        "content_type",
        F.when(zip_signature_ok(F.col("body")), F.lit("damaged")).otherwise(F.lit("not_zip")).alias("reason"),
    )


def member_extension_counts(listing: DataFrame) -> DataFrame:
    """Entries, archives and bytes per lower-cased extension, folders excluded."""
    files = listing.where(F.col("member").isNotNull() & ~is_folder(F.col("member")))
    return files.groupBy(extension(F.col("member")).alias("ext")).agg(
        F.count(F.lit(1)).alias("n_members"),
        F.countDistinct("response_id").alias("n_archives"),
        F.sum("size").cast("long").alias("total_size"),
    )


def unsafe_member_paths(listing: DataFrame) -> DataFrame:
    """Entries whose names are hostile or junk: traversal, absolute, bad_name, resource_fork."""
    files = listing.where(F.col("member").isNotNull() & ~is_folder(F.col("member")))
    flagged = files.select(
        "response_id",
        "member_pos",
        "member",
        F.element_at(F.split(F.col("member"), "/", -1), -1).alias("basename"),
        unsafe_reason(F.col("member")).alias("reason"),
    )
    return flagged.where(F.col("reason").isNotNull())
