"""Removing long passages that occur earlier in the corpus, byte for byte.

A passage of ``length`` bytes is repeated if the same bytes also start earlier:
in a document before this one or earlier in the same one. All bytes of repeated
passages go. The decision is made by suffix arrays; the steps around them bring
equal passages together:

1. Documents are stored in order as blocks of a few MB.
2. Every passage is named by the smallest hash of the 32-byte strings in it, so
   equal passages have equal names and neighbouring passages mostly share one.
   Names that occur once in the corpus are settled: their passages are unique.
3. Stretches of text whose passages share a repeated name meet in one place.
   Their suffixes are sorted; neighbours in that order that share ``length``
   bytes are the same passage, and the one that starts first is kept.
4. Each block drops the passages that were not the first of their kind.

A name that very many stretches share, such as that of a line in every third
document, would gather too much text in one place. Passages with such a name
are named once more by all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.config import run_folder
from harvestline.llm.suffixes import common_prefixes, suffix_array
from harvestline.llm.texts import slices
from harvestline.operators.common import checked_broadcast

SEED_BYTES = 32
# Text whose names and stretches are compared in one place, and suffixes sorted at once.
GROUP_BYTES = 32 << 20
SORT_BYTES = 2 << 20
COMMON = 100_000
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_LETTERS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
UNIQUE, REPEATED, WIDESPREAD = 0, 1, 2


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) at every position."""
    out, power, held = _LETTERS[text], _BASE, 1
    while held < size:
        out = out[:-held] * np.uint64(power) + out[held:]
        power, held = power * power % (1 << 64), 2 * held
    return (out ^ (out >> np.uint64(32))) * np.uint64(_MIX)


def passage_names(text: np.ndarray, length: int, size: int = SEED_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of any ``size`` bytes in the ``length`` bytes at every position, and where it is first."""
    size = min(size, 1 << (length.bit_length() - 1))
    window = length - size + 1
    bits = max(15, length.bit_length() + 1)
    low_bits = np.uint64((1 << bits) - 1)
    step = (1 << bits) - length  # fits the processor's cache, and its places fit the low bits
    names = np.empty(max(len(text) - length + 1, 0), np.uint64)
    places = np.empty(len(names), np.int64)
    for begin in range(0, len(names), step):
        low = _hashes(text[begin:begin + step + length - 1], size) & ~low_bits
        low |= np.arange(len(low), dtype=np.uint64)
        held = 1
        while 2 * held <= window:
            low = np.minimum(low[:-held], low[held:])
            held *= 2
        rest = window - held
        low = np.minimum(low[:len(low) - rest], low[rest:])
        names[begin:begin + step] = low >> np.uint64(bits)
        places[begin:begin + step] = (low & low_bits).astype(np.int64) + begin
    return names * np.uint64(_BASE), places


class Stretches:
    """The passages of a block, as runs named by the same string: first passage, number of passages and name of each."""

    def __init__(self, text: np.ndarray, sizes: np.ndarray, length: int):
        names, places = passage_names(text, length)
        inside = np.zeros(len(text) + 1, np.int64)
        ends = np.cumsum(sizes)
        np.add.at(inside, ends - sizes, 1)
        np.add.at(inside, np.maximum(ends - length + 1, ends - sizes), -1)
        inside = np.cumsum(inside)[:len(names)] > 0
        new = np.ones(len(names), bool)
        new[1:] = (places[1:] != places[:-1]) | ~inside[:-1]
        new[[b for b in (ends - sizes).tolist() if b < len(names)]] = True
        new &= inside
        self.first = np.flatnonzero(new)
        stop = np.flatnonzero(new | ~inside)
        after = np.searchsorted(stop, self.first, side="right")
        self.count = np.append(stop, len(names))[after] - self.first
        self.names = names[self.first]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The block's distinct names in ascending order, and how many runs have each, counted up to 255."""
        names, counts = np.unique(self.names, return_counts=True)
        return names, np.minimum(counts, 255).astype(np.uint8)


def _group_of(names: np.ndarray, groups: int) -> np.ndarray:
    """The group of each name; groups are ascending ranges of names."""
    return ((names >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def write_blocks(docs: DataFrame, path: str) -> None:
    """Store ``doc_id, text`` as blocks: ``block`` (ascending in document order), ``doc_ids, sizes, data``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    ranged = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text", F.spark_partition_id().alias("part"))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, rows in enumerate(slices(batches)):
            data = b"".join(rows.column("text").to_pylist())
            sizes = [len(t.as_buffer()) for t in rows.column("text")]
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            # Blocks stay below 2**31, so that a block and a position in it make one 64-bit number.
            block = (rows.column("part")[0].as_py() << 14) + n
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), whole(rows.column("doc_id")), whole(pa.array(sizes, pa.int64())), pa.array([data], pa.binary())],
                ["block", "doc_ids", "sizes", "data"],
            )

    ranged.mapInArrow(pack, f"block bigint, doc_ids array<{kind}>, sizes array<bigint>, data binary").write.parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Every block's other columns, its bytes and the sizes of its documents."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            yield row, np.frombuffer(row["data"].as_buffer(), np.uint8), row["sizes"].values.to_numpy()


def name_flags(blocks: DataFrame, length: int, groups: int, common: int) -> DataFrame:
    """``block, flags``: for each of a block's distinct names whether it is unique, repeated or widespread."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, sizes in _blocks(batches):
            found, counts = Stretches(text, sizes, length).distinct()
            cuts = np.searchsorted(_group_of(found, groups), np.arange(groups + 1))
            yield pa.RecordBatch.from_pylist([
                {"part": g, "block": row["block"].as_py(), "names": found[a:b].tobytes(), "counts": counts[a:b].tobytes()}
                for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
            ], schema=pa.schema([("part", pa.int32()), ("block", pa.int64()), ("names", pa.binary()), ("counts", pa.binary())]))

    def compare(rows: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in rows.column("names")])
        counts = np.concatenate([np.frombuffer(v.as_buffer(), np.uint8) for v in rows.column("counts")])
        order = np.argsort(found)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(found[order]) != 0]))
        total = np.add.reduceat(counts[order], starts, dtype=np.int64)
        flag = ((total > 1).astype(np.uint8) + (total > common)).astype(np.uint8)
        flags = np.empty(len(found), np.uint8)
        flags[order] = np.repeat(flag, np.diff(np.append(starts, len(found))))
        ends = np.cumsum([len(v.as_buffer()) for v in rows.column("counts")])
        return pa.table({"block": rows.column("block"), "part": rows.column("part"),
                         "flags": pa.array([f.tobytes() for f in np.split(flags, ends[:-1])], pa.binary())})

    named = blocks.select("block", "sizes", "data").mapInArrow(names, "part int, block bigint, names binary, counts binary")
    compared = named.groupBy("part").applyInArrow(compare, "block bigint, part int, flags binary")
    return compared.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "flags"))).getField("flags").alias("flags"))


def _candidates(row: dict, text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First passage, number of passages and name of all stretches that may hold repeats."""
    runs = Stretches(text, sizes, length)
    if row["flags"].as_py() is None:
        return runs.first[:0], runs.count[:0], runs.names[:0]
    flags = np.frombuffer(b"".join(row["flags"].as_py()), np.uint8)[np.searchsorted(runs.distinct()[0], runs.names)]
    keep = flags == REPEATED
    first, count, names = runs.first[keep], runs.count[keep], runs.names[keep]
    wide = flags == WIDESPREAD
    if wide.any():
        each = np.repeat(runs.first[wide], runs.count[wide])
        each += np.arange(len(each)) - np.repeat(np.cumsum(runs.count[wide]) - runs.count[wide], runs.count[wide])
        digests = np.array([int.from_bytes(hashlib.blake2b(text[a:a + length], digest_size=8).digest(), "little") for a in each], np.uint64)
        first, count, names = np.append(first, each), np.append(count, np.ones(len(each), np.int64)), np.append(names, digests)
    return first, count, names


def _first_of_kind(text: bytes, sizes: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lengths of runs of passages that no stretch holds at an earlier place.

    ``text`` is the stretches of the given sizes one after the other; ``places``
    are where they start in the corpus.
    """
    data = np.frombuffer(text, np.uint8)
    ends = np.cumsum(sizes)
    offset = np.repeat(places - (ends - sizes), sizes)
    whole = np.arange(len(data)) <= np.repeat(ends - length, sizes)
    order = suffix_array(data, length, whole)
    same = common_prefixes(data, order, length) >= length
    starts = np.flatnonzero(~same)
    at = order + offset[order]
    least = np.repeat(np.minimum.reduceat(at, starts), np.diff(np.append(starts, len(at))))
    kept = np.sort(at[at == least])
    begins = np.flatnonzero(np.diff(kept, prepend=-2) != 1)
    return kept[begins], np.diff(np.append(begins, len(kept)))


def first_passages(blocks: DataFrame, length: int, groups: int) -> DataFrame:
    """``block, firsts``: runs of passages that are the first of their kind, as positions and lengths."""
    packed = [("part", pa.int32()), ("names", pa.binary()), ("places", pa.binary()), ("sizes", pa.binary()), ("data", pa.binary())]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, sizes in _blocks(batches):
            first, count, names = _candidates(row, text, sizes, length)
            data, seen, rows = row["data"].as_buffer().to_pybytes(), set(), {}
            part = _group_of(names, groups)
            order = np.lexsort((first, part))
            block = row["block"].as_py() << 32
            for i in order.tolist():
                piece = data[first[i]:first[i] + count[i] + length - 1]
                if piece not in seen:  # later copies within the block are no firsts
                    seen.add(piece)
                    rows.setdefault(int(part[i]), []).append((i, piece))
            yield pa.RecordBatch.from_pylist([
                {"part": g, "names": names[at := [i for i, _ in held]].tobytes(), "places": (first[at] + block).tobytes(),
                 "sizes": np.array([len(p) for _, p in held], np.int64).tobytes(), "data": b"".join(p for _, p in held)}
                for g, held in rows.items()
            ], schema=pa.schema(packed))

    def compare(rows: pa.Table) -> pa.Table:
        whole = lambda c, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in rows.column(c)])
        names, places, sizes = whole("names", np.uint64), whole("places", np.int64), whole("sizes", np.int64)
        data = b"".join(v.as_py() for v in rows.column("data"))
        begin = np.cumsum(sizes) - sizes
        order = np.lexsort((places, names)).tolist()
        found, held, pieces, seen, size = [], [], [], set(), 0
        for i, following in zip(order, [*order[1:], None]):
            piece = data[begin[i]:begin[i] + sizes[i]]
            if piece not in seen:  # later copies hold no firsts
                seen.add(piece)
                held.append(i)
                pieces.append(piece)
                size += len(piece)
            if following is None or names[following] != names[i]:
                seen.clear()
                if following is None or size >= SORT_BYTES:
                    found.append(_first_of_kind(b"".join(pieces), sizes[held], places[held], length))
                    held, pieces, size = [], [], 0
        at, count = (np.concatenate(v) for v in zip(*found))
        order = np.argsort(at)
        at, count = at[order], count[order]
        starts = np.flatnonzero(np.diff(at >> 32, prepend=-1))
        stored = np.stack([at & 0xFFFFFFFF, count], axis=1)
        return pa.table({"block": pa.array(at[starts] >> 32, pa.int64()),
                         "firsts": pa.array([p.tobytes() for p in np.split(stored, starts[1:])], pa.binary())})

    gathered = blocks.select("block", "sizes", "data", "flags").mapInArrow(gather, "part int, names binary, places binary, sizes binary, data binary")
    compared = gathered.groupBy("part").applyInArrow(compare, "block bigint, firsts binary")
    return compared.groupBy("block").agg(F.collect_list("firsts").alias("firsts"))


def _marked(size: int, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in some run."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + count, -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, group_bytes: int = GROUP_BYTES, common: int = COMMON, with_text: bool = False
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    Bytes are those of the UTF-8 text. Each byte is removed that lies in a
    string of ``length`` bytes which also starts earlier in the corpus, in the
    order of ``doc_id``. ``n_spans`` counts the removed runs and
    ``kept_sha256`` is the digest of what is left, which ``with_text`` adds as
    the binary column ``kept``: a cut may fall inside a character.

    NULL and empty texts lose nothing. A NULL ``doc_id`` comes first; repeated
    ids are ordered by a hash of their text, and of equal rows one keeps its
    text. An empty table gives an empty result. ``common`` is how often a name
    may occur before its passages are compared one by one. Blocks are written
    to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "text-blocks")
    write_blocks(docs, path)
    blocks = spark.read.parquet(path)
    size = blocks.select("sizes").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()[0] or 0
    groups = size // group_bytes + 1
    flags = name_flags(blocks, length, groups, common)
    flagged = blocks.join(checked_broadcast(flags, row_bytes=256 << 10), "block", "left")
    firsts = checked_broadcast(first_passages(flagged, length, groups), row_bytes=256 << 10)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text, sizes in _blocks(batches):
            first, count, _ = _candidates(row, text, sizes, length)
            kept = b"".join(row["firsts"].as_py() or [])
            kept = np.frombuffer(kept, np.int64).reshape(-1, 2)
            repeated = np.flatnonzero(_marked(len(text), first, count) & ~_marked(len(text), kept[:, 0], kept[:, 1]))
            gone = _marked(len(text), repeated, np.full(len(repeated), length))
            ends = np.cumsum(sizes)
            removed = np.append(0, np.cumsum(gone))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = (ends - sizes)[sizes > 0]
            begins[inner] = gone[inner]
            spans = np.append(0, np.cumsum(begins))
            left = [text[b:e][~gone[b:e]].tobytes() for b, e in zip(ends - sizes, ends)]
            made = {
                "doc_id": row["doc_ids"].values, "n_bytes": pa.array(sizes), "n_removed": pa.array(removed[ends] - removed[ends - sizes]),
                "n_spans": pa.array(spans[ends] - spans[ends - sizes]), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in left]),
            }
            yield pa.RecordBatch.from_pydict(made | ({"kept": pa.array(left, pa.binary())} if with_text else {}))

    schema = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + (", kept binary" if with_text else "")
    return flagged.join(firsts, "block", "left").select("sizes", "doc_ids", "data", "flags", "firsts").mapInArrow(cut, schema)
