"""Drawing training documents that resemble a target text, by hashed word runs.

Documents and target texts are described by their runs of words, hashed into
buckets by CRC-32. A bucket's gain compares how often the target and the
documents use it; a document's weight is the mean gain of its runs. Documents
are drawn without replacement by adding Gumbel noise to the weights and taking
the highest sums, so likelier documents come first but none is excluded.

Each text is scanned once: its words, parted by single spaces, run through
CRC-32 and the running value is kept at every word's ends. The CRC of any run
of words follows from the two values around it: the earlier one is carried
over the run's bytes as a product in GF(2) and cancelled from the later one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.config import run_folder
from harvestline.llm.texts import SLICE_BYTES, per_text

# Words are runs of ASCII letters and digits and of all bytes beyond ASCII; A-Z count as a-z.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_POLYNOMIAL = 0xEDB88320


def _byte_steps() -> np.ndarray:
    """What a CRC becomes after one zero byte, by its lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    return table


_STEP = _byte_steps()


def _shift_tables(levels: int = 32) -> np.ndarray:
    """Tables to carry a CRC over 2**level zero bytes: the images of each of its four bytes' values."""
    values = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    table = (values >> 8) ^ _STEP[values & 255]
    tables = [table]
    for _ in range(levels - 1):
        table = _apply(table, table)
        tables.append(table)
    return np.stack(tables)


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255] ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24]


_SHIFTS = _shift_tables()


def carried(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC multiplied by x**(8 * size) in GF(2): its share in the CRC of a text ``size`` bytes longer."""
    out = crcs.copy()
    for level in range(int(sizes.max(initial=0)).bit_length()):
        rows = np.flatnonzero((sizes >> level) & 1)
        out[rows] = _apply(_SHIFTS[level], out[rows])
    return out


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at spaces into pieces of a few MB, so that word lists stay short."""
    begin = 0
    while len(text) - begin > SLICE_BYTES:
        end = text.find(b" ", begin + SLICE_BYTES)
        if end < 0:
            break
        yield text[begin:end]
        begin = end
    yield text[begin:]


class PrefixCrcs:
    """Running CRCs of texts, one after the other, at the ends of their words."""

    def __init__(self, texts: list[bytes]):
        counts, sizes, ends, last = [], [], [], 0
        step = lambda crc, word: crc32(word, crc32(b" ", crc))
        for text in texts:
            found = 0
            for piece in _pieces(text.translate(_PLAIN)):
                words = piece.split()
                found += len(words)
                sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
                ends.append(np.fromiter(accumulate(words, step, initial=last), np.uint32, len(words) + 1)[1:])
                last = int(ends[-1][-1]) if words else last
            counts.append(found)
        self.counts = np.array(counts, np.int64)
        self.ends = np.concatenate([np.zeros(1, np.uint32), *ends])
        self.bytes = np.cumsum(np.concatenate([np.zeros(1, np.int64), *[s + 1 for s in sizes]]))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """CRCs of all runs of ``n`` words within a text, space-joined, and how many each text has."""
        per_text_count = np.maximum(self.counts - n + 1, 0)
        first = np.repeat(np.cumsum(self.counts) - self.counts, per_text_count)
        nth = np.arange(len(first)) - np.repeat(np.cumsum(per_text_count) - per_text_count, per_text_count)
        first = first + nth
        # The space before a run's first word belongs to the prefix that is cancelled.
        start = ~self.ends[first]
        before = ~((start >> 8) ^ _STEP[(start ^ 32) & 255])
        size = self.bytes[first + n] - self.bytes[first] - 1
        return self.ends[first + n] ^ carried(before, size), per_text_count


def text_features(docs: DataFrame, max_words: int, buckets: int, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, ``n_words``, ``n_features`` and ``features``: the buckets of a text's word runs as 32-bit numbers."""

    def prepare():
        def features(part: pa.RecordBatch) -> dict:
            crcs = PrefixCrcs(part.column("text").cast(pa.binary()).to_pylist())
            runs = [crcs.runs(n) for n in range(1, max_words + 1)]
            cuts = [np.split(c % np.uint32(buckets), np.cumsum(k)[:-1]) for c, k in runs]
            joined = [np.concatenate(c).astype("<u4").tobytes() for c in zip(*cuts)]
            return {"n_words": crcs.counts, "n_features": sum(k for _, k in runs), "features": pa.array(joined, pa.binary())}

        return features

    return per_text(docs, "n_words bigint, n_features bigint, features binary", prepare, keep)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall in each bucket, over all rows; every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column("features"):
                total += np.bincount(np.frombuffer(value.as_py(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    counted = features.select("features").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the documents, floored."""
    n, s, t = len(documents), int(documents.sum()), int(target.sum())
    ratio = lambda a, b: (b + 1) * (s + n) / ((a + 1) * (t + n))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def _weighted(features: DataFrame, gains: np.ndarray, kind: str) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gains[np.frombuffer(v.as_py(), "<u4")] for v in batch.column("features")]
            weights = pa.array([int(g.sum()) // len(g) if len(g) else 0 for g in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), weights],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1,
    buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id``, ``text``).

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred (rounded down) are drawn: those of the highest ``score``, ties to
    the smaller ``doc_id``. ``rank`` numbers them from 1 and is NULL for all
    others. Features are all runs of one to ``max_words`` words. ``target``
    needs only ``text``. The noise in the score depends on ``seed`` and
    ``doc_id`` alone, so a draw can be repeated.

    NULL and empty texts have no features and weight 0. A NULL ``doc_id``
    counts as an empty one and comes before others in ties; repeated rows are
    drawn one by one. An empty table gives an empty result, an empty target
    weights by rarity alone. Features and ranks pass through the shared
    checkpoint folder.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "word-run-features")
    text_features(docs, max_words, buckets, ("doc_id",)).write.parquet(path)
    features = spark.read.parquet(path)
    aim = text_features(target, max_words, buckets, ())
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(aim, buckets))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = _weighted(features, gains, docs.schema["doc_id"].dataType.simpleString()).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    )
    order = [(F.col("n_words") < min_words).asc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    # The id's upper bits number the partition and its lower 33 bits the row, both in the order above.
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("n_words") >= min_words, 1)).alias("able"))
    before, starts, able = 0, [(-1, 0)], 0
    for row in sizes.orderBy("part").collect():  # one row per partition
        starts.append((row["part"], before))
        before, able = before + row["n"], able + row["able"]
    starts = F.broadcast(spark.createDataFrame(starts, "part bigint, before bigint"))
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("part", part).join(starts, "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= percent * able // 100, rank).alias("rank")
    )
