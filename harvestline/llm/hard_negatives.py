"""Hard negatives for contrastive training: rows that score a set share below an anchor's positives.

Vectors are rounded to whole numbers and stored in Parquet files along a
Hilbert curve, so that each file holds neighbouring rows. A zone map keeps the
smallest and largest component per dimension and the labels of every file.
Interval arithmetic on them bounds the scores that an anchor can reach in a
file, and so decides which files its score windows must read. Anchors are
handled in batches of a fixed size; each batch is sent to all tasks, which read
the chosen files once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestline.config import run_folder

SCALE = 256
FILE_ROWS = 16_384
ANCHOR_BATCH = 16_384
# Anchors whose scores against one file are held at once.
ANCHOR_ROWS = 256
HILBERT_BITS = 2
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def hilbert_keys(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int = HILBERT_BITS) -> list[bytes]:
    """Each row's place on a Hilbert curve through ``2**bits`` cells per dimension, as sortable bytes."""
    span = np.maximum(high - low, 1).astype(np.float64)
    cells = np.clip((vectors - low) / span * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
    axes = [cells[:, d].copy() for d in range(cells.shape[1])]
    # Undo the rotations and reflections of the sub-cubes, from the largest to the smallest.
    bit = 1 << (bits - 1)
    while bit > 1:
        rest = bit - 1
        for axis in axes:
            inside = (axis & bit) != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & rest)
            axes[0] ^= np.where(inside, rest, swap)
            axis ^= swap
        bit >>= 1
    for d in range(1, len(axes)):
        axes[d] ^= axes[d - 1]
    turn = np.zeros(len(vectors), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    digits = np.stack([(a ^ turn) >> level & 1 for level in range(bits - 1, -1, -1) for a in axes], axis=1)
    return [row.tobytes() for row in np.packbits(digits.astype(np.uint8), axis=1)]


def usable_rows(rows: DataFrame, anchors: Column, key: str, vector: str, label: str) -> DataFrame:
    """``id, label, vector, anchor`` with components ``floor(256 * x)``; rows with a NULL or non-finite value are left out."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & whole
    rounded = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return rows.where(usable).select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), rounded.alias("vector"), anchors.alias("anchor")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def write_blocks(rows: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``id, label, vector`` along the Hilbert curve, in files of at most ``file_rows`` rows."""
    dims = rows.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.min("x"), F.max("x")).orderBy("d").collect()
    low, high = (np.array([r[i] for r in dims], np.int64) for i in (1, 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = hilbert_keys(_matrix(batch.column("vector")), low, high)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "place"])

    placed = rows.mapInArrow(place, "id bigint, label bigint, vector array<bigint>, place binary")
    order = ["place", "id"]  # the id splits rows of one vector
    placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place").write.option("maxRecordsPerFile", file_rows).parquet(path)


def zone_map(spark: SparkSession, path: str) -> DataFrame:
    """``file, low, high, labels``: per dimension the least and greatest component of each file, and its rows per label."""

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zones: dict[str, list] = {}
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            vectors, labels = _matrix(batch.column("vector")) if batch.num_rows else None, batch.column("label").to_numpy()
            for file in dict.fromkeys(files):
                mine = vectors[files == file]
                low, high, counts = zones.setdefault(file, [mine.min(0), mine.max(0), {}])
                zones[file][:2] = np.minimum(low, mine.min(0)), np.maximum(high, mine.max(0))
                for label, n in zip(*np.unique(labels[files == file], return_counts=True)):
                    counts[int(label)] = counts.get(int(label), 0) + int(n)
        made = {"file": list(zones), "low": [z[0].tolist() for z in zones.values()], "high": [z[1].tolist() for z in zones.values()],
                "labels": [list(z[2]) for z in zones.values()], "sizes": [list(z[2].values()) for z in zones.values()]}
        yield pa.RecordBatch.from_pydict(made, schema=ZONES)

    stored = spark.read.parquet(path).select("label", "vector", F.col("_metadata.file_path").alias("file"))
    # A file read by several tasks has several zones; each holds for its own rows.
    return stored.mapInArrow(bounds, "file string, low array<bigint>, high array<bigint>, labels array<bigint>, sizes array<bigint>")


_LONGS = pa.list_(pa.int64())
ZONES = pa.schema([("file", pa.string()), ("low", _LONGS), ("high", _LONGS), ("labels", _LONGS), ("sizes", _LONGS)])


@dataclass
class Search:
    """A batch of anchors and, for each, the score windows to fill with its best rows.

    ``floors`` and ``ceilings`` (anchors x windows) are inclusive; a window
    takes up to ``best`` rows, of the anchor's label if ``same_label``, else of
    the others. Rows with an anchor's own id never count.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray
    best: int
    same_label: bool


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any point between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low + down @ high, up @ high + down @ low


def needed_files(zones: DataFrame, search: Search) -> list[str]:
    """Files in which some window of ``search`` may find rows."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = []
            for zone in batch.to_pylist():
                least, most = score_bounds(search.vectors, np.array(zone["low"]), np.array(zone["high"]))
                own = np.isin(search.labels, zone["labels"])
                able = own if search.same_label else ~own | (len(zone["labels"]) > 1)
                meets = (search.floors <= most[:, None]) & (search.ceilings >= least[:, None]) & able[:, None]
                if meets.any():
                    files.append(zone["file"])
            yield pa.RecordBatch.from_pydict({"file": pa.array(files, pa.string())})

    return [r["file"] for r in zones.mapInArrow(choose, "file string").distinct().collect()]


def sure_floors(zones: DataFrame, search: Search) -> np.ndarray:
    """For each anchor a score that its ``best`` rows of the same label reach for certain.

    Every file guarantees its rows at least the lower bound of the file; the
    ``best`` highest guarantees, the anchor's own row set aside, are the floor.
    """

    take = search.best + 1

    def promise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((len(search.ids), take), LOWEST, np.int64)
        for batch in batches:
            for zone in batch.to_pylist():
                least, _ = score_bounds(search.vectors, np.array(zone["low"]), np.array(zone["high"]))
                for label, n in zip(zone["labels"], zone["sizes"]):
                    rows = np.flatnonzero(search.labels == label)
                    merged = np.concatenate([top[rows], np.repeat(least[rows, None], min(n, take), axis=1)], axis=1)
                    top[rows] = -np.sort(-merged, axis=1)[:, :take]
        yield pa.RecordBatch.from_pydict({"anchor": np.repeat(np.arange(len(top)), take), "least": top.ravel()})

    found = zones.mapInArrow(promise, "anchor bigint, least bigint")
    ranked = found.withColumn("n", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("least")))).where(F.col("n") == take)
    floors = np.full(len(search.ids), LOWEST, np.int64)
    for row in ranked.collect():  # one row per anchor of the batch
        floors[row["anchor"]] = row["least"]
    return floors


def _merge(kept: np.ndarray, kept_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best columns of two sets per row: highest scores first, ties by smaller id."""
    scores, ids = np.concatenate([kept, scores], axis=1), np.concatenate([kept_ids, ids], axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :kept.shape[1]]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def best_rows(blocks: DataFrame, search: Search) -> DataFrame:
    """``anchor, window, place, id, score``: the rows that fill each window of ``search``, best first from place 1."""
    largest = int(np.abs(search.vectors).max(initial=1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (search.floors.shape[1], len(search.ids), search.best)
        kept, kept_ids = np.full(shape, LOWEST, np.int64), np.full(shape, HIGHEST, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels, vectors = batch.column("id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"))
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], vectors[order]
            # Floats multiply faster and are exact while every sum stays a whole number they can hold.
            size = largest * int(np.abs(vectors).max(initial=1)) * vectors.shape[1]
            number = np.float32 if size < 1 << 24 else np.float64 if size < 1 << 53 else np.int64
            turned = vectors.astype(number).T
            for begin in range(0, len(search.ids), ANCHOR_ROWS):
                rows = slice(begin, begin + ANCHOR_ROWS)
                scores = (search.vectors[rows].astype(number) @ turned).astype(np.int64)
                fits = (search.labels[rows, None] == labels) == search.same_label
                scores[~fits | (search.ids[rows, None] == ids)] = LOWEST
                for w in range(shape[0]):
                    floor = np.maximum(np.maximum(search.floors[rows, w], kept[w, rows, -1]), LOWEST + 1)
                    inside = (scores >= floor[:, None]) & (scores <= search.ceilings[rows, w, None])
                    some = np.flatnonzero(inside.any(axis=1))
                    if not len(some):
                        continue
                    # Columns are in id order, so the column breaks ties.
                    rank = np.where(inside[some], scores[some], LOWEST)
                    take = min(search.best, rank.shape[1])
                    columns = _highest(rank, take)
                    found = np.take_along_axis(rank, columns, 1)
                    named = np.where(found > LOWEST, ids[columns], HIGHEST)
                    kept[w, begin + some], kept_ids[w, begin + some] = _merge(kept[w, begin + some], kept_ids[w, begin + some], found, named)
        window, anchor, at = np.nonzero(kept > LOWEST)
        made = {"anchor": anchor, "window": window, "id": kept_ids[window, anchor, at], "score": kept[window, anchor, at]}
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in made.items()})

    found = blocks.select("id", "label", "vector").mapInArrow(scan, "anchor bigint, window bigint, id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= search.best)


def _highest(scores: np.ndarray, take: int) -> np.ndarray:
    """Columns of the ``take`` highest scores of every row, the earlier column first among equals."""
    picked = []
    scores = scores.copy()
    rows = np.arange(len(scores))
    for _ in range(take):
        best = scores.argmax(axis=1)
        picked.append(best)
        scores[rows, best] = LOWEST
    return np.stack(picked, axis=1)


def _anchor_batches(anchors: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of at most ``size`` anchors at a time, in stored order."""
    placed = anchors.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    starts = placed.groupBy(F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    for part in starts.orderBy("part").collect():  # one row per partition
        for begin in range(part["first"], part["first"] + part["n"], size):
            held = placed.where(F.col("at").between(begin, begin + size - 1)).drop("at").toArrow()
            vectors = held.column("vector").combine_chunks()
            yield held.column("id").to_numpy(), held.column("label").to_numpy(), _matrix(vectors)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, file_rows: int = FILE_ROWS,
    anchor_batch: int = ANCHOR_BATCH,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the rounded vectors. An anchor (a row that
    meets the condition ``anchors``) gets its ``positives`` best other
    rows of the same label and, for each, the ``negatives`` best rows of other
    labels that score between ``least`` and ``most`` percent of the positive.
    Equal scores are ordered by the smaller id.

    Rows with a NULL id or label, or with a NULL or non-finite component or no
    vector, take no part. Rows that share an anchor's id are never its
    positives; a repeated anchor is searched once per row. All vectors must
    have the same length. Positives that score below zero have no negatives,
    and an empty table gives an empty result. Blocks and results are written
    to the shared checkpoint folder.
    """
    spark = rows.sparkSession
    path = run_folder(spark, "vector-blocks")
    usable = usable_rows(rows, anchors, key, vector, label).checkpoint()
    out = f"{path}/found"
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(out)
    if usable.isEmpty():
        return spark.read.schema(schema).parquet(out)
    write_blocks(usable.drop("anchor"), f"{path}/blocks", file_rows)
    zones = zone_map(spark, f"{path}/blocks").checkpoint()

    for ids, labels, vectors in _anchor_batches(usable.where("anchor").drop("anchor"), anchor_batch):
        whole = np.full((len(ids), 1), HIGHEST)
        near = Search(ids, labels, vectors, -whole, whole, positives, True)
        near.floors = sure_floors(zones, near)[:, None]
        chosen = np.full((2, len(ids), positives), LOWEST, np.int64)
        for r in _read(spark, needed_files(zones, near), near).collect():  # at most ``positives`` rows per anchor of the batch
            chosen[:, r["anchor"], r["place"] - 1] = r["id"], r["score"]
        scores = chosen[1]
        none = scores < 0
        low, high = -(-least * scores // 100), most * scores // 100
        hard = Search(ids, labels, vectors, np.where(none, HIGHEST, low), np.where(none, LOWEST, high), negatives, False)
        found = _read(spark, needed_files(zones, hard), hard)
        at = np.argwhere(~none)
        pairs = pa.table({
            "anchor": at[:, 0], "window": at[:, 1], "anchor_id": ids[at[:, 0]],
            "positive_id": chosen[0][at[:, 0], at[:, 1]], "positive_score": scores[at[:, 0], at[:, 1]],
        })
        found.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"]).select(
            "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _read(spark: SparkSession, files: list[str], search: Search) -> DataFrame:
    """The rows that fill the windows of ``search``, from the given block files."""
    blocks = spark.read.schema("id bigint, label bigint, vector array<bigint>")
    if not files:
        return best_rows(spark.createDataFrame([], "id bigint, label bigint, vector array<bigint>"), search)
    return best_rows(blocks.parquet(*files), search)
