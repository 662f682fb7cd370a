"""Files of token ids: written in document order, read back as ids or as a digest per document.

A data set is a folder of Parquet files. A row is a segment: the ids of
consecutive documents, each followed by the end id, in a few MB. Its columns:

- ``part``, ``first``: the range of documents the segment belongs to, ranges
  numbered in document order, and how many ids of the range come before it;
- ``doc_ids``, ``sizes``: the documents and the number of ids of each;
- ``codebook``: the ids used in the segment, most frequent first;
- ``words``: each id's place in the codebook, coded by ``simple8b``, as
  little-endian 64-bit words, and ``blocks``: the first word of each block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestline.llm import simple8b
from harvestline.llm.encoding import tokenizer_json, worker_encoder
from harvestline.llm.texts import slices


def _with_ends(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document's, and the new sizes."""
    sizes = sizes + 1
    out = np.full(int(sizes.sum()), end_id, np.uint32)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(sizes) - 1] = False
    out[inner] = ids
    return out, sizes


def _coded(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codebook, words and block offsets of a segment's ids."""
    counts = np.bincount(ids)
    codebook = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), np.int64)
    rank[codebook] = np.arange(len(codebook))
    words, blocks = simple8b.encode(rank[ids])
    return codebook, words, blocks


def segment_ids(codebook, words: bytes) -> np.ndarray:
    """The ids of one segment, from its ``codebook`` and ``words`` columns."""
    return np.asarray(codebook, np.uint32)[simple8b.decode(np.frombuffer(words, "<u8")).astype(np.int64)]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the ids to the new folder ``path``.

    Documents are stored in ascending ``doc_id`` order, NULL ids first and
    repeated ids by their text's hash. A NULL text is empty and stores only
    ``end_id``. An empty table writes a data set without segments.
    """
    definition = tokenizer_json(docs.sparkSession, tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", "__tie"]
    ranged = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("__tie", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    schema = (
        f"part int, first bigint, doc_ids array<{kind}>, sizes array<bigint>, "
        "codebook array<bigint>, words binary, blocks array<int>"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(definition.value)
        first = 0
        for rows in slices(batches):
            ids, sizes = _with_ends(*encoder.encode(rows.column("text").to_pylist()), end_id)
            codebook, words, blocks = _coded(ids)
            whole = lambda values, type_: pa.ListArray.from_arrays(
                pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values, type_)
            )
            columns = {
                "part": pa.array([rows.column("part")[0].as_py()], pa.int32()),
                "first": pa.array([first], pa.int64()),
                "doc_ids": whole(rows.column("doc_id"), None),
                "sizes": whole(sizes, pa.int64()),
                "codebook": whole(codebook, pa.int64()),
                "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                "blocks": whole(blocks, pa.int32()),
            }
            yield pa.RecordBatch.from_pydict(columns)
            first += len(ids)

    ranged.mapInArrow(write, schema).write.parquet(path)


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: per document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned crc32 of the document's ids as little-endian 32-bit numbers.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ids = segment_ids(row["codebook"].values.to_numpy(), row["words"].as_py()).astype("<u4")
                sizes = row["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                data = memoryview(ids).cast("B")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values,
                    "part": pa.array(np.full(len(sizes), row["part"].as_py(), np.int32)),
                    "place": pa.array(row["first"].as_py() + ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends, sizes)], pa.int64()),
                })

    found = stored.select("part", "first", "doc_ids", "sizes", "codebook", "words").mapInArrow(
        read, f"doc_id {kind}, part int, place bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # One row per range of documents, as many as the writing job had tasks.
    sizes = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n)
    parts = stored.groupBy("part").agg(F.sum(sizes).alias("__ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("__ids").over(earlier), F.lit(0)).alias("__before"))
    return found.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("__before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
