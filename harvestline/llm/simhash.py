"""Near copies by SimHash fingerprints, found through an index of their bytes.

Fingerprints of 64 bits that differ in at most ``d`` bits agree in at least
``8 - d`` of their 8 bytes. The index lists fingerprints under the values of
a few bytes at fixed positions, chosen so that any ``8 - d`` shared bytes
include the positions of some list; pairs that meet are kept if they share
enough bytes, and verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.components import components
from harvestline.llm.texts import per_text

BYTES = 8


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: each bit as in over half of their hashes, 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(r), seed) for r in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def index_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``shared`` of the 8 positions include one of the sets.

    For four shared bytes these are 20 sets of three: the positions form three
    classes in a circle, and a set lies in one class or has two positions in a
    class and one in the next. Four positions always include such a set. For
    other numbers the sets are all those of ``shared`` positions.
    """
    if shared != 4:
        return list(combinations(range(BYTES), shared))
    kind = (0, 0, 0, 1, 1, 1, 2, 2)
    return [
        s for s in combinations(range(BYTES), 3)
        if len(set(k := [kind[p] for p in s])) == 1 or any(k.count(c) == 2 and (c + 1) % 3 in k for c in range(3))
    ]


def _byte(value: Column | str, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints (column ``print``, distinct) at most ``max_bits`` apart.

    The byte tally and the bit distance are part of the join's condition, so
    only links leave it.
    """
    shared = BYTES - max_bits
    sets = index_positions(shared)
    keys = [
        F.struct(F.lit(n).alias("list"), sum((F.shiftleft(_byte("print", p), 8 * i) for i, p in enumerate(s)), F.lit(0).cast("bigint")).alias("value"))
        for n, s in enumerate(sets)
    ]
    postings = prints.select("print", F.inline(F.array(*keys)))
    a, b = postings.alias("x"), postings.alias("y")
    tally = sum((F.when(_byte("x.print", p) == _byte("y.print", p), 1).otherwise(0) for p in range(BYTES)), F.lit(0))
    distance = F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print")))
    met = (F.col("x.list") == F.col("y.list")) & (F.col("x.value") == F.col("y.value")) & (F.col("x.print") < F.col("y.print"))
    return a.join(b, met & (tally >= shared) & (distance <= max_bits)).select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and ``component_id`` is the smallest ``doc_id`` reachable
    over links. ``fingerprint`` is in hexadecimal. Texts without words,
    NULL ones included, have fingerprint 0 and are linked like any others.
    Repeated rows share a component; a component of only NULL ids has none.
    An empty table gives an empty result.
    """

    def prepare():
        def prints(part: pa.RecordBatch) -> dict:
            texts = part.column("text").cast(pa.binary()).to_pylist()
            return {"print": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

        return prints

    prints = per_text(docs, "print bigint", prepare).checkpoint()
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    linked = components(linked_fingerprints(groups.select("print"), max_bits))
    placed = groups.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    ).checkpoint()
    ids = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = placed.join(ids, "component").select("print", "component_id")
    return prints.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
