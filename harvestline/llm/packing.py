"""Packing documents into sequences of fixed length without splitting more than needed.

Best fit with conflicts: a sequence (bin) takes at most one document of a
source and one of a cluster of copies, so that a training sequence mixes
sources and never repeats itself. Bins are kept in order of free space, and a
search from the first bin with enough of it goes on until a bin without a
conflict is found, which is the tightest that will do.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents packed together in one task, on average.
GROUP_DOCS = 8_192


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, taken from the largest down.

    ``sources`` and ``clusters`` are small numbers, -1 where unknown; unknown
    values conflict with nothing. No size may exceed ``capacity``.
    """
    free: list[tuple[int, int]] = []
    held: list[int] = []
    width = max(sources, default=0) + 1
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, cluster = sizes[item], sources[item], clusters[item]
        wanted = (1 << source if source >= 0 else 0) | (1 << (width + cluster) if cluster >= 0 else 0)
        at = bisect_left(free, (size, -1))
        while at < len(free) and held[free[at][1]] & wanted:
            at += 1
        if at < len(free):
            left, chosen = free.pop(at)
            held[chosen] |= wanted
        else:
            left, chosen = capacity, len(held)
            held.append(wanted)
        bins[item], offsets[item] = chosen, capacity - left
        insort(free, (left - size, chosen))
    return bins, offsets


def _numbered(values: pd.Series) -> list[int]:
    """Distinct values as 0, 1, ...; -1 for NULL."""
    return pd.factorize(values)[0].tolist()


def pack_documents(lengths: DataFrame, capacity: int = 2048, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Place documents in sequences of ``capacity`` tokens.

    ``lengths`` has ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` (equal
    for copies of a text). Returns ``doc_id, piece, first_token, n_tokens,
    bin_id, bin_offset``: a document longer than ``capacity`` is cut into full
    pieces, each a sequence of its own, and a last piece that is packed like
    other documents. Pieces of repeated rows are placed like any others. A
    document of NULL or no tokens has one empty piece. NULL sources and
    clusters conflict with nothing; an empty table gives an empty result.

    Documents are dealt at random over groups of about ``group_docs``, which
    are packed independently: a source with a third of all documents has a
    third of every group, and a group fits in a task at any input size.
    """
    # Token counts are costly; they are computed once, not again for the number of rows.
    lengths = lengths.select("doc_id", "n_tokens", "source", "cluster").checkpoint()
    kind = lengths.schema["doc_id"].dataType.simpleString()
    groups = max(1, -(-lengths.count() // group_docs))
    dealt = lengths.withColumn(
        "__group", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups))
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id"], kind="stable", ignore_index=True)
        sizes = rows["n_tokens"].fillna(0).astype("int64").to_numpy()
        full = np.maximum(-(-sizes // capacity) - 1, 0)
        rest = sizes - full * capacity
        bins, offsets = best_fit(rest.tolist(), _numbered(rows["source"]), _numbered(rows["cluster"]), capacity)
        of = np.repeat(np.arange(len(rows)), full + 1)
        piece = np.arange(len(of)) - np.repeat(np.cumsum(full + 1) - full - 1, full + 1)
        last = piece == full[of]
        # Full pieces take the bin numbers after those of the packed ones.
        number = np.where(last, np.array(bins)[of], max(bins) + np.cumsum(~last))
        return pd.DataFrame({
            "doc_id": rows["doc_id"].array[of],
            "piece": piece.astype("int32"),
            "first_token": piece * capacity,
            "n_tokens": np.where(last, rest[of], capacity),
            "bin_id": (int(rows["__group"].iloc[0]) << 32) + number,
            "bin_offset": np.where(last, np.array(offsets)[of], 0).astype("int32"),
        })

    schema = f"doc_id {kind}, piece int, first_token bigint, n_tokens bigint, bin_id bigint, bin_offset int"
    return dealt.groupBy("__group").applyInPandas(pack, schema)
