"""Running per-text Python over a DataFrame in slices of bounded size, and row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text handed to Python code at once. Word lists take about ten times their text.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that a slice's ``column`` stays near ``limit`` bytes.

    A single longer text makes a slice of its own; texts are never cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        begin, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


def per_text(
    docs: DataFrame,
    outputs: str,
    prepare: Callable[[], Callable[[pa.RecordBatch], Mapping[str, object]]],
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, then ``outputs`` computed from ``text``.

    ``prepare`` runs once per task and returns the function that maps a slice
    of rows to its output columns. A NULL text arrives as an empty one.
    """
    kept = docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("text"))
    schema = ", ".join([f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in keep] + [outputs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for part in slices(batches):
            made = compute(part)
            columns = [v if isinstance(v, pa.Array) else pa.array(v) for v in made.values()]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + columns, [*keep, *made])

    return kept.mapInArrow(run, schema)


def fold_remainder(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; a NULL id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))
