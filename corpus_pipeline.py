"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents its predecessor kept and is written to the
shared checkpoint folder before the next one reads them, so a lost executor
costs at most part of one stage. ``run`` applies all of ``STAGES`` to the
``documents`` table of a folder and returns the packed sequences.

All stages but the last return whole rows with all columns they came with,
whatever their names, and take an empty table to an empty one. Rows are told
apart by their place in the files: rows with a NULL or repeated id are judged
each by its own text, and a NULL text like an empty one. Of equal texts, the
row that is read first counts as the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.config import run_folder
from harvestline.llm import decontaminate, jobs, line_dedup, quality, simhash
from harvestline.operators.common import checked_broadcast

def _numbered(docs: DataFrame) -> DataFrame:
    """``row``, all columns of a row, and ``number``, the same whenever the files of ``docs`` are read."""
    return docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))


def _by_row(docs: DataFrame) -> DataFrame:
    """Row numbers as ``doc_id``, so that operators tell repeated and NULL ids apart."""
    return _numbered(docs).select(F.col("number").alias("doc_id"), "row.text")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers are in ``rows``."""
    dropped = checked_broadcast(rows.select(F.col("doc_id").alias("number")), row_bytes=32)
    return _numbered(docs).join(dropped, "number", "left_anti").select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = quality.score_quality(_by_row(docs), quality.fit_quality_model(docs, labels))
    return _without(docs, scored.where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those with nothing else are left out."""
    cleaned = line_dedup.remove_repeated_lines(docs).where("not emptied").select("row.*")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    return _without(docs, simhash.near_copies(_by_row(docs), shingle=4, max_bits=4).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontaminate.contamination(_by_row(docs), items, window=10).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' places in training sequences."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
