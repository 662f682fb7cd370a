"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.config import run_folder
from harvestline.llm import attention_lm as LM
from harvestline.llm import decontaminate as D
from harvestline.llm import line_dedup as LD
from harvestline.llm import line_labels as LL
from harvestline.llm import packing as P
from harvestline.llm import quality as Q
from harvestline.llm import repeated_passages as RP
from harvestline.llm import resampling as RS
from harvestline.llm import simhash as SH
from harvestline.llm import token_counts as TC
from harvestline.llm import token_files as TF
from harvestline.llm import warc as W
from harvestline.llm.texts import fold_remainder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A saved tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it passes 512 tokens."""
    return TC.token_counts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids in document order and return each one's place and checksum, read back."""
    path = run_folder(spark, "token-files")
    TF.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return TF.document_digests(spark, path)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repeat counts of every document, and whether its lines are mostly content."""
    docs = _table(spark, tables_dir, "documents")
    return LL.quality_rules(docs, LL.fit_line_model(docs, _table(spark, tables_dir, "labels")))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; documents of fold 0 are held out of learning."""
    docs = _table(spark, tables_dir, "documents")
    learning = docs.where(fold_remainder() != 0)
    model = Q.fit_quality_model(learning, _table(spark, tables_dir, "labels").where(fold_remainder() != 0))
    held_out = (fold_remainder() == 0).alias("held_out")
    return Q.score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents placed in training sequences of 2,048 tokens."""
    return pack_texts(_table(spark, tables_dir, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by their byte-level BPE tokens and an end token each; equal texts form a cluster."""
    marked = docs.select("doc_id", "text", "source", F.xxhash64(F.lower("text")).alias("cluster"))
    counted = TC.token_counts(marked, _tokenizer("byte_bpe_50k.json"), keep=("doc_id", "source", "cluster"))
    lengths = counted.withColumn("n_tokens", F.col("n_tokens") + 1).select("doc_id", "n_tokens", "source", "cluster")
    return P.pack_documents(lengths)


def derived_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text WARC records of every captured page."""
    return W.derive_records(_table(spark, tables_dir, "pages"), key="page_id", uri="url", payload="html")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return SH.near_copies(_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in each document, by runs of ten words."""
    return D.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, and how many it lost."""
    cleaned = LD.remove_repeated_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("row.doc_id", "n_removed", "emptied", "row.text")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by word counts and by the attention model; fold 1 is held out."""
    return LM.score_texts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that use words as the benchmark does first."""
    return RS.draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=10, seed=2024)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of earlier text, and the digest of the rest."""
    return RP.remove_repeated_passages(_table(spark, tables_dir, "documents"), length=100)
