"""Benchmark passages in training text, found through a positional inverted index.

The index lists where the benchmark's words occur in the training text, one
row per occurrence. A window of a benchmark item occurs in a document where
its words' positions, less their places in the item, agree. The lists of each
window's rarest words are intersected first; only documents where these meet
are searched for the other words. With ``slack`` the positions may differ by
some words, which finds passages that were edited slightly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.config import run_folder
from harvestline.operators.common import checked_broadcast

# Runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RAREST = 3
DOC = ["doc_a", "doc_b"]


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"))


def _lower(word: Column | str) -> Column:
    """A-Z in lower case; other capitals stay."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def _with_doc(docs: DataFrame) -> DataFrame:
    """Adds ``doc_a, doc_b``: equal for repeated rows, different for any other rows, never NULL."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_a"), F.xxhash64("text", F.lit(1), "doc_id").alias("doc_b"))


def item_terms(items: DataFrame, window: int) -> DataFrame:
    """``item_id, item, off, word, size``: the words of each item and the length of its windows."""
    cut = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), _words("text").alias("words"))
    size = F.least(F.lit(window), F.size("words")).alias("size")
    return cut.distinct().select(
        "item_id", F.xxhash64("item_id", "words").alias("item"), size, F.posexplode("words").alias("off", "word")
    ).withColumn("word", _lower("word"))


def positional_index(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``word, doc_a, doc_b, pos`` for every occurrence in ``docs`` of the distinct ``words``."""
    each = _with_doc(docs).select(*DOC, F.posexplode(_words("text")).alias("pos", "word")).withColumn("word", _lower("word"))
    return each.join(checked_broadcast(words, row_bytes=128), "word").select("word", *DOC, "pos")


def matches(index: DataFrame, terms: DataFrame, window: int, slack: int = 0) -> DataFrame:
    """Windows of items that occur in indexed documents.

    Returns ``doc_a, doc_b, item_id, start, size, place``: the window's first
    word in the item, its length, and for ``slack`` 0 the document position of
    the item's (possibly absent) first word. With a positive ``slack`` every
    word of the window occurs within ``2 * slack + 1`` words of its place
    relative to the others, and ``place`` numbers the stretch of text.
    """
    counts = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = checked_broadcast(terms.join(F.broadcast(counts), "word"), row_bytes=192)
    shift = F.col("pos") - F.col("off")
    place = F.array(shift) if slack == 0 else F.transform(F.array(F.lit(0), F.lit(1)), lambda k: F.floor(shift / (slack + 1)) + k)

    ahead = Window.partitionBy("item").orderBy("off").rangeBetween(0, window - 1)
    inside = F.collect_list(F.struct("n", "off", "word")).over(ahead)
    whole = known.withColumn("inside", inside).where(F.size("inside") == F.col("size"))
    rare = whole.select("item", "size", F.explode(F.slice(F.array_sort("inside"), 1, RAREST)).alias("t"))
    rare = rare.select("item", "size", "t.off", "t.word").distinct()
    met = (
        index.join(F.broadcast(rare), "word").select(*DOC, "item", "size", "off", F.explode(place).alias("place"))
        .groupBy(*DOC, "item", "place").agg(F.count_distinct("off").alias("met"), F.first("size").alias("size"))
        .where(F.col("met") >= F.least("size", F.lit(RAREST))).select(*DOC, "item", "place").checkpoint()
    )
    nearby = index.join(checked_broadcast(met.select(*DOC).distinct(), row_bytes=64), DOC)
    found = (
        nearby.join(met.select(*DOC, "item").distinct(), DOC).join(F.broadcast(known), ["item", "word"])
        .select(*DOC, "item", "item_id", "size", "off", F.explode(place).alias("place"))
        .join(met, [*DOC, "item", "place"], "left_semi")
        .groupBy(*DOC, "item", "item_id", "size", "place").agg(F.sort_array(F.collect_set("off")).alias("offs"))
    )
    runs = F.filter(F.transform("offs", lambda x, i: F.when(F.get("offs", i + F.col("size") - 1) == x + F.col("size") - 1, x)), lambda x: x.isNotNull())
    return found.select(*DOC, "item_id", F.explode(runs).alias("start"), "size", "place")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark items found word for word in each document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Words are runs of letters and digits in lower case. An item
    occurs where ``window`` consecutive words of it do, or all its words if it
    has fewer. Returns for every row of ``docs``: ``doc_id, n_words``, ``n_hit``
    (words inside an occurrence), ``n_items``, ``items_sha256`` (of the sorted
    item ids, joined with commas) and ``contaminated``.

    NULL texts have no words; NULL item ids count as an empty id; repeated
    rows of ``docs`` get equal results. Without documents the result is empty,
    without items nothing is contaminated. The index is written to the shared
    checkpoint folder.
    """
    spark = docs.sparkSession
    terms = item_terms(items, window).checkpoint()
    path = run_folder(spark, "positional-index")
    positional_index(docs, terms.select("word").distinct()).write.parquet(path)
    found = matches(spark.read.parquet(path), terms, window).checkpoint()
    begin = F.col("place") + F.col("start")
    hit = found.select(*DOC, F.explode(F.sequence(begin, begin + F.col("size") - 1)).alias("pos")).distinct()
    by_doc = hit.groupBy(*DOC).agg(F.count(F.lit(1)).alias("n_hit")).join(
        found.groupBy(*DOC).agg(F.sort_array(F.collect_set("item_id")).alias("ids")), DOC
    )
    return (
        _with_doc(docs).select("doc_id", *DOC, F.size(_words("text")).cast("bigint").alias("n_words"))
        .join(by_doc, DOC, "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.greatest(F.size("ids"), F.lit(0)).cast("bigint").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
