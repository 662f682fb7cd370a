"""Removing lines that repeat an earlier line of the corpus, word for word or nearly.

An exact set-similarity join over the lines' words. Each line's words are put
in order of rarity. Two lines of Jaccard similarity ``t`` must share one of the
first few (prefix filter), at places that leave enough words to share
(positional filter), and be of similar length (length filter). 128 parities of
each set rule out most of the pairs left; the others are verified on their
whole sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.operators.common import checked_broadcast, materialize

SIMILARITY = 0.8

# The first comparison is for pairs of rare words that more than CROWD lines have. It looks at the first
# PAIRS pairs of each line and compares with LEADERS early lines for each.
# These decide the work left for the second comparison, never the result.
PAIRS = 6
CROWD = 16
LEADERS = 8

# Words are counted by the last bits of their hash: the counts fill one small
# table at any corpus size and only decide the order, never the result.
COUNTER_BITS = 18

# Lines are compared with all earlier ones in this many rounds, each for a share of the words,
# so that only one share of the lists of lines by word is on disk at a time.
ROUNDS = 6

# What comparisons know of a line.
OUTLINE = ["doc_id", "line_no", "line", "size", "low_bits", "high_bits"]

DOC = ["doc_a", "doc_b"]


def _row_key() -> list[Column]:
    """Two hashes equal for repeated rows only, and never NULL."""
    return [F.xxhash64("doc_id", "text").alias("doc_a"), F.xxhash64("text", F.lit(1), "doc_id").alias("doc_b")]


def _place() -> Column:
    """Where a line stands in the corpus; sorts in corpus order."""
    return F.struct("doc_id", "line_no", *DOC).alias("place")


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_a, doc_b, line_no, line, tokens``: every line with a word, its hash and those of its distinct words; in lower case."""
    # Keys are taken before the lines are laid out, so that a long text is hashed once and not once a line.
    cut = docs.select("doc_id", *_row_key(), F.split(F.lower("text"), "\n").alias("cut"))
    split = cut.select("doc_id", *DOC, F.posexplode_outer("cut").alias("line_no", "words"))
    return split.where(F.col("words").rlike(r"\S")).select("doc_id", *DOC, "line_no", F.xxhash64("words").alias("line"), _tokens("words").alias("tokens"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _split(words: str) -> Column:
    # Few lines hold white space other than spaces, and replacing it takes longer than looking for it.
    other = reduce(or_, (F.contains(F.col(words), F.lit(c)) for c in "\t\r\x0b\f"))
    return F.split(F.when(other, F.translate(words, "\t\r\x0b\f", "    ")).otherwise(F.col(words)), " ")


def _tokens(words: str) -> Column:
    """Hashes of a line's distinct words."""
    return F.array_distinct(F.transform(F.array_remove(_split(words), ""), lambda w: F.xxhash64(w)))


def _bucket(token: Column) -> Column:
    return token.bitwiseAND(F.lit((1 << COUNTER_BITS) - 1))


def _rarity_levels(lines: DataFrame) -> Column:
    """For each counter, how many lines have its words on a scale of powers of two; an array literal."""
    levels = ["0"] * (1 << COUNTER_BITS)
    tokens = lines.select(F.explode("tokens").alias("token"))
    counts = tokens.groupBy(_bucket(F.col("token")).alias("bucket")).count().toArrow()
    for bucket, count in zip(*(column.to_pylist() for column in counts.columns)):
        levels[bucket] = str(count.bit_length())
    return F.split(F.lit(",".join(levels)), ",").cast("array<tinyint>")


def _bits(tokens: str) -> tuple[Column, Column]:
    """128 parities of a set. Two sets differ in at least as many tokens as their parities differ in bits."""
    def parities(counted: Callable[[Column], Column]) -> Column:
        flip = lambda held, t: held.bitwiseXOR(F.call_function("shiftleft", counted(t), t.bitwiseAND(F.lit(63)).cast("int")))
        return F.aggregate(tokens, F.lit(0).cast("bigint"), flip)

    high = parities(lambda t: F.shiftright(t, 6).bitwiseAND(F.lit(1)))
    return parities(lambda t: F.lit(1).cast("bigint")).bitwiseXOR(high), high


def _prefixes(lines: DataFrame, similarity: float) -> DataFrame:
    """``OUTLINE + prefix``: each line's number of words and the rarest ones, one of which any similar line shares."""
    levels = _rarity_levels(lines)
    ranked = F.sort_array(F.transform(
        "tokens", lambda t: F.shiftleft(F.get(levels, _bucket(t).cast("int")).cast("bigint"), 56).bitwiseOR(F.shiftrightunsigned(t, 8)),
    ))
    low, high = _bits("tokens")
    size = F.size("tokens")
    length = (size - F.ceil(similarity * size - 1e-9) + 1).cast("int")
    return lines.select(
        "line", "doc_id", "line_no", size.alias("size"), low.alias("low_bits"), high.alias("high_bits"), F.slice(ranked, F.lit(1), length).alias("prefix")
    )


def _alike(x: str, y: str, similarity: float) -> Column:
    """Whether ``y`` stands before ``x`` and their sizes and parities allow them to be similar."""
    place = lambda side: F.struct(f"{side}.doc_id", f"{side}.line_no", f"{side}.line")
    # The size of a settled line is negative, which fails the length filter for it as the later line only.
    a, b = F.col(f"{x}.size"), F.abs(f"{y}.size")
    length = (a >= similarity * b - 1e-9) & (b >= similarity * a - 1e-9)
    differ = sum(F.bit_count(F.col(f"{x}.{half}").bitwiseXOR(F.col(f"{y}.{half}"))) for half in ("low_bits", "high_bits"))
    return length & (differ <= (1 - similarity) / (1 + similarity) * (a + b) + 1e-9) & (place(x) > place(y))


def _pairs(joined: DataFrame) -> DataFrame:
    return materialize(joined.select(F.col("x.line").alias("a"), F.col("y.line").alias("b")).distinct())


def _in_crowds(prefixes: DataFrame) -> DataFrame:
    """``OUTLINE + pair``: lines by the pairs of neighbours in their prefix that more than ``CROWD`` lines have."""
    # A prefix of one word makes a pair with nothing.
    pairs = [F.when((F.size("prefix") > n + 1) | F.lit(n == 0), F.xxhash64(F.get("prefix", F.lit(n)), F.get("prefix", F.lit(n + 1)))) for n in range(PAIRS)]
    sizes = prefixes.select(F.explode(F.array(*pairs)).alias("pair")).where("pair is not null").groupBy("pair").count()
    crowds = checked_broadcast(sizes.where(F.col("count") > CROWD).select("pair"), row_bytes=32)
    return materialize(prefixes.select(*OUTLINE, F.explode(F.array(*pairs)).alias("pair")).join(crowds, "pair"))


def _with_earliest(prefixes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of a line and a few early ones, where many lines have the same rare words side by side.

    The early ones are the first of each share of the lines, dealt by hash: an
    edited copy may resemble another copy, but not the very first.
    """
    crowded = _in_crowds(prefixes)
    first = crowded.groupBy("pair", (F.col("line") % LEADERS).alias("leader")).agg(F.min(F.struct(*OUTLINE)).alias("y"))
    earliest = checked_broadcast(first.select("pair", "y.*"), row_bytes=256)
    return _pairs(crowded.alias("x").join(earliest.alias("y"), (F.col("x.pair") == F.col("y.pair")) & _alike("x", "y", similarity)))


def _with_all_earlier(prefixes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of lines, ``b`` the earlier one, that share a word of their prefixes and pass all filters."""
    postings = prefixes.select(*OUTLINE, F.posexplode("prefix").alias("at", "word"))
    x, y = postings.alias("x"), postings.alias("y")
    # Seen from the first word two lines share, they can share no more than what is left of either.
    left = F.least(F.abs("x.size") - F.col("x.at"), F.abs("y.size") - F.col("y.at"))
    enough = left >= similarity / (1 + similarity) * (F.abs("x.size") + F.abs("y.size")) - 1e-9
    met = (F.col("x.word") == F.col("y.word")) & enough & _alike("x", "y", similarity)
    share = lambda side, n: F.pmod(F.col(f"{side}.word"), F.lit(ROUNDS)) == n
    rounds = [_pairs(x.where(share("x", n)).join(y.where(share("y", n)), met)) for n in range(ROUNDS)]
    return materialize(reduce(DataFrame.unionByName, rounds).distinct())


def _confirmed(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``line``: the later lines of ``pairs`` whose whole sets of words are similar enough."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    sets = materialize(lines.join(checked_broadcast(named, row_bytes=32), "line").select("line", "tokens").dropDuplicates(["line"]))
    both = pairs.join(sets.toDF("a", "a_tokens"), "a").join(sets.toDF("b", "b_tokens"), "b")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    total = F.size("a_tokens") + F.size("b_tokens") - common
    return materialize(both.where(common >= similarity * total - 1e-9).select(F.col("a").alias("line")).distinct())


def resembling_lines(lines: DataFrame, prefixes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``line``: the lines that resemble an earlier one.

    Where many lines share a pair of rare words, each is first compared with the
    earliest of them, which settles most of a large group of near copies without
    pairing its members. Only lines still open are then compared with all
    earlier ones.
    """
    settled = _confirmed(_with_earliest(prefixes, similarity), lines, similarity)
    known = checked_broadcast(settled.withColumn("settled", F.lit(True)), row_bytes=32)
    size = F.when(F.col("settled"), -F.col("size")).otherwise(F.col("size"))
    marked = prefixes.join(known, "line", "left").withColumn("size", size)
    return settled.unionByName(_confirmed(_with_all_earlier(marked, similarity), lines, similarity))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_a, doc_b, removed``: the numbers of the lines to remove, for rows of ``docs`` that have any.

    A line goes if an earlier line equals or resembles it, whether or not that
    one stays. Lines are ordered by ``doc_id`` (NULL first), then by line number;
    lines of different texts with the same id and number in an order of hashes.
    """
    lines = materialize(corpus_lines(docs))
    firsts = materialize(lines.groupBy("line").agg(F.min(_place()).alias("place")).select("line", "place.*"))
    at = [*DOC, "line_no"]
    copies = materialize(lines.select(*at).join(firsts.select(*at), at, "left_anti"))
    marked = checked_broadcast(copies.distinct(), row_bytes=128)
    prefixes = materialize(_prefixes(lines.join(marked, at, "left_anti"), similarity))
    later = firsts.join(resembling_lines(lines, prefixes, similarity), "line").select(*at)
    return copies.unionByName(later).groupBy(*DOC).agg(F.collect_set("line_no").alias("removed"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of any document, and how many each lost.

    ``docs`` has ``doc_id`` and ``text``; all its columns are returned, with
    ``text`` cleaned, inside the struct ``row``, next to ``n_removed`` and
    ``emptied`` (nothing but removed lines). Lines without a word stay as they
    are, and so does a NULL text. Of repeated rows all are cleaned alike: the
    copies of a row do not count as earlier lines of each other. An empty
    table gives an empty result.
    """
    removed = checked_broadcast(repeated_lines(docs, similarity), row_bytes=512)
    keyed = docs.select(F.struct("*").alias("row"), *_row_key())

    def others(cut: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(cut) - 1), "removed")
        return F.array_join(F.transform(kept, lambda i: F.get(cut, i)), "\n")

    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(_once(F.split("row.text", "\n"), others))
    return keyed.join(removed, DOC, "left").withColumn("text", text).select(
        F.col("row").withField("text", F.col("text")).alias("row"),
        F.greatest(F.size("removed"), F.lit(0)).alias("n_removed"),
        (F.col("removed").isNotNull() & ~F.coalesce("text", F.lit("")).rlike(r"\S")).alias("emptied"),
    )
