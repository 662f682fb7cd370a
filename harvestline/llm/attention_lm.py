"""Language model scores from a small causal self-attention model over subwords.

A text is read as lower-case words with a space before each, cut into
subwords by a saved tokenizer. Subwords that occur in like company share a
class. One attention layer, trained here, predicts the next subword's class
from the classes before it; corpus counts give the subword within its class.
Counts and weights come from every training text: tasks learn from their own
texts and their weights are averaged. Long texts are scored in overlapping
windows in which every subword is predicted once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.encoding import tokenizer_json, worker_encoder
from harvestline.llm.texts import fold_remainder, per_text, slices

CLASSES = 64
WIDTH = 16
HALF = 16
BATCH = 128

# Neighbours told apart when subwords are put in classes: the most frequent ones, and all others as one.
MARKS = 128
# Times the weights of all tasks are averaged; each time follows another share of the texts.
ROUNDS = 4
# Subwords a task learns from, at least, if there are so many; fewer in all are gone through repeatedly.
TASK_SUBWORDS = 2_000_000
# Most frequent words whose counts every task holds for the base score; others are looked up by a join.
COMMON_WORDS = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``HALF`` places in texts that lie in a row, and its text."""
    each = -(-sizes // HALF)
    text = np.repeat(np.arange(len(sizes)), each)
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return (np.cumsum(sizes) - sizes)[text] + within * HALF, text


@dataclass
class AttentionModel:
    """Tables by class for queries, keys and values, distance weights, and the output weights.

    ``of`` gives each subword's class and ``inside`` the log10 of its share of it.
    """

    of: np.ndarray
    inside: np.ndarray
    tables: dict[str, np.ndarray]

    def scores(self, targets: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
        """log10 probability of every subword of texts given in a row, the end mark included."""
        classes = self.of[targets]
        found = self.inside[targets].astype(np.float64)
        begin, text = _windows(sizes)
        for i in range(0, len(begin), BATCH):
            before, known, asked = _look(classes, sizes, self.of[end], begin[i:i + BATCH], text[i:i + BATCH])
            logits = self._forward(before, known)[0]
            chosen = np.take_along_axis(logits, classes[asked][..., None], -1)[..., 0]
            predicted = (chosen - np.log(np.exp(logits).sum(-1))) / np.log(10)
            real = known[:, HALF:]
            found[asked[real]] += predicted[real]
        return found

    def _forward(self, classes: np.ndarray, known: np.ndarray):
        """Logits for the second half of each window, every place seeing the half window before it and itself."""
        t = self.tables
        pairs = classes[:, HALF:, None] * CLASSES + classes[:, None, :]
        weights = np.exp(np.clip(t["q"] @ t["k"].T, -30, 30)).ravel()[pairs]
        weights *= np.exp(np.clip(t["far"], -30, 30))[_DISTANCE] * _SEEN
        weights *= known[:, None, :]
        weights /= weights.sum(-1, keepdims=True) + 1e-9
        mixed = weights @ t["v"][classes]
        logits = np.clip(mixed @ t["out"] + t["next"][classes[:, HALF:]], -40, 40)
        return logits, (pairs, weights, mixed)

    def learn(self, classes: np.ndarray, known: np.ndarray, wanted: np.ndarray, asked: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of the classes ``wanted`` at the places ``asked``."""
        t = self.tables
        logits, (pairs, weights, mixed) = self._forward(classes, known)
        gap = np.exp(logits).reshape(-1, CLASSES)
        gap /= gap.sum(-1, keepdims=True)
        gap[np.arange(len(gap)), wanted.ravel()] -= 1
        gap *= asked.reshape(-1, 1) / gap.dtype.type(max(asked.sum(), 1))
        into = (gap @ t["out"].T).reshape(mixed.shape)
        sway = weights * (into @ t["v"][classes].transpose(0, 2, 1))
        sway -= weights * sway.sum(-1, keepdims=True)
        match = np.bincount(pairs.ravel(), sway.ravel(), CLASSES**2).reshape(CLASSES, CLASSES)

        def by_class(index: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.eye(CLASSES, dtype=rows.dtype)[index.ravel()].T @ rows.reshape(index.size, -1)

        return {
            "q": match @ t["k"],
            "k": match.T @ t["q"],
            "v": by_class(classes, weights.transpose(0, 2, 1) @ into),
            "far": np.bincount(_DISTANCE.ravel(), sway.sum(0).ravel(), HALF + 1),
            "out": mixed.reshape(-1, WIDTH).T @ gap,
            "next": by_class(classes[:, HALF:], gap),
        }

    def train(self, parts: Iterator[tuple[np.ndarray, np.ndarray]], end: int, rate: float, repeats: int) -> int:
        """Adjust the tables to every place of some texts, given in parts as to ``scores``; return the number of places."""
        rng = np.random.default_rng(0)
        slope = {n: np.zeros_like(a) for n, a in self.tables.items()}
        power = {n: np.zeros_like(a) for n, a in self.tables.items()}
        step = places = 0
        for ids, sizes in parts:
            classes = self.of[ids]
            begin, text = _windows(sizes)
            places += len(ids)
            for _ in range(repeats):
                order = rng.permutation(len(begin))
                for i in range(0, len(order), BATCH):
                    pick = order[i:i + BATCH]
                    before, known, asked = _look(classes, sizes, self.of[end], begin[pick], text[pick])
                    step += 1
                    for n, g in self.learn(before, known, classes[asked], known[:, HALF:]).items():
                        slope[n] += 0.1 * (g - slope[n])
                        power[n] += 0.01 * (g * g - power[n])
                        change = slope[n] / (1 - 0.9**step) / (np.sqrt(power[n] / (1 - 0.99**step)) + 1e-8)
                        self.tables[n] -= (rate * change).astype(np.float32)
        return places


def _look(classes: np.ndarray, sizes: np.ndarray, start: int, begin: np.ndarray, text: np.ndarray):
    """For some windows: the class before each place, which places are in the window's text, and the places asked for."""
    last = np.cumsum(sizes)
    at = begin[:, None] + np.arange(-HALF, HALF)
    known = (at >= (last - sizes)[text, None]) & (at < last[text, None])
    before = np.where(at > (last - sizes)[text, None], classes[np.clip(at - 1, 0, len(classes) - 1)], start)
    return before, known, np.clip(at[:, HALF:], 0, len(classes) - 1)


_DISTANCE = np.clip(np.arange(HALF)[:, None] + HALF - np.arange(2 * HALF), 0, HALF)
_SEEN = (np.arange(2 * HALF) <= np.arange(HALF)[:, None] + HALF) & (np.arange(2 * HALF) >= np.arange(HALF)[:, None])


def subword_classes(near: np.ndarray, counts: np.ndarray, rounds: int = 12) -> np.ndarray:
    """A class for every subword by ``near``, how often it has each marked neighbour."""
    # Subwords seldom seen lean to the neighbours of all, so that chance does not class them.
    near = near.astype(np.float32) + (20 * near.sum(0) / max(near.sum(), 1) + 1e-9).astype(np.float32)
    near = np.sqrt(near / near.sum(1, keepdims=True))
    weight = np.sqrt(counts).astype(np.float32)[:, None]
    centres = near[np.argsort(-counts, kind="stable")[:CLASSES]]
    centres = np.pad(centres, ((0, CLASSES - len(centres)), (0, 0)))
    for _ in range(rounds):
        chosen = (-2 * near @ centres.T + (centres**2).sum(1)).argmin(1)
        member = np.eye(CLASSES, dtype=np.float32)[chosen] * weight
        mass = member.sum(0)[:, None]
        centres = np.where(mass > 0, member.T @ near / np.maximum(mass, 1e-9), centres)
    return chosen


def starting_model(of: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> AttentionModel:
    """A model that knows only how often a class follows another (``pairs``) and each subword's share of its class."""
    rng = np.random.default_rng(0)
    mass = np.bincount(of, counts + 0.5, CLASSES)
    tables = {n: rng.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for n in ("q", "k", "v")}
    tables |= {"far": np.zeros(HALF + 1, np.float32), "out": rng.normal(0, 0.1, (WIDTH, CLASSES)).astype(np.float32)}
    follows = pairs + np.maximum(mass, 0.5) / mass.sum()
    tables["next"] = np.log(follows / follows.sum(1, keepdims=True)).astype(np.float32)
    return AttentionModel(of, np.log10((counts + 0.5) / mass[of]), tables)


def _kind(end: int) -> type:
    """The number type in which subwords up to ``end`` are stored."""
    return np.uint16 if end < 1 << 16 else np.uint32


def _stored(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of rows with the subwords in their column ``ids`` in a row, and how many each row has."""
    kind = _kind(end)
    for part in slices(batches, column="ids"):
        column = part.column("ids")
        ids = np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64)
        yield part, ids, pc.binary_length(column).to_numpy() // np.dtype(kind).itemsize


def _summed(texts: DataFrame, end: int, size: int, places) -> np.ndarray:
    """How often ``places(before, ids)`` names each of ``size`` places, over all texts; ``before`` is the subword before each."""

    def count(batches):
        seen = np.zeros(size, np.int64)
        for _, ids, _ in _stored(batches, end):
            for named in places(np.append(end, ids[:-1]), ids):
                np.add.at(seen, named, 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"at": pa.array(used), "n": pa.array(seen[used])})

    found = texts.select("ids").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total


def fit(texts: DataFrame, end: int) -> AttentionModel:
    """Train on all rows of ``texts``: ``row``, a number, and ``ids``, the stored subwords closed by the end mark."""
    spark = texts.sparkSession
    counts = _summed(texts, end, end + 1, lambda before, ids: [ids])
    mark = np.full(end + 1, MARKS - 1)
    common = np.argsort(-counts, kind="stable")[:MARKS - 1]
    mark[common] = np.arange(len(common))
    wide = 2 * MARKS
    near = _summed(texts, end, (end + 1) * wide, lambda a, b: [b * wide + mark[a], a * wide + MARKS + mark[b]])
    of = subword_classes(near.reshape(-1, wide), counts)
    pairs = _summed(texts, end, CLASSES**2, lambda a, b: [of[a] * CLASSES + of[b]])
    model = starting_model(of, counts, pairs.reshape(CLASSES, CLASSES))
    total = int(counts.sum())
    repeats = -(-TASK_SUBWORDS // max(total, TASK_SUBWORDS // 100))
    tasks = max(1, total // TASK_SUBWORDS)
    for turn in range(ROUNDS):
        held, rate = spark.sparkContext.broadcast(model), 0.02 * (1 - turn / ROUNDS)

        def learn(batches):
            own = AttentionModel(held.value.of, held.value.inside, {n: a.copy() for n, a in held.value.tables.items()})
            places = own.train(((ids, sizes) for _, ids, sizes in _stored(batches, end)), end, rate, repeats)
            if places:
                flat = np.concatenate([a.ravel() for a in own.tables.values()]).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(flat)), "w": flat * places, "n": np.full(len(flat), places)})

        share = texts.where(F.pmod("row", F.lit(ROUNDS)) == turn).select("ids").coalesce(tasks)
        learned = share.mapInArrow(learn, "at bigint, w double, n bigint").groupBy("at").agg((F.sum("w") / F.sum("n")).alias("w")).toArrow()
        if learned.num_rows:
            flat = learned.sort_by("at")["w"].to_numpy().astype(np.float32)
            cuts = np.cumsum([a.size for a in model.tables.values()])[:-1]
            parts = zip(model.tables.items(), np.split(flat, cuts))
            model = AttentionModel(of, model.inside, {n: new.reshape(a.shape) for (n, a), new in parts})
    return model


def _subwords(encoder, texts: list[list[str]], end: int) -> tuple[np.ndarray, np.ndarray]:
    """Subwords of texts given as words, in a row, each text closed by the end mark, and how many each text has."""
    flat = [" " + w for words in texts for w in words]
    ids, sizes = encoder.encode_words(flat)
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    sums = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.cumsum(counts)
    own = sums[ends] - sums[ends - counts]
    return np.insert(ids.astype(np.int64), np.cumsum(own), end), own + 1


def _words(text: bytes) -> list[str]:
    return [w.decode() for w in text.lower().split()]


def score_texts(docs: DataFrame, tokenizer_path: str, held_out_fold: int = 1) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``) by models of the texts outside one fold.

    Tokens are words in lower case and an end token per text. Returns
    ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts) and ``score`` (the sum of the attention model's log10 probabilities of
    all subwords and the end mark). A NULL text is empty and has only the end
    token; repeated rows agree; an empty table gives an empty result. Words are matched by 64-bit hashes.
    """
    spark = docs.sparkSession
    held_out = fold_remainder() == held_out_fold
    training = docs.where(~held_out).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lower = F.translate("text", _UPPER, _LOWER)
    words = training.select(F.explode(F.split(lower, r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    n_words, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    n_docs = training.count()
    total, known_words = n_words + n_docs, distinct + (n_docs > 0)
    definition = tokenizer_json(spark, tokenizer_path)
    end = worker_encoder(definition.value).tokenizer.get_vocab_size()
    common = {r["word"]: r["c"] for r in counts.where("c > 1").orderBy(F.desc("c"), "word").limit(COMMON_WORDS).collect()}
    common = spark.sparkContext.broadcast(common)

    def prepare():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, held, digest = worker_encoder(definition.value), common.value, xxhash.xxh64_intdigest

        def encode(part: pa.RecordBatch) -> dict:
            texts = [_words(t) for t in part.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            flat = [w for words in texts for w in words]
            seen = np.fromiter((held.get(w, 0) for w in flat), np.float64, len(flat))
            ends = np.cumsum(sizes)
            sums = np.concatenate([[0.0], np.cumsum(np.where(seen > 0, np.log10(seen + 0.5), 0))])
            rare = np.flatnonzero(seen == 0)
            hashes = np.array([digest(flat[i].encode(), 42) for i in rare], np.uint64).view(np.int64)
            cut = np.searchsorted(rare, np.concatenate([[0], ends])).astype(np.int32)
            targets, own = _subwords(encoder, texts, end)
            stored = targets.astype(_kind(end))
            places = np.concatenate([[0], np.cumsum(own) * stored.itemsize]).astype(np.int32)
            return {
                "n_words": sizes,
                "common_score": sums[ends] - sums[ends - sizes],
                "rare": pa.ListArray.from_arrays(pa.array(cut), pa.array(hashes)),
                "ids": pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(places), pa.py_buffer(stored)]),
            }

        return encode

    columns = "n_words bigint, common_score double, rare array<bigint>, ids binary"
    made = per_text(docs.select("*", F.monotonically_increasing_id().alias("row")), columns, prepare, keep=("doc_id", "row"))
    made = made.checkpoint()
    model = spark.sparkContext.broadcast(fit(made.where(~held_out), end))
    kept = ["doc_id", "row", "n_words", "common_score"]

    def attend(batches):
        for part, ids, sizes in _stored(batches, end):
            score = np.add.reduceat(model.value.scores(ids, sizes, end), np.cumsum(sizes) - sizes)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(score)], [*kept, "score"])

    fields = ", ".join(f"{c} {made.schema[c].dataType.simpleString()}" for c in kept)
    scored = made.select(*kept, "ids").mapInArrow(attend, f"{fields}, score double")
    hashed = counts.select(F.xxhash64("word").alias("hash"), "c")
    rare = made.select("row", F.explode("rare").alias("hash")).join(hashed, "hash", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_score"), F.sum(F.col("c").isNull().cast("bigint")).alias("unknown")
    )
    n_tokens = F.col("n_words") + 1
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + F.log10(F.lit(n_docs + 0.5))
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), n_tokens.alias("n_tokens"),
        (n_tokens - F.coalesce("unknown", F.lit(0)) - int(n_docs == 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (base - n_tokens * F.log10(F.lit(total + 0.5 * (known_words + 1)))).alias("base_score"), "score",
    )
