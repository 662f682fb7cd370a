"""Quality rules: lines labelled content or boilerplate in sequence, and counts of repetition.

A linear-chain conditional random field scores a document's lines together: a
line's features speak for or against content, and neighbouring lines tend to
share a label. The most likely labelling (Viterbi) gives the share of words in
content lines, which decides whether a document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.texts import per_text

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_STOPS = (b".", b"!", b"?", b":", b'"')

# Labelled documents the field is fitted on, at most, and lines of a training sequence.
TRAINING_DOCS = 2_000
TRAINING_LINES = 32

FEATURES = 13


def line_features(lines: list[bytes]) -> np.ndarray:
    """Features of the lines of one document, each between 0 and about 1; every line has a word."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        n, size = len(words), len(line)
        share = lambda chars: (size - len(line.translate(None, chars))) / size
        upper, lower = share(_UPPER), share(_LOWER)
        letters = size - line.count(b" ")
        rows.append((
            1.0,
            min(n, 40) / 40,
            min(letters / n, 20) / 20,
            upper / (upper + lower + 1e-6),
            min(10 * share(SYMBOLS), 1),
            min(10 * share(_DIGITS), 1),
            min(10 * share(b"!?"), 1),
            min(10 * share(b".,;:"), 1),
            len(set(words)) / n,
            len(set(zip(words, words[1:]))) / max(n - 1, 1),
            float(line.rstrip().endswith(_STOPS)),
            float(line in seen),
            float(n < 4),
        ))
        seen.add(line)
    return np.array(rows, np.float64).reshape(len(rows), FEATURES)


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: ``emit`` scores content against boilerplate for a line's
    features, ``stay[a, b]`` the step from label ``a`` to ``b`` (1 is content)."""

    emit: np.ndarray
    stay: np.ndarray

    @classmethod
    def all_content(cls) -> LineModel:
        """The model without evidence of boilerplate: every line is content."""
        emit = np.zeros(FEATURES)
        emit[0] = 1.0
        return cls(emit, np.zeros((2, 2)))

    def label(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The most likely labels (True for content) of documents of ``sizes`` lines, all at once."""
        order = np.argsort(-sizes, kind="stable")
        first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        content = features @ self.emit
        labels = np.zeros(len(features), bool)
        came_from = np.zeros((len(features), 2), np.int8)
        best = np.zeros((len(sizes), 2))
        longest = int(sizes[0]) if len(sizes) else 0
        open_at = np.searchsorted(-sizes, -np.arange(longest), side="left")
        for t in range(longest):
            at = first[:open_at[t]] + t
            if t:
                steps = best[:len(at), :, None] + self.stay
                came_from[at] = steps.argmax(1)
                best[:len(at)] = steps.max(1)
            best[:len(at), 1] += content[at]
        last = best.argmax(1)
        for t in range(longest - 1, -1, -1):
            at = first[:open_at[t]] + t
            labels[at] = last[:len(at)] == 1
            last[:len(at)] = came_from[at, last[:len(at)]]
        return labels


def _expected(emit: np.ndarray, stay: np.ndarray, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected labels and steps of padded sequences under the field (forward and backward sums)."""
    docs, lines, _ = x.shape
    score = np.stack([np.zeros((docs, lines)), x @ emit], -1)
    forward, backward = np.zeros((docs, lines, 2)), np.zeros((docs, lines, 2))
    forward[:, 0] = score[:, 0]
    for t in range(1, lines):
        step = np.logaddexp.reduce(forward[:, t - 1, :, None] + stay, axis=1) + score[:, t]
        forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
    for t in range(lines - 2, -1, -1):
        step = np.logaddexp.reduce(stay + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    content = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * mask
    pairs = forward[:, :-1, :, None] + stay + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
    return content, (np.exp(np.where(mask[:, 1:, None, None], pairs, -np.inf))).sum((0, 1))


def fit(sequences: list[np.ndarray], clean: np.ndarray, steps: int = 50, rounds: int = 2) -> LineModel:
    """Fit the field on documents marked clean or not.

    Lines carry no labels of their own. Lines of clean documents are content;
    those of the others start as boilerplate and are labelled anew by the
    model in each further round, since a poor document holds good lines too.
    """
    if clean.all() or not clean.any():
        return LineModel.all_content()
    parts = [(s[i:i + TRAINING_LINES], c) for s, c in zip(sequences, clean) for i in range(0, len(s), TRAINING_LINES)]
    lines = max(len(s) for s, _ in parts)
    x, mask = np.zeros((len(parts), lines, FEATURES)), np.zeros((len(parts), lines), bool)
    for i, (s, _) in enumerate(parts):
        x[i, :len(s)], mask[i, :len(s)] = s, True
    good = np.array([c for _, c in parts], bool)
    target = good[:, None] & mask
    theta, slope, power = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for turn in range(rounds):
        y = target.astype(int)
        both = mask[:, 1:] & mask[:, :-1]
        seen = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        for k in range(1, steps + 1):
            content, pairs = _expected(theta[:FEATURES], theta[FEATURES:].reshape(2, 2), x, mask)
            gap = np.concatenate([np.einsum("dlf,dl->f", x, target - content), (seen - pairs).ravel()])
            gap = gap / mask.sum() - 1e-4 * theta
            slope, power = 0.9 * slope + 0.1 * gap, 0.99 * power + 0.01 * gap**2
            theta = theta + 0.2 * (slope / (1 - 0.9**k)) / (np.sqrt(power / (1 - 0.99**k)) + 1e-8)
        model = LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))
        if turn + 1 < rounds:
            found = model.label(x[mask], mask.sum(1))
            again = np.zeros_like(mask)
            again[mask] = found
            target = np.where(good[:, None], mask, again)
            slope, power = np.zeros_like(slope), np.zeros_like(power)
    return model


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip(SPACE)]


def fit_line_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> LineModel:
    """Fit the field on up to ``most`` documents with a ``quality`` label, chosen by their id's hash.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``
    (1 for a clean document). Ids labelled more than once count as poor if any
    label says so; NULL ids and labels are left out.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("__clean"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def prepare():
        def features(part: pa.RecordBatch) -> dict:
            made = [line_features(_lines(t)) for t in part.column("text").cast(pa.binary()).to_pylist()]
            return {"features": [m.astype("<f4").tobytes() for m in made]}

        return features

    found = per_text(rows, "features binary", prepare, keep=("doc_id", "__clean")).orderBy("doc_id").collect()
    sequences = [np.frombuffer(r["features"], "<f4").reshape(-1, FEATURES).astype(float) for r in found]
    filled = [i for i, s in enumerate(sequences) if len(s)]
    clean = np.array([found[i]["__clean"] == 1 for i in filled], bool)
    return fit([sequences[i] for i in filled], clean) if filled else LineModel.all_content()


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""
    places = len(words) - window + 1
    if places < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    # Exact numbers for runs of twice the length, from pairs of numbers of half runs.
    run = 1
    while run < window:
        step = min(run, window - run)
        joined = (ids[:-step] << np.uint64(32)) | ids[step:]
        ids = np.unique(joined, return_inverse=True)[1].astype(np.uint64)
        run += step
    repeats = np.bincount(ids.astype(np.int64))[ids.astype(np.int64)] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(repeats), 1)
    np.subtract.at(edges, np.flatnonzero(repeats) + window, 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def quality_rules(docs: DataFrame, model: LineModel, min_words: int = 20, max_repeat: int = 30, min_content: float = 0.5) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``) by its words, repeats and content lines.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, content_share``. A text fails the base
    rules with fewer than ``min_words`` words, or with more than ``max_repeat``
    percent of them in repeated runs of eight; others are kept if at least
    ``min_content`` of their words are in content lines. A NULL or empty text
    has no words and fails. Each row is judged alone, so repeated rows agree
    and an empty table gives an empty result.
    """

    def prepare():
        def judge(part: pa.RecordBatch) -> dict:
            texts = part.column("text").cast(pa.binary()).to_pylist()
            points = pc.utf8_length(part.column("text")).to_pylist()
            words = [t.split() for t in texts]
            lines = [_lines(t) for t in texts]
            n_words = np.fromiter(map(len, words), np.int64, len(texts))
            repeats = np.fromiter(map(repeated_words, words), np.int64, len(texts))
            line_words = [[len(x.split()) for x in own] for own in lines]
            sizes = np.fromiter(map(len, lines), np.int64, len(lines))
            features = np.concatenate([line_features(own) for own in lines])
            content = np.where(model.label(features, sizes), np.array([n for own in line_words for n in own], np.int64), 0)
            sums = np.concatenate([[0], np.cumsum(content)])
            ends = np.cumsum(sizes)
            share = (sums[ends] - sums[ends - sizes]) / np.maximum(n_words, 1)
            failed = (n_words < min_words) | (100 * repeats > max_repeat * n_words)
            return {
                "n_words": n_words,
                "word_chars": [p - len(t) + len(t.translate(None, SPACE)) for p, t in zip(points, texts)],
                "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
                "n_dup_lines": [len(own) - len(set(own)) for own in lines],
                "n_repeat_words": repeats,
                "base_failed": failed,
                "kept": ~failed & (share >= min_content),
                "content_share": share,
            }

        return judge

    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    return per_text(docs, f"{counts}, base_failed boolean, kept boolean, content_share double", prepare)
