"""Quality classifier learned from trusted positive documents and unlabelled text.

Only documents marked good are trusted; everything else is a mixture of good
and poor text. With the share of good text in the mixture (the class prior)
known, the risk of calling poor text good can be written without poor
examples: what unlabelled text costs as a negative, less what its good part
costs. The estimate is kept from falling below zero, which is where a model
starts to fit the positives' peculiarities instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.line_labels import SPACE, SYMBOLS
from harvestline.llm.texts import per_text

# Trusted texts the model is fitted on, at most; unlabelled texts all count.
TRUSTED_DOCS = 20_000

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))


def text_features(text: bytes) -> tuple[float, ...]:
    """What a text looks like: length, letter case, symbols, and repetition of words and lines."""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return (1.0,) + (0.0,) * 23
    share = lambda chars: (size - len(text.translate(None, chars))) / size
    upper, lower = share(_UPPER), share(_LOWER)
    shouting = upper / (upper + lower + 1e-9)
    symbols, digits, marks = share(SYMBOLS), share(b"0123456789"), share(b"!?")
    stops = (text.count(b".") + text.count(b"!") + text.count(b"?")) / n
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    pairs = len(set(zip(words, words[1:]))) / max(n - 1, 1)
    twins = sum(map(bytes.__eq__, words, words[1:])) / n
    distinct = len(set(words)) / n ** 0.85
    repeated_lines = 1 - len(set(lines)) / len(lines)
    wordy = np.log1p(n) / 10
    root = lambda v: float(v) ** 0.5
    return (
        0.0, wordy, wordy**2, min(size / n, 30) / 10, shouting, root(shouting), float(shouting > 0.3),
        root(symbols), min(20 * symbols, 1), root(digits), min(20 * digits, 1), root(marks), min(20 * marks, 1),
        min(stops, 1.5), root(min(stops, 1.5)), distinct, distinct**2, pairs, pairs**4, root(twins), min(5 * twins, 1),
        root(repeated_lines), min(n / len(lines), 200) / 200, root(text.count(b"http") / n),
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic weights over features scaled by ``middle`` and ``spread``."""

    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that each text is good."""
        scaled = np.clip((features - self.middle) / self.spread, -8, 8)
        # Summed row by row: a matrix product may round equal rows differently by their place.
        return _chance((scaled * self.weights[1:]).sum(1) + self.weights[0])


# Adds up a function of feature rows over all unlabelled texts.
Total = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _poor_terms(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Number of rows, loss of calling them poor, its slope and its curvature, in a row."""
    z = x @ w
    p = _chance(z)
    curve = (x * (p * (1 - p))[:, None]).T @ x
    return np.concatenate([[len(x), np.logaddexp(0, z).sum()], x.T @ p, curve.ravel()])


def _least_risk(a: np.ndarray, total: Total, prior: float | None, steps: int = 25) -> np.ndarray:
    """Weights of least risk by Newton's method; every step reads all unlabelled texts once.

    ``a`` holds the trusted rows. With a ``prior``, the part of the risk that
    stands for poor text is the unlabelled texts' less that of their good
    share; a step that takes it below zero or raises the risk is halved.
    Without one, unlabelled texts simply count as poor.
    """
    # The weights are held near zero as if by one row, which matters only where few texts are trusted.
    width, penalty = a.shape[1], 1e-3 + 1 / len(a)
    best, w, move, least = np.zeros(width), np.zeros(width), np.zeros(width), np.inf
    for _ in range(steps):
        n, loss, *rest = total(lambda x: _poor_terms(x, w))
        slope, curve = np.array(rest[:width]) / n, np.reshape(rest[width:], (width, width)) / n
        z = a @ w
        if prior is None:
            poor, good = loss / n, np.logaddexp(0, -z).mean()
            p = _chance(z)
            slope, curve = slope - a.T @ (1 - p) / len(a), curve + (a * (p * (1 - p))[:, None]).T @ a / len(a)
        else:
            # The curvatures of a trusted row's two losses cancel out, and their slopes add up to a constant.
            poor, good = loss / n - prior * np.logaddexp(0, z).mean(), prior * np.logaddexp(0, -z).mean()
            slope = slope - prior * a.mean(0)
        risk = poor + good + penalty / 2 * w @ w
        if poor < 0 or risk > least + 1e-12:
            move = move / 2
        else:
            done = least - risk < 1e-6
            best, least = w, risk
            move = -np.linalg.solve(curve + penalty * np.eye(width), slope + penalty * w)
            if done:
                break
        w = best + move
    return best


def estimate_prior(a: np.ndarray, total: Total) -> float:
    """The share of good text in unlabelled text.

    Wherever only good text lies, the mixture holds exactly the prior's share
    of what the trusted texts hold. A first classifier orders the texts, and
    the least ratio of the two over its upper parts, each with at least a
    fifth of the trusted texts, bounds the prior.
    """
    w = _least_risk(a, total, None)
    trusted = np.sort(a @ w)
    cuts = np.quantile(trusted, np.linspace(0.0, 0.8, 41))
    below = total(lambda x: np.append(np.searchsorted(np.sort(x @ w), cuts), len(x)))
    ratio = (1 - below[:-1] / below[-1]) / (1 - np.searchsorted(trusted, cuts) / len(trusted))
    return float(np.clip(ratio.min(), 0.05, 0.99))


def fit(trusted: np.ndarray, total: Total, prior: float | None = None) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model.

    ``trusted`` are feature rows and ``total`` adds up over all unlabelled
    ones. ``prior`` is estimated when not given. Without trusted or unlabelled
    texts every text scores 0.5.
    """
    width = trusted.shape[1]
    sums = total(lambda f: np.concatenate([[len(f)], f.sum(0), (f**2).sum(0)]))
    if not len(trusted) or not len(sums) or not sums[0]:
        return QualityModel(np.zeros(width + 1), np.zeros(width), np.ones(width), 0.5)
    middle = sums[1:width + 1] / sums[0]
    spread = np.sqrt(np.maximum(sums[width + 1:] / sums[0] - middle**2, 0)) + 1e-3
    scale = lambda f: np.hstack([np.ones((len(f), 1)), np.clip((f - middle) / spread, -8, 8)])
    a, scaled = scale(trusted), lambda use: total(lambda f: use(scale(f)))
    prior = estimate_prior(a, scaled) if prior is None else prior
    return QualityModel(_least_risk(a, scaled, prior), middle, spread, prior)


def _rows(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found)).reshape(len(found), len(text_features(b"")))


def _total(features: DataFrame) -> Total:
    """Sums over the column ``f`` of ``features``, added up where the rows are."""

    def total(use: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [use(_rows(batch.column("f").to_pylist())) for batch in batches if batch.num_rows]
            if sums:
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums[0]), dtype=np.int32), "part": np.sum(sums, 0, float)})

        parts = features.select("f").mapInArrow(run, "at int, part double")
        return np.array([r["whole"] for r in parts.groupBy("at").agg(F.sum("part").alias("whole")).orderBy("at").collect()])

    return total


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRUSTED_DOCS) -> QualityModel:
    """Learn from up to ``most`` trusted documents, chosen by their id's hash, and from all text of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``, where 1 marks a trusted document. An id with several labels
    is trusted only if all are 1; a NULL id never is. The unlabelled text is
    every row of ``docs``, as it is found on the web, trusted ones included.
    """

    def prepare():
        return lambda part: {
            "f": [np.array(text_features(t)).tobytes() for t in part.column("text").cast(pa.binary()).to_pylist()]
        }

    features = per_text(docs, "f binary", prepare).checkpoint()
    good = labels.groupBy("doc_id").agg(F.min(F.coalesce("quality", F.lit(0))).alias("good")).where("good = 1")
    trusted = features.join(good, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "f").limit(most).select("f")
    return fit(_rows([bytes(r["f"]) for r in trusted.collect()]), _total(features))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the chance that the text is good, and ``predicted`` is 1 from
    ``threshold`` on. A NULL text is scored as an empty one; only the text
    counts, so repeated rows agree; an empty table gives an empty result.
    """

    def prepare():
        def score(part: pa.RecordBatch) -> dict:
            features = np.array([text_features(t) for t in part.column("text").cast(pa.binary()).to_pylist()])
            found = model.score(features)
            return {"score": found, "predicted": (found >= threshold).astype(np.int32)}

        return score

    return per_text(docs, "score double, predicted int", prepare)
