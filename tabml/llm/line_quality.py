"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad.  What speaks for either is measured on the line itself and on the
lines before and after it (:data:`MEASURES`), and neighbouring lines tend to share their label.
Forward-backward gives the probability of each line being good; their mean, weighted by the
lines' lengths, is calibrated to the rate of good documents.

Only whole documents are labelled.  The lines of a good document are good; those of a bad one
are bad unless a first fit without neighbours finds them good, and one of them always is bad.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, StructField, StructType

from tabml.llm.batches import attach
from tabml.llm.examples import labelled_examples

# Measures of a line and the borders between the levels they are read as.
MEASURES: dict[str, tuple[float, ...]] = {
    "words": (1, 3, 6, 12, 25, 50),
    "share of distinct words": (0.2, 0.4, 0.6, 0.8, 0.95),
    "characters a word": (2, 4, 6, 8, 12),
    "share of symbols": (0.005, 0.02, 0.05, 0.1, 0.2),
    "share of exclamation and question marks": (0.005, 0.02, 0.05, 0.1, 0.2),
    "share of capitals": (0.01, 0.05, 0.1, 0.2, 0.5),
    "share of digits": (0.005, 0.02, 0.05, 0.1, 0.3),
    "repeats an earlier line": (0.5,),
}
LEVELS = 8  # more than any measure has
SYMBOLS, MARKS = b"#*$%&|<>~^=+_{}[]\\@", b"!?"
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
NEIGHBOURS = (-1, 0, 1)

VERDICT = StructType([StructField("score", DoubleType()), StructField("lines", ArrayType(FloatType()))])


def line_levels(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Per line the numbers of its levels, one per measure, and its length.  Texts have a line at least."""
    rows, lengths, seen = [], [], set()
    for line in (text or "").split("\n"):
        plain, words = line.encode("utf-8"), line.split()
        n, size = max(1, len(words)), max(1, len(plain))

        def share(of: bytes, plain=plain, size=size) -> float:
            return (len(plain) - len(plain.translate(None, of))) / size

        rows.append((len(words), len(set(words)) / n, len(line) / n, share(SYMBOLS), share(MARKS), share(CAPITALS),
                     share(DIGITS), bool(words) and line in seen))
        seen.add(line)
        lengths.append(len(line) + 1)
    measured = np.array(rows, np.float64)
    levels = [np.searchsorted(borders, measured[:, i], side="right") + i * LEVELS for i, borders in enumerate(MEASURES.values())]
    return np.stack(levels, axis=1).astype(np.uint8), np.array(lengths, np.float64)


class Chains:
    """The lines of some documents, one after the other."""

    def __init__(self, levels: Sequence[np.ndarray]):
        self.sizes = np.array([len(x) for x in levels], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.levels = np.concatenate(levels)
        self.first = np.zeros(len(self.levels), bool)
        self.first[self.starts] = True
        self.order = np.argsort(-self.sizes, kind="stable")
        self.active = [int((self.sizes > t).sum()) for t in range(int(self.sizes.max()))]

    def neighbours(self, values: np.ndarray, offset: int) -> np.ndarray:
        """For each line the value of the line ``offset`` lines on, 0 beyond the document."""
        out = np.zeros_like(values)
        if offset == 0:
            return values
        if offset < 0:
            out[1:] = values[:-1]
            out[self.first] = 0
        else:
            out[:-1] = values[1:]
            out[:-1][self.first[1:]] = 0
        return out

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Log odds of each line being good, by the levels of the line and its neighbours."""
        return sum(self.neighbours(w[self.levels].sum(axis=1), o) for o, w in zip(NEIGHBOURS, weights, strict=True))

    def marginals(self, evidence: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: the probability of each line being good, and how often each pair of
        labels is expected on neighbouring lines.  ``pairs`` weighs the labels (before, after)."""
        here = np.stack([np.zeros(len(evidence)), evidence], axis=1)
        ahead, back = here.copy(), np.zeros_like(here)
        ahead[self.starts] -= np.logaddexp(here[self.starts, 0], here[self.starts, 1])[:, None]
        for t, active in enumerate(self.active[1:], start=1):
            at = self.starts[self.order[:active]] + t
            came = ahead[at - 1][:, :, None] + pairs
            ahead[at] += np.logaddexp(came[:, 0], came[:, 1])
            ahead[at] -= np.logaddexp(ahead[at, 0], ahead[at, 1])[:, None]
        for t in range(len(self.active) - 1, 0, -1):
            at = self.starts[self.order[:self.active[t]]] + t
            goes = (here[at] + back[at])[:, None, :] + pairs
            back[at - 1] = np.logaddexp(goes[:, :, 0], goes[:, :, 1])
            back[at - 1] -= back[at - 1].max(axis=1)[:, None]
        both = ahead + back
        good = _rate(both[:, 1] - both[:, 0])
        later = np.flatnonzero(~self.first)
        joint = ahead[later - 1][:, :, None] + pairs + (here + back)[later][:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        return good, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def fit(self, good: np.ndarray, chained: bool, steps: int = 150, rate: float = 0.05,
            decay: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Weights of levels and of pairs that make the labels ``good`` likeliest, kept small by
        ``decay``; without ``chained`` lines are judged one by one."""
        values = np.zeros(len(NEIGHBOURS) * len(MEASURES) * LEVELS + 4)
        slope, spread = np.zeros_like(values), np.zeros_like(values)
        later = np.flatnonzero(~self.first)
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[later - 1].astype(int), good[later].astype(int)), 1)
        for step in range(1, steps + 1):
            weights, pairs = values[:-4].reshape(len(NEIGHBOURS), -1), values[-4:].reshape(2, 2)
            evidence = self.evidence(weights)
            found, expected = self.marginals(evidence, pairs) if chained else (_rate(evidence), seen)
            missed = good - found
            parts = [np.bincount(self.levels.ravel(), np.repeat(self.neighbours(missed, -o), len(MEASURES)),
                                 minlength=weights.shape[1]) for o in NEIGHBOURS]
            change = np.concatenate([*parts, (seen - expected).ravel()]) - decay * values
            slope, spread = 0.9 * slope + 0.1 * change, 0.99 * spread + 0.01 * change ** 2
            values = values + rate * slope / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
        return values[:-4].reshape(len(NEIGHBOURS), -1), values[-4:].reshape(2, 2)

    def mean(self, good: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Per document the share of its characters that stand in good lines."""
        return np.add.reduceat(good * lengths, self.starts) / np.add.reduceat(lengths, self.starts)


def _rate(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def calibration(shares: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset from the log odds of a share to those of the label, by Newton's method.
    Two made-up documents, a good one and a bad one, keep them finite."""
    x = np.append(_log_odds(shares), [5.0, -5.0])
    y, line = np.append(labels, [1.0, 0.0]), np.stack([x, np.ones(len(x))], axis=1)
    found = np.zeros(2)
    for _ in range(steps):
        p = _rate(np.clip(line @ found, -30, 30))
        pull = line.T @ (y - p) - 0.01 * found
        found = found + np.linalg.solve((line * (p * (1 - p))[:, None]).T @ line + 0.01 * np.eye(2), pull)
    return float(found[0]), float(found[1])


class LineModel:
    """Judges texts by their lines."""

    def __init__(self, examples: Sequence[tuple[np.ndarray, np.ndarray, int]]):
        self.weights, self.pairs = np.zeros((len(NEIGHBOURS), len(MEASURES) * LEVELS)), np.zeros((2, 2))
        self.slope, self.offset = 0.0, 0.0
        if examples:
            chains, lengths = Chains([x for x, _, _ in examples]), np.concatenate([n for _, n, _ in examples])
            labels = np.array([y for _, _, y in examples], np.float64)
            good = np.repeat(labels, chains.sizes)
            alone = _rate(chains.evidence(chains.fit(good, chained=False)[0]))
            worst = np.repeat(np.minimum.reduceat(alone, chains.starts), chains.sizes)
            self.weights, self.pairs = chains.fit(np.where((good == 0) & (alone > 0.5) & (alone > worst), 1.0, good), chained=True)
            found, _ = chains.marginals(chains.evidence(self.weights), self.pairs)
            self.slope, self.offset = calibration(chains.mean(found, lengths), labels)

    def __call__(self, texts: Sequence[str | None]) -> list[dict]:
        levels, lengths = zip(*map(line_levels, texts), strict=True)
        chains = Chains(levels)
        good, _ = chains.marginals(chains.evidence(self.weights), self.pairs)
        odds = self.slope * _log_odds(chains.mean(good, np.concatenate(lengths))) + self.offset
        return [{"score": float(s), "lines": lines} for s, lines in zip(
            _rate(odds), np.split(good, chains.starts[1:]), strict=True)]


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None,
        max_examples: int = 4_000, max_lines: int = 200) -> LineModel:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, ``label``: 1 is good).

    The examples are bounded by ``max_examples`` (see :func:`labelled_examples`); documents of more than
    ``max_lines`` lines are scored, but not learnt from.
    """
    measured = StructType([StructField("levels", BinaryType()), StructField("lengths", BinaryType())])

    def measure() -> Callable[..., list[dict]]:
        def run(texts: list[str | None]) -> list[dict]:
            found = [line_levels(t) for t in texts]
            return [{"levels": x.tobytes(), "lengths": n.tobytes()} if len(x) <= max_lines else {} for x, n in found]
        return run

    examples = attach(labelled_examples(documents, labels, label, usable, max_examples), ["text"], "m", measured, measure)
    rows = examples.where("m.levels IS NOT NULL").select("doc_id", "label", "m.*").orderBy("doc_id").collect()
    return LineModel([(np.frombuffer(r["levels"], np.uint8).reshape(-1, len(MEASURES)), np.frombuffer(r["lengths"]),
                       int(r["label"])) for r in rows])


def line_quality(df: DataFrame, model: LineModel, text: str = "text", into: str = "line_quality") -> DataFrame:
    """``df`` with ``into``: a ``score`` from 0 to 1, the likelihood of a good document, and the
    probability of each line being good.

    Null and empty texts count as one empty line.  A model without examples gives every text 0.5.
    """
    return attach(df, [text], into, VERDICT, lambda: model)
