"""Toxicity by the nearest labelled examples.

Examples and documents are TF-IDF vectors over the words and word beginnings that tell the
labels apart.  The
nearest examples by exact cosine vote, each with its similarity as weight, and the vote is
calibrated on the examples themselves, each judged by the others in a Spark job.  The search walks a
block-max inverted index: examples lie in blocks, each term keeps its largest weight per
block, and a block is read only if the sum of those maxima can still beat the nearest
examples found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from tabml.llm.batches import attach, document_counts
from tabml.llm.columns import lowered
from tabml.llm.examples import labelled_examples
from tabml.llm.words import plain_words
from tabml.sources.sinks import cut_lineage

VERDICT = StructType([
    StructField("score", DoubleType()),
    StructField("neighbours", ArrayType(StructType([
        StructField("id", LongType()), StructField("similarity", DoubleType()),
        StructField("label", IntegerType())]))),
    StructField("terms", ArrayType(StringType()))])
BLOCK = 256
# Words longer than this also count by their first letters, which joins inflected forms.
STEM = 5
REMEMBERED = 100_000
Vector = tuple[np.ndarray, np.ndarray]


class Terms(dict):
    """From each word met to the numbers of the terms it stands for: itself and its stem."""

    def __init__(self, terms: Sequence[str]):
        super().__init__()
        self.numbers = {t: i for i, t in enumerate(terms)}

    def __reduce__(self) -> tuple:
        return Terms, (list(self.numbers),)

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        name = word.decode("utf-8")
        forms = (name, name[:STEM] + "*") if len(name) > STEM else (name,)
        self[word] = found = tuple(self.numbers[f] for f in forms if f in self.numbers)
        return found

    def read(self, text: str | None) -> list[int]:
        """Numbers of all terms in a text, repeated as they are."""
        return list(chain.from_iterable(map(self.__getitem__, plain_words(text))))


class BlockMaxIndex:
    """Inverted lists of unit vectors, cut at block borders, with the largest weight of each part.

    A vector is a pair of arrays: its terms, ascending, and their weights.  Lists and maxima
    exist only where a term occurs.
    """

    def __init__(self, vectors: Sequence[Vector], terms: int):
        # examples with the same strongest terms share blocks, which keeps the maxima telling
        self.order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0][np.argsort(-vectors[i][1], kind="stable")].tolist(), i))
        self.blocks, self.query = -(-len(vectors) // BLOCK), np.zeros(terms)
        sizes = [len(vectors[i][0]) for i in self.order]
        places = np.repeat(np.arange(len(vectors)), sizes)
        self.edges = np.concatenate([[0], np.cumsum(np.bincount(places // BLOCK, minlength=self.blocks))]).astype(np.int64)
        self.slots = places % BLOCK
        self.terms = np.concatenate([vectors[i][0] for i in self.order] or [np.zeros(0, np.int64)])
        self.weights = np.concatenate([vectors[i][1] for i in self.order] or [np.zeros(0)])
        by_term = np.lexsort((places, self.terms))
        parts, first = np.unique(self.terms[by_term] * max(1, self.blocks) + places[by_term] // BLOCK, return_index=True)
        self.highest = np.maximum.reduceat(self.weights[by_term], first) if len(first) else np.zeros(0)
        self.highest_in = parts % max(1, self.blocks)
        self.term_edges = np.searchsorted(parts, np.arange(terms + 1) * max(1, self.blocks))

    def nearest(self, vector: Vector, k: int) -> list[tuple[int, float]]:
        """The ``k`` examples of highest cosine above 0, as (example, cosine), nearest first.
        Of equally near examples any may be returned, always the same ones."""
        terms, weights = vector
        if not len(terms) or not self.blocks:
            return []
        parts = [slice(self.term_edges[t], self.term_edges[t + 1]) for t in terms.tolist()]
        bounds = np.bincount(np.concatenate([self.highest_in[p] for p in parts]), np.concatenate(
            [w * self.highest[p] for w, p in zip(weights.tolist(), parts, strict=True)]), minlength=self.blocks)
        self.query[terms] = weights
        scores, places = np.zeros(0), np.zeros(0, np.int64)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(scores) == k and bounds[block] <= scores[-1]:
                break
            own = slice(self.edges[block], self.edges[block + 1])
            found = np.bincount(self.slots[own], self.query[self.terms[own]] * self.weights[own], minlength=BLOCK)
            slots = np.flatnonzero(found > (scores[-1] if len(scores) == k else 0))
            if not len(slots):
                continue
            scores, places = np.append(scores, found[slots]), np.append(places, block * BLOCK + slots)
            best = np.lexsort((places, -scores))[:k]
            scores, places = scores[best], places[best]
        self.query[terms] = 0
        return [(self.order[p], s) for p, s in zip(places.tolist(), scores.tolist(), strict=True)]


class NearestExamples:
    """Scores texts by their nearest labelled examples.

    ``documents`` counts the documents holding each term, ``total`` all of them, and an example
    is ``(id, label, its terms, repeated as they are)``.  Votes become rates by :meth:`calibrate`.
    """

    def __init__(self, terms: Sequence[str], documents: np.ndarray, total: int, k: int,
                 examples: Sequence[tuple[int, int, Sequence[int]]]):
        self.terms, self.k = list(terms), k
        self.reader = Terms(terms)
        self.idf = np.log((1 + total) / (1 + documents)) + 1
        self.ids = [i for i, _, _ in examples]
        self.labels = np.array([y for _, y, _ in examples], np.float64)
        self.index = BlockMaxIndex([self._vector(found) for _, _, found in examples], len(terms))
        self.remembered: dict[bytes, tuple[float, np.ndarray, np.ndarray]] = {}
        self.calibrate([None] * len(examples))

    def _vector(self, found: Sequence[int]) -> Vector:
        terms, counts = np.unique(np.array(found, np.int64), return_counts=True)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / np.sqrt((weights * weights).sum()) if len(terms) else weights

    def _vote(self, neighbours: list[tuple[int, float]]) -> float | None:
        weight = sum(s for _, s in neighbours)
        return float(sum(s * self.labels[i] for i, s in neighbours) / weight) if weight else None

    def vote_of_others(self, example: int, found: Sequence[int]) -> float | None:
        """What the examples nearest to an example, itself left out, say about it."""
        near = self.index.nearest(self._vector(found), self.k + 1)
        return self._vote([n for n in near if self.ids[n[0]] != example][:self.k])

    def calibrate(self, votes: Sequence[float | None]) -> None:
        """Rate of label 1 by size of the vote, made to rise with it, from one vote per example."""
        bare = np.array([v is None for v in votes], bool)
        # few or no examples without neighbours: the rate of all examples counts as one more of them
        rate = (self.labels.sum() + 0.5) / (len(self.labels) + 1) if len(self.labels) else 0.0
        self.without_terms = float((self.labels[bare].sum() + rate) / (bare.sum() + 1))
        given, labels = np.array([v for v in votes if v is not None]), self.labels[~bare]
        pools: list[list[float]] = []  # rows, labels, votes
        for p in np.array_split(np.argsort(given, kind="stable"), 20):
            if len(p):
                pools.append([len(p), labels[p].sum(), given[p].sum()])
            while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
        self.votes = [0.0, *[v / n for n, _, v in pools], 1.0]
        rates = [(y + 0.5) / (n + 1) for n, y, _ in pools]
        self.rates = [rates[0], *rates, rates[-1]] if rates else [0.0, 1.0]

    def __call__(self, text: str | None) -> dict:
        found = sorted(self.reader.read(text))
        key = np.array(found, np.int32).tobytes()
        if key not in self.remembered:
            if len(self.remembered) > REMEMBERED // 5:
                self.remembered = {}
            near = self.index.nearest(self._vector(found), self.k)
            vote = self._vote(near)
            score = self.without_terms if vote is None else float(np.interp(vote, self.votes, self.rates))
            # packed, since a worker keeps many of them
            self.remembered[key] = score, np.array([i for i, _ in near], np.int32), np.array([s for _, s in near])
        score, examples, similarities = self.remembered[key]
        near = [{"id": self.ids[i], "similarity": s, "label": int(self.labels[i])}
                for i, s in zip(examples.tolist(), similarities.tolist(), strict=True)]
        return {"score": score, "neighbours": near, "terms": [self.terms[t] for t in dict.fromkeys(found)]}


def telling_terms(examples: DataFrame, least: int = 4, chance: float = 0.05) -> list[str]:
    """Words and stems (``STEM`` letters and a star) found in at least ``least`` examples whose
    chi-squared association with the label is significant, the strongest first.  ``chance`` is the
    level for all words together: how likely any word passes if none has to do with the label."""
    rows, positive = examples.agg(F.count("label"), F.sum("label")).first()
    if not positive or positive == rows:
        return []
    words = F.array_distinct(F.split(lowered(F.col("text")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.left(w, F.lit(STEM)), F.lit("*")))
    met = examples.select("label", F.explode(F.concat(words, F.array_distinct(stems))).alias("word")).where("word != ''")
    held = cut_lineage(met.groupBy("word").agg(F.count("label").alias("n"), F.sum("label").alias("y")).where(F.col("n") >= least))
    n, y = F.col("n").cast("double"), F.col("y").cast("double")
    gap = y * (rows - positive) - (n - y) * positive
    chi = rows * gap * gap / (n * (rows - n + 1e-9) * positive * (rows - positive))
    strength = NormalDist().inv_cdf(chance / 2 / max(1, held.count())) ** 2
    return [r["word"] for r in held.withColumn("chi", chi).where(F.col("chi") > strength).orderBy(F.desc("chi"), "word").collect()]


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", usable: Column | None = None,
        max_examples: int = 20_000, k: int = 15) -> NearestExamples:
    """A scorer from ``documents`` (doc_id, text) and ``labels`` (doc_id, ``label``).

    The examples are bounded by ``max_examples`` (see :func:`labelled_examples`); with that bound
    their terms fit one machine.  How many documents hold a term is counted over all ``documents``.
    """
    examples = labelled_examples(documents, labels, label, usable, max_examples)
    terms = telling_terms(examples)
    reader = Terms(terms)

    def read() -> Callable[..., list[dict]]:
        return lambda texts: [{"terms": reader.read(t)} for t in texts]

    held = document_counts(documents, "text", len(terms),
                           lambda: lambda text: np.array(sorted(set(reader.read(text))), np.int64))
    read_terms = attach(examples, ["text"], "found", StructType([StructField("terms", ArrayType(IntegerType()))]), read)
    rows = cut_lineage(read_terms.select("doc_id", "label", "found.terms"))
    kept = rows.orderBy("doc_id").collect()
    scorer = NearestExamples(terms, held, documents.count(), k, [(r["doc_id"], int(r["label"]), r["terms"]) for r in kept])
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def judge() -> Callable[..., list[dict]]:
        return lambda ids, found: [{"vote": shared.value.vote_of_others(i, f)} for i, f in zip(ids, found, strict=True)]

    judged = attach(rows, ["doc_id", "terms"], "others", StructType([StructField("vote", DoubleType())]), judge)
    votes = {r["doc_id"]: r["vote"] for r in judged.select("doc_id", "others.vote").collect()}
    shared.destroy()
    scorer.calibrate([votes[i] for i in scorer.ids])
    return scorer


def toxicity(df: DataFrame, scorer: NearestExamples, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with ``into``: a ``score`` from 0 to 1, the nearest examples and the telling terms found.

    Texts without telling terms, null and empty ones included, score as the examples without
    such terms do, or as all examples if each has some.  Without any examples every score is 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(scorer)

    def prepare() -> Callable[..., list[dict]]:
        return lambda texts: [shared.value(t) for t in texts]

    return attach(df, [text], into, VERDICT, prepare)
