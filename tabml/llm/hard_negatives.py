"""Hard negatives by the threshold algorithm.

For an anchor, rows of its own label are positives, and rows of other labels that score a
little lower than a positive are that positive's hard negatives.  Scores are inner products of
vectors with integer components.

Candidates lie in blocks.  A block keeps one sorted list per dimension; an anchor reads every
list from the end its own component prefers, and each row met is scored whole.  The sum of the
products at the current depth bounds all rows not met yet, so reading stops once that bound is
strictly below the last place of every window, where equal scores can no longer matter either.
Anchors meet the blocks in slices, so a task holds one block and one slice, whatever the table's
size, and only the best rows of each block are shuffled on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.sources.sinks import cut_lineage

BLOCK_ROWS, SLICE_ANCHORS = 4096, 4096
FIRST_DEPTH = 16
FOUND = "anchor long, positive long, id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix; shorter lists end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    at = 0
    for chunk in column.chunks:
        values, edges = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        sizes = np.diff(edges)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        out[at + rows, np.arange(edges[0], edges[-1]) - np.repeat(edges[:-1], sizes)] = values[edges[0]:edges[-1]]
        at += len(chunk)
    return out


def _widest(column: pa.ChunkedArray) -> int:
    return max((int(np.diff(c.offsets.to_numpy()).max()) for c in column.chunks if len(c)), default=0)


class SortedLists:
    """A block of candidates, given in order of id, with one list per dimension sorted by component."""

    def __init__(self, vectors: np.ndarray):
        self.lists = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.lists, axis=0)
        # inner products of short enough vectors are exact, and faster, as doubles
        self.longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
        self.whole, self.doubles = vectors, vectors.astype(np.float64)

    def scores(self, places: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        doubles = anchor.astype(np.float64)
        if self.longest * np.sqrt(doubles @ doubles) < 2 ** 52:
            return (self.doubles[places] @ doubles).astype(np.int64)
        return self.whole[places] @ anchor

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[int | None, int | None]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window the first ``k`` allowed rows with ``low <= 100 * score <= high`` (null: no
        bound), highest scores first, then in order of id, as their places and scores."""
        rows, used = len(self.whole), np.flatnonzero(anchor)
        used = used if len(used) else np.arange(len(anchor))
        weights, rising = anchor[used], anchor[used] > 0
        met = np.zeros(rows, bool)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        depth, reached = 0, min(FIRST_DEPTH, rows)
        while depth < rows:
            fresh = np.full(rows, reached == rows)
            if reached < rows:
                fresh[self.lists[rows - reached:rows - depth][:, used[rising]]] = True
                fresh[self.lists[depth:reached][:, used[~rising]]] = True
            places = np.flatnonzero(fresh & ~met)
            met |= fresh
            places = places[allowed[places]]
            scores = self.scores(places, anchor)
            bound = int(np.where(rising, self.values[rows - reached, used], self.values[reached - 1, used]) @ weights)
            done = True
            for i, (low, high) in enumerate(windows):
                inside = np.ones(len(scores), bool)
                if low is not None:
                    inside &= 100 * scores >= low
                if high is not None:
                    inside &= 100 * scores <= high
                found[i] = _first(np.append(found[i][0], places[inside]), np.append(found[i][1], scores[inside]), k)
                full = len(found[i][0]) == k and found[i][1][-1] > bound
                done &= full or (low is not None and 100 * bound < low)
            if done:
                break
            # the lists end in rows met before: once most are, the others are scored at once
            depth, reached = reached, min(2 * reached, rows) if 2 * met.sum() < rows else rows
        return found


def _first(places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        places, scores = places[enough], scores[enough]
    order = np.lexsort((places, -scores))[:k]
    return places[order], scores[order]


def _search(candidates: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(anchor, positive, id, score, rank)``: for every anchor ``(id, label, vector, windows)`` and each of
    its windows ``(positive, low, high)``, the first ``k`` candidates ``(id, label, vector)`` whose
    label is the anchor's own, or another one."""
    blocks = max(1, -(-candidates.count() // BLOCK_ROWS))
    slices = max(1, -(-anchors.count() // SLICE_ANCHORS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if block.num_rows and queries.num_rows:
            block = block.sort_by("id")
            width = max(_widest(block["vector"]), _widest(queries["vector"]))
            lists = SortedLists(_matrix(block["vector"], width))
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            vectors = _matrix(queries["vector"], width)
            for i, (anchor, label, windows) in enumerate(zip(*(queries[c].to_pylist() for c in ("id", "label", "windows")))):
                allowed = ((labels == label) == same_label) & (ids != anchor)
                for window, (places, scores) in zip(windows, lists.best(
                        vectors[i], allowed, [(w["low"], w["high"]) for w in windows], k)):
                    out.append((np.full(len(places), anchor), np.full(len(places), window["positive"]), ids[places], scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor", "positive", "id", "score"), [pa.array(c, pa.int64()) for c in columns])))

    found = dealt(candidates, "block", blocks, "slice", slices).groupBy("block", "slice").cogroup(
        dealt(anchors, "slice", slices, "block", blocks).groupBy("block", "slice")).applyInArrow(search, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def whole_vectors(df: DataFrame, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(id, label, vector)`` with each component x as floor(scale * x).  Rows with a null id or label,
    a null vector, or a null or non-finite component are left out; of rows that repeat an id, the
    smallest label and vector stays."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = df.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = usable.select(F.col(id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), F.transform(
        vector, lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector")).alias("row"))
    return whole.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``id``.  An anchor's positives are the first ``positives`` other rows of its
    label; for each, the first ``negatives`` rows of other labels scoring ``low`` to ``high`` percent of the
    positive are returned.  Higher scores come first, equal ones by the smaller id.  Anchors without
    positives and positives without such rows give no row.  Vectors of unequal length compare as if
    the shorter one ended in zeros.  Inner products, times 100, must fit 64 bits.
    """
    rows = cut_lineage(whole_vectors(df, id, vector, label, scale))
    # named anew, so that anchors and candidates stay apart in the joins
    chosen = rows.withColumnRenamed("id", id).where(anchors).select(
        F.col(id).alias("id"), F.col("label").alias("label"), F.col("vector").alias("vector"))
    open_window = F.array(F.struct(F.lit(0).cast("long").alias("positive"), F.lit(None).cast("long").alias("low"),
                                   F.lit(None).cast("long").alias("high")))
    near = cut_lineage(_search(rows, chosen.withColumn("windows", open_window), True, positives).select(
        "anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")))
    windows = near.groupBy("anchor").agg(F.collect_list(F.struct(
        "positive", (low * F.col("positive_score")).alias("low"), (high * F.col("positive_score")).alias("high"))).alias("windows"))
    found = _search(rows, chosen.join(windows, F.col("id") == F.col("anchor")).drop("anchor"), False, negatives)
    return found.join(near, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
