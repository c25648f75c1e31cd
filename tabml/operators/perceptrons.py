"""Many perceptrons fitted together: folds and candidates share every pass over the rows.

Each perceptron is minimized by L-BFGS from its seeded start.  In a pass, every task takes the
loss and gradient of all perceptrons over its rows, and Spark adds them up.  So ten folds read
the table as often as one does.  Only weights and gradients reach the session's own process.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRECTIONS = 10        # steps that L-BFGS remembers
SEARCH_STEPS = 10       # tries to bracket a step, and again to narrow it down
DECREASE, CURVATURE = 1e-4, 0.9
# Rows multiplied at once.  Each product adds to the gradients of all perceptrons, which takes as
# long for few rows as for many.
MATRIX_ROWS = 4096
MATRIX = "groups binary, labels binary, features binary, kind string"


@dataclass(frozen=True)
class Task:
    """A perceptron and the groups of rows that it learns from."""

    estimator: MultilayerPerceptronClassifier
    groups: frozenset[int]


def _smallest(values: np.ndarray) -> np.ndarray:
    """``values`` in one byte each if that loses nothing, as for pixels."""
    with np.errstate(invalid="ignore"):
        short = values.astype(np.uint8)
    return short if np.array_equal(short, values) else values


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``group, label, features`` as matrices of up to ``MATRIX_ROWS`` rows, see ``MATRIX``."""
    for batch in batches:
        for at in range(0, batch.num_rows, MATRIX_ROWS):
            groups, labels, features = batch.slice(at, MATRIX_ROWS).columns
            values = _smallest(features.flatten().to_numpy())
            yield pa.RecordBatch.from_pydict({
                "groups": [groups.to_numpy().tobytes()],
                "labels": [labels.to_numpy().tobytes()],
                "features": [values.tobytes()], "kind": [values.dtype.str]})


def _matrices(part: Iterable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``groups, labels, features`` of every packed matrix."""
    for groups, labels, features, kind in part:
        labels = np.frombuffer(labels, np.int32)
        yield (np.frombuffer(groups, np.int32), labels,
               np.frombuffer(features, kind).reshape(len(labels), -1).astype(np.float32, copy=False))


def _parts(layers: Sequence[int], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``weights`` as one matrix of inputs by outputs and one row of offsets per layer, without a copy."""
    parts, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = at + n_in * n_out
        parts.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return parts


def losses_and_gradients(layers: Sequence[Sequence[int]], weights: Sequence[np.ndarray], labels: np.ndarray,
                         features: np.ndarray, learns: Sequence[np.ndarray] | None = None) -> list[tuple[float, np.ndarray]]:
    """Summed cross-entropy of each perceptron (sigmoid layers, softmax on top) and its gradient.  The
    first layers of all perceptrons are multiplied as one matrix, which takes most of the time.
    ``learns`` tells, for each perceptron, which rows count; without it all do."""
    parts = [_parts(*one) for one in zip(layers, weights)]
    sides = np.cumsum([p[0][0].shape[1] for p in parts])[:-1]
    first = np.split(features @ np.hstack([p[0][0] for p in parts]), sides, axis=1)
    own, found, deltas = (np.arange(len(labels)), labels), [], []
    for k, (z, part, start) in enumerate(zip(first, parts, weights)):
        z, values = z + part[0][1], []
        for matrix, offsets in part[1:]:
            values.append(0.5 + 0.5 * np.tanh(0.5 * z))
            z = values[-1] @ matrix + offsets
        z -= z.max(axis=1, keepdims=True)
        total = np.log(np.exp(z).sum(axis=1, keepdims=True))
        lost = total[:, 0] - z[own]
        delta = np.exp(z - total)
        delta[own] -= 1
        if learns is not None:
            lost, delta[~learns[k]] = lost[learns[k]], 0
        loss = float(lost.sum(dtype=np.float64))
        gradient = np.empty_like(start)
        slots = _parts([len(part[0][0]), *(len(offsets) for _, offsets in part)], gradient)
        for value, (matrix, _), (slope, shift) in zip(reversed(values), reversed(part), reversed(slots)):
            slope[:], shift[:] = value.T @ delta, delta.sum(axis=0)
            delta = (delta @ matrix.T) * value * (1 - value)
        slots[0][1][:] = delta.sum(axis=0)
        found.append((loss, gradient, slots[0][0]))
        deltas.append(delta)
    for (_, _, slope), whole in zip(found, np.split(features.T @ np.hstack(deltas), sides, axis=1)):
        slope[:] = whole
    return [(loss, gradient) for loss, gradient, _ in found]


Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


def _between(low: tuple, high: tuple) -> float:
    """Where a cubic through two ``(step, loss, slope)`` is least, kept off both ends."""
    (a, fa, da), (b, fb, db) = sorted((low, high), key=lambda p: p[0])
    d1 = da + db - 3 * (fa - fb) / (a - b)
    d2 = np.sqrt(max(d1 * d1 - da * db, 0.0))
    bottom = db - da + 2 * d2
    step = b - (b - a) * (db + d2 - d1) / bottom if bottom else (a + b) / 2
    return float(min(max(step, a + 0.1 * (b - a)), a + 0.9 * (b - a)))


def _line_search(x, loss, gradient, way, step):
    """A point along ``way`` that meets the strong Wolfe conditions: ``(point, loss, gradient)``, or
    None if there is none to be found."""
    slope = float(gradient @ way)
    low, high = (0.0, loss, slope), None
    for turn in range(2 * SEARCH_STEPS):
        if high is not None:
            step = _between(low, high)
        point = x + step * way
        f, g = yield point
        if not np.isfinite(f):
            step /= 2
            continue
        here = (step, f, float(g @ way))
        if f > loss + DECREASE * step * slope or (f >= low[1] and turn > 0):
            high = here
        elif abs(here[2]) <= CURVATURE * abs(slope):
            return point, f, g
        else:
            if high is None and here[2] < 0:
                step *= 1.5
            elif high is None or here[2] * (high[0] - low[0]) >= 0:
                high = low
            low = here
    return None


def minimize(x: np.ndarray, max_iter: int, tolerance: float) -> Search:
    """L-BFGS as a generator: yields points, is sent their loss and gradient, returns the best point."""
    if max_iter == 0:
        return x
    loss, gradient = yield x
    first, losses, steps = loss, [loss], []
    for _ in range(max_iter):
        way, shares = -gradient, []
        for s, y in reversed(steps):
            shares.append((s @ way) / (s @ y))
            way = way - shares[-1] * y
        if steps:
            s, y = steps[-1]
            way = way * ((s @ y) / (y @ y))
        for (s, y), share in zip(steps, reversed(shares)):
            way = way + s * (share - (y @ way) / (s @ y))
        found = yield from _line_search(x, loss, gradient, way, 1.0 if steps else 1.0 / np.linalg.norm(way))
        if found is None:
            if not steps:
                break
            steps = []
            continue
        s, y = found[0] - x, found[2] - gradient
        x, loss, gradient = found
        if s @ y > 0:
            steps = [*steps, (s, y)][-CORRECTIONS:]
        if (abs(loss - max(losses)) <= tolerance * abs(first)
                or np.linalg.norm(gradient) <= max(tolerance * abs(loss), 1e-8)):
            break
        losses = [*losses, loss][-20:]
    return x


def _pass(blocks: RDD, points: dict[int, np.ndarray], tasks: Sequence[Task]) -> dict[int, tuple[float, np.ndarray]]:
    """Mean loss and gradient of every perceptron in ``points`` over its rows."""
    shapes = {k: (list(tasks[k].estimator.getLayers()), tasks[k].groups) for k in points}
    sent = blocks.context.broadcast({k: x.astype(np.float32) for k, x in points.items()})

    def add_up(part: Iterable) -> Iterator[dict[int, tuple[int, float, np.ndarray]]]:
        sums: dict[int, tuple[int, float, np.ndarray]] = {}
        for groups, labels, features in _matrices(part):
            learns = {k: np.isin(groups, list(own)) for k, (_, own) in shapes.items()}
            learns = {k: rows for k, rows in learns.items() if rows.any()}
            if learns:
                results = losses_and_gradients([shapes[k][0] for k in learns], [sent.value[k] for k in learns],
                                               labels, features, list(learns.values()))
                for (k, rows), (loss, gradient) in zip(learns.items(), results):
                    n, total, whole = sums.get(k) or (0, 0.0, np.zeros(len(gradient)))
                    whole += gradient
                    sums[k] = n + int(rows.sum()), total + loss, whole
        yield {k: (n, total, whole.astype(np.float32)) for k, (n, total, whole) in sums.items()}

    def merge(a: dict, b: dict) -> dict:
        both = {k: (a[k][0] + b[k][0], a[k][1] + b[k][1], np.add(a[k][2], b[k][2], dtype=np.float64))
                for k in a.keys() & b.keys()}
        return a | b | both

    sums = blocks.mapPartitions(add_up).treeReduce(merge)
    sent.destroy()
    return {k: (total / n, np.asarray(gradient, dtype=np.float64) / n) for k, (n, total, gradient) in sums.items()}


def _search(blocks: RDD, tasks: Sequence[Task], starts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The best weights of every task.  Each search goes its own way; their passes are shared."""
    searches = [minimize(x, t.estimator.getMaxIter(), t.estimator.getTol()) for t, x in zip(tasks, starts)]
    answers: dict[int, tuple | None] = dict.fromkeys(range(len(tasks)))
    found = list(starts)
    while answers:
        points = {}
        for k, answer in answers.items():
            try:
                points[k] = searches[k].send(answer)
            except StopIteration as end:
                found[k] = end.value
        answers = _pass(blocks, points, tasks) if points else {}
    return found


def fit_together(data: DataFrame, tasks: Sequence[Task], group: str, parallelism: int = 16) -> list:
    """The fitted model of every task, in order, ``parallelism`` of them in the same passes.  ``data`` has
    ``label``, ``features`` and the number ``group``."""
    spark = data.sparkSession
    # one share per core, kept where it is read and summed up in one piece, however large the table is
    shares = data.select(F.col(group).cast("int"), F.col("label").cast("int"), vector_to_array("features", "float32")).coalesce(
        spark.sparkContext.defaultParallelism).mapInArrow(_pack, MATRIX).rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def model(estimator: MultilayerPerceptronClassifier, weights: np.ndarray | None = None):
        # without iterations, fitting returns the start: the seeded one or the given weights
        settings = {estimator.maxIter: 0}
        if weights is not None:
            settings[estimator.initialWeights] = Vectors.dense(weights)
        width, classes = estimator.getLayers()[0], estimator.getLayers()[-1]
        one = spark.createDataFrame([(float(classes - 1), Vectors.sparse(width, {}))], ["label", "features"])
        return estimator.fit(one, settings)

    models, seeded = [], {}
    for at in range(0, len(tasks), parallelism):
        turn = tasks[at:at + parallelism]
        for estimator in (t.estimator for t in turn):
            if estimator not in seeded:
                seeded[estimator] = model(estimator).weights.toArray()
        starts = [seeded[t.estimator] for t in turn]
        models += [model(t.estimator, best) for t, best in zip(turn, _search(shares, turn, starts))]
    shares.unpersist()
    return models
