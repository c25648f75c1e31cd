"""The pixel rows here are made up for the tests, some with a wrong label on purpose."""

from __future__ import annotations

import random

from tabml.plans import pixels

PIXELS = 784


def line(label: int, shape: int, noise: int) -> str:
    """A bar whose place is its class, with one stray pixel."""
    values = [0] * PIXELS
    values[shape * 28:shape * 28 + 28] = [1] * 28
    values[700 + noise % 80] = 1
    return ",".join(map(str, [label, *values]))


def audit(spark, rows: list[str]) -> dict[int, tuple]:
    header = ",".join(["label", *(f"pixel{i}" for i in range(PIXELS))])
    lines = spark.createDataFrame([("a", n, x) for n, x in enumerate([header, *rows], 1)],
                                  "file string, line_no long, line string")
    found = pixels.job_pixel_label_audit(spark, lines, num_folds=3, layers="8", iterations=30)
    return {r.line_no: (r.label, r.prediction, r.labelProbability, r.suspect) for r in found.collect()}


def test_wrong_labels_are_found_by_strangers(spark):
    draw = random.Random(1)
    shapes = [draw.randrange(3) for _ in range(90)]
    rows = [line(shape, shape, n) for n, shape in enumerate(shapes)]
    rows[7] = line((shapes[7] + 1) % 3, shapes[7], 7)
    rows.append(line(9, shapes[7], 7))  # equal pixels, another label
    found = audit(spark, rows)
    assert len(found) == len(rows)
    assert {n for n, r in found.items() if r[3]} == {9, 92}
    assert found[9][1] == found[92][1] == shapes[7]
    assert all(0 <= r[2] <= 1 and r[3] == (r[0] != r[1]) for r in found.values())
    # a row's own label plays no part in what is predicted for it
    rows[7] = line(shapes[7], shapes[7], 7)
    assert audit(spark, rows)[9][1] == found[9][1]
