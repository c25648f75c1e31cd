"""The junk lines here are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tabml.llm import line_quality as lq
from tests.llm.rows import documents, empty, odd, words


def text(i: int) -> str:
    draw = random.Random(i)
    lines = [" ".join(words(12, 100 * i + j)) for j in range(draw.randrange(1, 8))]
    junk = [" ".join(f"{w}$$$" for w in words(12, 100 * i + j)) for j in range(draw.randrange(3, 9))]
    return "\n".join([*lines[:2], *junk] if i % 3 == 0 else lines)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [text(i) for i in range(300)])
    labels = spark.createDataFrame([(i + 1, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (1, None), (2, 1)],
                                   "doc_id long, quality int")
    return docs, lq.fit(docs, labels)


def test_unseen_documents_are_told_apart_line_by_line(model):
    docs, fitted = model
    right = []
    for r in lq.line_quality(docs.where("doc_id > 200"), fitted).collect():
        score, lines = r["line_quality"]
        assert (score >= 0.5) == ((r["doc_id"] - 1) % 3 > 0)
        right += [(p < 0.5) == ("$" in line) for p, line in zip(lines, r["text"].split("\n"), strict=True)]
    assert np.mean(right) > 0.9  # a good line beside junk may be taken for it


def test_forward_backward_equals_adding_up_all_labelings():
    draw = np.random.default_rng(1)
    chains = lq.Chains([np.zeros((n, 1), np.uint8) for n in (3, 1, 5)])
    evidence, pairs = draw.normal(size=9), draw.normal(size=(2, 2))
    good, expected = chains.marginals(evidence, pairs)
    together = np.zeros((2, 2))
    for start, size in zip(chains.starts, chains.sizes):
        total, own, counts = 0.0, np.zeros(size), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(size)):
            weight = np.exp(evidence[start:start + size] @ labels + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))
            total, own = total + weight, own + weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                counts[a, b] += weight
        assert good[start:start + size] == pytest.approx(own / total)
        together += counts / total
    assert expected == pytest.approx(together)


def test_odd_rows_and_empty_tables(spark, model):
    _, fitted = model
    rows = lq.line_quality(odd(spark), fitted).collect()
    assert len(rows) == 9 and all(0 <= r["line_quality"]["score"] <= 1 for r in rows)
    assert {len(r["line_quality"]["lines"]) for r in rows if r["doc_id"] in (1, 2)} == {1}
    untaught = lq.fit(empty(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["line_quality"]["score"] for r in lq.line_quality(odd(spark), untaught).collect()] == [0.5] * 9
    assert lq.line_quality(empty(spark), fitted).count() == 0
