"""The toxic words here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tabml.llm import toxicity as tox
from tests.llm.rows import documents, empty, odd, words


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [" ".join([*words(40, i, 3000), *(["grumbug", f"snarkle{i % 7}"] if i % 4 == 0 else [])]) for i in range(400)]
    docs = documents(spark, texts).cache()
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (1, None), (1, 1)],
                                   "doc_id long, toxic int")
    return docs, labels


def test_held_out_documents_are_told_apart(labelled):
    docs, labels = labelled
    scorer = tox.fit(docs, labels, usable=tox.F.col("doc_id") % 5 != 0)
    assert all(i % 5 for i in scorer.ids)
    rows = tox.toxicity(docs.where("doc_id % 5 = 0"), scorer).collect()
    right = [(r["toxicity"]["score"] >= 0.5) == (r["doc_id"] % 4 == 1) for r in rows]
    assert np.mean(right) > 0.97
    assert all(n["similarity"] <= 1 + 1e-9 for r in rows for n in r["toxicity"]["neighbours"])


def test_search_finds_the_nearest_by_exact_cosine():
    draw = random.Random(1)

    def vector():
        own = {t: draw.random() for t in draw.sample(range(60), draw.randrange(1, 8))}
        length = sum(w * w for w in own.values()) ** 0.5
        return {t: w / length for t, w in own.items()}

    def arrays(v):
        return np.array(sorted(v), np.int64), np.array([v[t] for t in sorted(v)])

    vectors = [vector() for _ in range(1000)]
    index = tox.BlockMaxIndex([arrays(v) for v in vectors], 60)
    for query in [vector() for _ in range(50)]:
        exact = sorted((sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors), reverse=True)
        assert [s for _, s in index.nearest(arrays(query), 10)] == pytest.approx([s for s in exact if s > 0][:10])


def test_odd_rows_and_empty_tables(spark, labelled):
    docs, labels = labelled
    rows = tox.toxicity(odd(spark), tox.fit(docs, labels)).collect()
    assert len(rows) == 9 and all(r["toxicity"]["score"] < 0.5 for r in rows)
    nothing = tox.fit(empty(spark), labels.limit(0))
    assert [r["toxicity"]["score"] for r in tox.toxicity(odd(spark), nothing).collect()] == [0.0] * 9
    assert tox.toxicity(empty(spark), nothing).count() == 0


def test_texts_without_telling_terms_score_as_all_examples_if_each_has_some():
    examples = [(i, int(i % 4 == 0), [int(i % 4 == 0)]) for i in range(100)]
    scorer = tox.NearestExamples(["calm", "grumbug"], np.array([75, 25]), 100, 15, examples)
    scorer.calibrate([scorer.vote_of_others(i, found) for i, _, found in examples])
    assert [scorer(t)["score"] for t in ("neither word", "", None)] == [pytest.approx(25.5 / 101)] * 3
    assert scorer("grumbug")["score"] > 0.5 > scorer("calm")["score"]


def test_a_few_balanced_examples_are_enough_to_tell_words(spark):
    texts = [" ".join([*words(40, i, 3000), "grumbug" if i % 2 else "calm"]) for i in range(24)]
    examples = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, label int")
    assert {"grumbug", "calm"} <= set(tox.telling_terms(examples))
