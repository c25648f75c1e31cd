"""The misspelt words here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tabml.llm.spelling import pivots, spelling_variants, word_runs
from tests.llm.rows import empty, odd


def edits(a: str, b: str) -> bool:
    """Whether one character inserted, deleted or replaced turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)):] == long[same + 1:]


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [x for x in counts if edits(w, x)] for w in counts}
    form = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in form.items() if counts[x] >= 5 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(3)
    counts: Counter = Counter()
    for _ in range(60):
        word = "".join(draw.choice("abéÿ") for _ in range(draw.randrange(6, 10)))
        for n in (500, 90, 12, 5):  # chains of ever rarer spellings
            counts[word] += n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "bé"]) + word[at + 1:]
    counts.update({"aaaaaa": 40, "aaaaaaa": 7, "aaaaaaaa": 200})
    table = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(3)
    found = spelling_variants(table.selectExpr("word", "explode(sequence(1, n))").select("word"))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(kept), key=repr)


def test_pivots_are_the_lightest_disjoint_pair():
    draw = random.Random(4)
    for _ in range(300):
        places = sorted(draw.sample(range(12), draw.randrange(3, 8)))
        weights = [draw.randrange(9) for _ in places]
        weight = dict(zip(places, weights))
        a, b = pivots(places, weights)
        assert b - a >= 2
        assert weight[a] + weight[b] == min(weight[p] + weight[q] for p in places for q in places if q - p >= 2)


def test_words_of_odd_rows(spark):
    words = word_runs(odd(spark))
    assert words.where("doc_id = 6").first()["word"] == "é" and "text" not in words.columns
    assert spelling_variants(words).count() == 0
    assert spelling_variants(word_runs(empty(spark))).count() == 0
    nulls = spark.createDataFrame([(None,)] * 9 + [("strasse",)] * 5, "word string")
    assert [tuple(r) for r in spelling_variants(nulls).collect()] == [("strasse", None, "strasse", 5, 0, None)]
    with pytest.raises(ValueError):
        spelling_variants(nulls, min_length=4)
