from __future__ import annotations

import random

import numpy as np
import pytest

from tabml.llm import near_duplicates as dup
from tabml.operators.graph import components
from tests.llm.rows import documents, empty, odd, words


def brute_force(texts, size, percent):
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i + 1, len(s), root[i] + 1) for i, s in enumerate(sets)]


def edited(base: list[str], edits: int, seed: int) -> list[str]:
    draw, out = random.Random(seed), list(base)
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"new{draw.random()}"
    return out


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_equals_brute_force(spark, size, percent):
    texts = []
    for group in range(6):
        base = words(20 + 30 * group, group)
        texts += [" ".join(edited(base, k % 4, 10 * group + k)) for k in range(8)]
        texts.append(" ".join(base[:-1]))
    texts += ["A b  c d e", "a b c d e", "a b c d", "a b c", "x", None, "", " "]
    found = dup.near_duplicates(documents(spark, texts), size=size, percent=percent)
    assert sorted(map(tuple, found.collect())) == brute_force(texts, size, percent)


def test_blocks_of_a_family_find_the_same_components(spark):
    base = words(60, 1)
    texts = [" ".join(edited(base, k % 5, k)) for k in range(60)]
    whole = dup.F.coalesce("text", dup.F.lit(""))
    found = dup.candidates(documents(spark, texts), whole, 4, 80).cache()
    one, many = (components(dup.set_links(found, 80, n)).collect() for n in (4096, 7))
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_search_equals_counting():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 80, 40)) for _ in range(50)]
    lists = dup.InvertedLists(sets)
    for query in sets[:10]:
        for least in (1, 5, 15, 30):
            found, common = lists.search(query, least)
            overlap = [len(np.intersect1d(query, s)) for s in sets]
            assert dict(zip(found.tolist(), common.tolist(), strict=True)) == {
                i: n for i, n in enumerate(overlap) if n >= least}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    links = spark.createDataFrame([*chain, *[(100, i) for i in range(101, 140)], (7, 7)], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 140)}}


def test_odd_rows(spark):
    rows = dup.near_duplicates(odd(spark)).collect()
    assert len(rows) == 9
    by_id = {(r["doc_id"], r["n_shingles"]): r["component"] for r in rows}
    assert by_id[1, 0] == 1 and by_id[2, 0] == 2 and by_id[3, 0] == 3 and by_id[None, 1] is None
    assert dup.one_of_each(odd(spark)).count() == 8
    assert dup.near_duplicates(empty(spark)).count() == 0


def test_one_of_each_tells_rows_apart_by_key_and_text(spark):
    copied, near, other, lone = (" ".join(words(60, n)) for n in range(4))
    rows = [(1, copied), (7, copied), (7, lone), (None, copied + " more"), (None, near), (None, near + " more"),
            (8, other), (8, other + " more"), (9, ""), (None, None)]
    kept = dup.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6
    assert {(1, copied), (7, lone), (9, ""), (None, None)} < set(map(tuple, kept))
    assert sorted((r["doc_id"] or 0, r["text"].split()[0]) for r in kept if r["text"] and r["doc_id"] in (None, 8)) == [
        (0, near.split()[0]), (8, other.split()[0])]
