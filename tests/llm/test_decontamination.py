from __future__ import annotations

import pytest

from tabml.llm.decontamination import benchmark_hits
from tests.llm.rows import documents, empty, odd, words


def brute_force(text, items, window):
    own, hit, found = (text or "").lower().split(), set(), set()
    for item, passage in items:
        parts = (passage or "").lower().split()
        for i in range(max(1, len(parts) - window + 1) if parts else 0):
            part = parts[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.update([item] if item is not None else [])
    return len(own), len(hit), sorted(map(str, found))


@pytest.mark.parametrize("slice_bytes", [8_000_000, 60])
def test_equals_brute_force(spark, slice_bytes):
    items = [(1, " ".join(words(14, 1))), (2, "w1 w2"), (3, "W5"), (4, None), (5, " "), (None, "w7 w8 w9"),
             (6, " ".join(words(14, 1))), (7, " ".join(words(12, 3)))]
    base, near = words(14, 1), words(12, 3)
    texts = [" ".join(words(50, s, 12)) for s in range(5)]
    texts += [" ".join(["z", *base, "z", *base[:9]]), " ".join(base[2:12]), " ".join(near[:9]), " ".join([*near, *near]), "W1 w2", None]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_hits(documents(spark, texts), table, slice_bytes=slice_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        hits = r["benchmark_hits"]
        found = hits["n_words"], sum(x["end"] - x["start"] for x in hits["ranges"]), hits["items"]
        assert found == brute_force(r["text"], items, 10)


def test_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "c d e")], "item_id long, text string")
    rows = benchmark_hits(odd(spark), items).collect()
    assert sorted(len(r["benchmark_hits"]["items"]) for r in rows) == [0] * 7 + [1] * 2
    assert benchmark_hits(empty(spark), items).count() == 0
    assert all(not r["benchmark_hits"]["ranges"] for r in benchmark_hits(odd(spark), items.limit(0)).collect())
