from __future__ import annotations

import corpus_pipeline
from tabml.llm.words import plain_words
from tabml.sources import read_table
from tests.llm.rows import odd


def test_every_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = read_table(spark, folder, "documents")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == [*before.columns, "encoded"]
    rows = after.collect()
    assert 0.5 * before.count() < len(rows) < before.count()
    assert len({r["text"] for r in rows}) == len(rows)
    assert all(r["n_chars"] == len(r["text"]) and r["encoded"]["ids"] for r in rows)
    windows = set()
    for item in read_table(spark, folder, "benchmark").collect():
        own = plain_words(item["text"])
        windows.update(tuple(own[i:i + 10]) for i in range(len(own) - 9))
    for r in rows:
        own = plain_words(r["text"])
        assert not any(tuple(own[i:i + 10]) in windows for i in range(len(own) - 9))
        assert "@mail" not in r["text"]


def test_without_usable_labels_no_document_counts_as_toxic(spark, scratch):
    docs = odd(spark)
    for name, rows in (("none", []), ("unknown", [(1000, 1), (1001, 0)])):
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{name}").count() == 9


def test_few_labels_are_enough_to_drop_toxic_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    dropped = docs.join(kept, "doc_id", "left_anti").collect()
    assert 0 < len(dropped) < 0.2 * docs.count()
    assert all({b"trash", b"scum", b"moron", b"loser", b"disgusting"} & set(plain_words(r["text"])) for r in dropped)
