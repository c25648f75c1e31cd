from __future__ import annotations

import random
import re
from collections import Counter
from collections import Counter

from pyspark.sql import functions as F

from tabml.llm.quality import document_quality
from tests.llm.rows import documents, empty, odd, words


def brute_force(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    seen, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered.update((i, i + 1, i + 2))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_brute_force(spark):
    texts = [" ".join(words(n, n, v)) for n, v in ((3, 5), (4, 1), (60, 4), (200, 30), (300, 3000))]
    texts += ["a\nb\na\n \n \nb #*$ é|<>\r\nb", "a a a", "a a a a", None, "", "\n\n"]
    rows = document_quality(documents(spark, texts)).select("text", "quality.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == brute_force(r["text"])
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])


def test_documents_of_shared_lines_are_rejected(spark):
    menu = " ".join(f"m{i}" for i in range(60))
    own = [" ".join(words(60, i, 100_000)) for i in range(6)]
    texts = [f"{menu} page {i}" for i in range(6)]              # lines alike but for a digit
    texts += [f"{x}\n{menu} page 1" for x in own]                 # half boilerplate
    texts += [own[0] + " copy"] * 8                               # copies are documents too
    rows = document_quality(documents(spark, texts).withColumn("source", F.lit("s")), max_documents=5, return_text=True).orderBy("doc_id").collect()
    assert [r["quality"]["kept"] for r in rows] == [False] * 6 + [True] * 6 + [False] * 8
    assert [r["quality"]["boilerplate_words"] for r in rows] == [62] * 12 + [61] * 8
    assert [r["quality"]["text_left"] for r in rows] == [""] * 6 + own + [""] * 8


def test_shared_lines_equal_counting_documents(spark):
    draw = random.Random(7)
    texts = ["\n".join(draw.choice(["", " ", "Menu 1", "menu  2", "home", "é", "About us", f"own {draw.random()}".replace("0", "o")])
                       for _ in range(draw.randrange(1, 7))) for _ in range(60)]
    texts += [texts[0]] * 30

    def plain(line: str) -> str:
        return " ".join(re.sub("[1-9]", "0", line.lower()).split())

    held = Counter((i % 2, x) for i, t in enumerate(texts) for x in {plain(x) for x in t.split("\n")} if x)
    for r in document_quality(documents(spark, texts), max_documents=12, return_text=True).collect():
        lines = r["text"].split("\n")
        shared = [held[(r["doc_id"] - 1) % 2, plain(x)] > 12 for x in lines]
        assert r["quality"]["boilerplate_words"] == sum(len(x.split()) for x, s in zip(lines, shared) if s)
        assert r["quality"]["text_left"] == "\n".join(x for x, s in zip(lines, shared) if not s)


def test_odd_rows_and_empty_tables(spark):
    rows = document_quality(odd(spark)).collect()
    assert len(rows) == 9 and {r["doc_id"] for r in rows if not r["quality"]["base_failed"]} == {4}
    assert document_quality(empty(spark)).count() == 0
