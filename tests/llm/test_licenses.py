from __future__ import annotations

import re

from tabml.llm.licenses import STEP, TEMPLATES, Template, license_scan
from tests.llm.rows import documents, empty, odd, words


def places(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, t.label) for t in TEMPLATES if t.exact for i in range(len(own)) if own[i:i + len(t.words)] == t.words]
    return len(own), len(found), min(found, default=(None,))[0], max(found, default=(None,))[0], sorted({x for _, x in found})


def test_exact_names_are_found_wherever_blocks_begin(spark):
    texts = [" ".join([*words(n, n), "The MIT", "license", *words(40, 1), "General-Public  License"])
             for n in (0, STEP - 2, STEP - 1, STEP, 2 * STEP - 1, 200)]
    texts += ["mit xlicense", "mitlicense", "license mit", "Apache\nLICENSE " * 70, "É mit license", None, ""]
    for r in license_scan(documents(spark, texts)).collect():
        own = r["license"]
        assert (own["n_words"], own["n_exact"], own["first"], own["last"], own["exact_labels"]) == places(r["text"])


def test_notices_are_found_at_their_share_of_words(spark):
    notice = Template("x", "one two three four five six seven eight nine ten")
    cut = {n: notice.words[:n] for n in (8, 9, 10)}
    texts = [" ".join([*words(45, n), *reversed(part), *words(45, n)]) for n, part in cut.items()]
    texts.append(" ".join([*cut[10][:5], *words(80, 1), *cut[10][5:]]))  # too far apart for one block
    rows = license_scan(documents(spark, texts), templates=(notice,)).orderBy("doc_id").collect()
    assert [r["license"]["labels"] for r in rows] == [[], ["x"], ["x"], []]
    assert [r["license"]["score"] for r in rows] == [0.0, 0.9, 1.0, 0.0]


def test_odd_rows_and_empty_tables(spark):
    rows = license_scan(odd(spark)).collect()
    assert len(rows) == 9 and all(r["license"]["score"] == 0 for r in rows)
    assert license_scan(empty(spark)).count() == 0


def test_templates_of_any_length_are_found_wherever_blocks_begin(spark):
    long, short = Template("long", " ".join(f"t{i}" for i in range(150))), Template("short", "one two three four")
    texts = [" ".join([*words(n, n), *long.words, *words(40, 1)]) for n in (0, 31, 127, 128, 200)]
    texts.append(" ".join([*short.words[:2], *words(80, 1), *short.words[2:]]))  # too far apart for a short template
    rows = license_scan(documents(spark, texts), templates=(long, short)).orderBy("doc_id").collect()
    assert [r["license"]["labels"] for r in rows] == [["long"]] * 5 + [[]]


def test_a_disclaimer_alone_names_its_licence(spark):
    text = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
            "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
    assert license_scan(documents(spark, [text])).first()["license"]["labels"] == ["mit"]
