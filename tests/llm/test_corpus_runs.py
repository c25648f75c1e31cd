"""The functions on whole tables against plain Python.  All documents, names, numbers and keys
here are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
import sentencepiece

from tabml.llm import corpus_runs
from tests.llm.rows import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "which of the seven old bridges over the river was built first and by whom"
LONG = " ".join(words(60, 1))
TEXTS = [
    None, "", " \n\t ", "one two", LONG, LONG, LONG + " tail", LONG.upper(), " ".join(words(60, 2)),
    "Under the MIT License, not the Apache license. GNU General Public License; mit license",
    f"Quiz: {PASSAGE}?\nIt is {PASSAGE.upper()} again", PASSAGE[:30], "tiny item here", "é😀 ß tiny item, here",
    "write to a.b@example.org or x@y, call +49 (30) 1234-5678, host 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111",
    "😀 +12 345 and 4111-1111-1111-1112 and me@mail.example.com",
    'API_KEY = "abc/def+123", Password: short, secret=x1 AKIA' + "Q7" * 9 + " " + "0a1b2c" * 5 + " token:'abcdef'",
    "a b c a b c a b c # * <x>\nsame line\nsame line\n\nsame line", "word " * 80, "you stupid fool " * 3,
]
TOXIC = {n for n in range(100, 160) if n % 3 == 0}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = list(enumerate(TEXTS, 1)) + [
        (n, " ".join([*words(12, n), "stupid idiot" if n in TOXIC else "kind friend"])) for n in range(100, 160)]
    spark.createDataFrame([(n, t, "en", f"s{n % 3}", len(t or "")) for n, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, int(n in TOXIC), float(n not in TOXIC)) for n in range(100, 160)],
                          "doc_id long, toxic int, quality double").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b", PASSAGE), ("a", "Tiny item HERE"), ("c", None), ("d", " "), ("e", " ".join(words(12, 99)))],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, dict(rows)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def compare(df, texts, plain, columns):
    found = {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}
    assert found == {n: plain(text) for n, text in texts.items()}


def test_shards(spark, folder):
    rows = corpus_runs.hilbert_shards(spark, folder[0]).collect()
    data = {n: (t or "").encode() for n, t in folder[1].items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {n: (len(t) + 16, crc32(t)) for n, t in data.items()}
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(40) for i in range(sizes[s])]
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}


def test_licenses(spark, folder):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

    def plain(text):
        found = WORD.findall(lowered(text))
        places = [(i, name) for i in range(len(found)) for p, name in phrases.items() if tuple(found[i:i + len(p)]) == p]
        starts = [i for i, _ in places]
        return (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places})))

    compare(corpus_runs.license_scan(spark, folder[0]), folder[1], plain, ["n_words", "n_base", "first_word", "last_word", "base_labels"])


def test_tokens(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def plain(text):
        ids = library.encode(text or "")
        return len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))

    compare(corpus_runs.token_ids(spark, folder[0]), folder[1], plain, ["n_tokens", "ids_sha256", "decoded_sha256"])


def test_quality_counts(spark, folder):
    def plain(text):
        found = TOKEN.findall(text or "")
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        lines = [x for x in (text or "").split("\n") if TOKEN.search(x)]
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
                len(found) < 50 or 100 * repeated > 50 * len(found))

    df = corpus_runs.document_quality(spark, folder[0])
    compare(df, folder[1], plain, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
    assert df.where("kept and base_failed").count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans(text, kinds):
    """``(kind, start, end)`` of the matches that pass their kind's check, in order of kind and start."""
    return [(kind, m.start(), m.end()) for kind, (pattern, check) in kinds.items()
            for m in re.finditer(pattern, text or "") if check(m)]


def joined(found) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in found)


def test_personal_data(spark, folder):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}

    def plain(text):
        found = spans(text, kinds)
        return *[sum(k == kind for k, _, _ in found) for kind in kinds], digest(joined(found))

    compare(corpus_runs.personal_data(spark, folder[0]), folder[1], plain, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"])


def test_secrets(spark, folder):
    kinds = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}

    def plain(text):
        found = spans(text, kinds)
        counts = [sum(k == kind for k, _, _ in found) for kind in kinds]
        return *counts, digest(joined(sorted(found, key=lambda s: s[1])))

    compare(corpus_runs.secret_spans(spark, folder[0]), folder[1], plain, ["n_assign", "n_access", "n_hex", "base_sha256"])


def test_benchmark_hits(spark, folder):
    items = {name: WORD.findall(lowered(t)) for name, t in (("a", "Tiny item HERE"), ("b", PASSAGE), ("e", " ".join(words(12, 99))))}
    windows = {(name, tuple(w[i:i + 10])) for name, w in items.items() for i in range(max(1, len(w) - 9))}

    def plain(text):
        found, hit, met = WORD.findall(lowered(text)), set(), set()
        for name, window in windows:
            for i in range(len(found)):
                if tuple(found[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    met.add(name)
        return len(found), len(hit), len(met), digest(",".join(sorted(met))), bool(hit)

    compare(corpus_runs.benchmark_hits(spark, folder[0]), folder[1], plain, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_near_duplicates(spark, folder):
    sets = {}
    for n, text in folder[1].items():
        found = TOKEN.findall(lowered(text))
        sets[n] = {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()
    low = {n: n for n in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = min(low[a], low[b])
    rows = corpus_runs.near_duplicates(spark, folder[0]).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {n: (len(s), low[n]) for n, s in sets.items()}
    assert len(set(low.values())) < len(low)


@pytest.mark.parametrize("run, parts, part, limit", [(corpus_runs.toxicity_scores, 5, 0, 0.5), (corpus_runs.line_scores, 4, 2, 0.7)])
def test_scores(spark, folder, run, parts, part, limit):
    rows = run(spark, folder[0]).collect()
    assert {r.doc_id: r.held_out for r in rows} == {n: crc32(str(n).encode()) % parts == part for n in folder[1]}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= limit) for r in rows)
