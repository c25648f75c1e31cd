"""The ads here are made up for the tests."""

from __future__ import annotations

import json
import random
import re

import pytest

from tabml.operators import similarity as sim
from tabml.operators.graph import linked_groups
from tabml.operators.pairs import ITEM_COLUMNS
from tabml.plans import pairs as jobs
from tests.helpers import as_bag

ITEMS = ("itemID long, categoryID long, title string, description string, images_array string, attrsJSON string, "
         "price double, locationID long, metroID double, lat double, lon double")


def item(i, title=None, description=None, images=None, attributes=None, category=1, location=1):
    return (i, category, title, description, images, attributes, 1.0, location, None, None, None)


def words(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else None


@pytest.mark.parametrize("block,least", [(1000, 0.5), (7, 0.5), (1000, 0.7)])
def test_similar_titles_equal_comparing_all_pairs(spark, monkeypatch, block, least):
    monkeypatch.setattr(sim, "BLOCK_ITEMS", block)
    draw = random.Random(1)
    rows = [item(i, " ".join(draw.choice(["Продам", "bike", "new", "red", "x1", "Éclair", "für"] + [f"w{k}" for k in range(9)])
                             for _ in range(draw.randrange(0, 6))), category=draw.randrange(2)) for i in range(150)]
    rows += [item(1000 + i, "bike, BIKE! new?") for i in range(40)] + [item(2000), item(2001, " - "), rows[5], rows[5]]
    found = sim.similar_titles(spark.createDataFrame(rows, ITEMS).repartition(3), least).collect()
    own = {r[0]: (r[1], words(r[2])) for r in rows}
    expected = [(a, b, jaccard(own[a][1], own[b][1])) for a in own for b in own
                if a < b and own[a][0] == own[b][0] and (jaccard(own[a][1], own[b][1]) or 0) >= least]
    assert as_bag(found) == as_bag(expected)


def test_measures_of_pairs(spark):
    rows = [item(1, "Red bike, new", "a b", " 11, 12 ,,13", '{"size": 1, "k": null, "x": {"y": [1, 2]}}'),
            item(2, "bike RED", None, "13,12, 12", '{"size": "1", "k": null, "z": "Q"}'),
            item(3, None, "", None, '[{"size": 1}]'), item(4, "bike", "a", "11", '{"size": 1} and more')]
    lookups = [spark.createDataFrame([(1, 1)], f"{c}ID long, {p}ID int") for c, p in (("category", "parentCategory"), ("location", "region"))]
    pairs = spark.createDataFrame([(a, b, 1, 1) for a in range(1, 5) for b in range(1, 5)],
                                  "itemID_1 long, itemID_2 long, isDuplicate int, generationMethod int")
    master = jobs.job_pair_similarity(pairs, spark.createDataFrame(rows, ITEMS), *lookups)
    found = {(r.itemID_1, r.itemID_2): tuple(r[m] for m in sim.MEASURES) for r in master.collect()}
    assert found[1, 2] == (pytest.approx(2 / 3), 0.0, 2, 2, 2)
    assert found[1, 3] == (0.0, 0.0, 0, 0, 0) and found[3, 3] == (None, None, 0, 0, 0)
    assert found[4, 4] == (1.0, 1.0, 1, 0, 0) and found[1, 1] == (1.0, 1.0, 3, 3, 3)
    assert all(found[a, b] == found[b, a] for a, b in found)


def test_groups_follow_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    links = chain + [(7, i) for i in range(1000, 1300)] + [(5, 5), (400, 399)]
    found = {r.node: (r.component, r["size"]) for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 301 + 301 + 1
    assert found[5] == (5, 1) and found[400] == (100, 301) and found[1299] == (7, 301)


def test_texts_come_back_as_they_were_exported(spark, scratch):
    attributes = json.dumps({"Вид": 'рама 26"', "n": [1, "a,b"]}, ensure_ascii=False)
    texts = [("one", 'first\n\nlast, "quoted"\n'), (' "', "\n"), ("x", "a\n\n\nb"), (None, "plain"), ('""', None)]

    def field(text, quoted=False):
        return "" if text is None else '"' + text.replace('"', '""') + '"' if quoted or set(text) & set(',"\n') else text

    body = "".join(f"{i},1,{field(t)},{field(d)},\"\",{field(attributes, True)},5.5,7,,,\n" for i, (t, d) in enumerate(texts))
    lines = (",".join(ITEM_COLUMNS) + "\n" + body + "9,1,broken \" here,,,,,7,,,\n").split("\n")[:-1]
    table = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file string, line_no long, line string")
    # the last record's quote never closes
    items = jobs.job_item_table(spark, table.repartition(3), output=scratch, line_break="\n")
    rows = sorted(items.collect(), key=lambda r: r.itemID)
    assert [(r.title, r.description) for r in rows] == texts
    assert all(json.loads(r.attrsJSON) == json.loads(attributes) and r.images_array is None for r in rows)
    assert as_bag(jobs.read_pair_table(spark, f"{scratch}/items", items.schema).collect()) == as_bag(rows)
    assert spark.read.option("header", True).csv(f"{scratch}/quarantine").first()["reason"] == "unfinished_record"


def test_ranking_is_a_plain_sort_of_the_scores(spark, data_root):
    from tabml.plans import pair_runs

    ranked = pair_runs.job_pair_rank(spark, f"{data_root}/sf0.001").collect()
    scoring = pair_runs.job_pair_master_scoring(spark, f"{data_root}/sf0.001").select("id").collect()
    assert sorted(r.id for r in ranked) == sorted(r.id for r in scoring)
    order = sorted(ranked, key=lambda r: (-r.probability, r.id))
    assert [r["rank"] for r in order] == list(range(1, len(order) + 1))
    assert len({r.probability for r in ranked}) > 5 and all(0 <= r.probability <= 1 for r in ranked)
