"""Pair joins on hand-made rows: repeated pairs and items, a self pair, missing ads and lookups."""

from __future__ import annotations

import pytest

from tabml.operators.pairs import join_pair_items, join_pair_parent_categories, join_pair_regions, pair_master


@pytest.fixture(scope="module")
def tables(spark):
    # made-up ads: 2 is repeated, 4 has an unknown location, 9 does not exist
    ads = [(1, 10, 100), (2, 10, 100), (2, 10, 100), (3, 11, 101), (4, 11, 999)]
    items = spark.createDataFrame(
        [(i, c, f"t{i}", None, None, None, 1.0, loc, None, 0.0, 0.0) for i, c, loc in ads],
        "itemID long, categoryID long, title string, description string, images_array string, attrsJSON string, "
        "price double, locationID long, metroID double, lat double, lon double")
    pairs = spark.createDataFrame(
        [(1, 3, 1, 1), (1, 3, 1, 1), (1, 3, 0, 1), (3, 1, 1, 2), (1, 1, 1, 1), (1, 2, 0, 3), (2, 2, 1, 1), (1, 9, 0, 1), (1, 4, 0, 1)],
        "itemID_1 long, itemID_2 long, isDuplicate int, generationMethod int")
    categories = spark.createDataFrame([(10, 1), (11, 2)], "categoryID long, parentCategoryID int")
    locations = spark.createDataFrame([(100, 5), (101, 6)], "locationID long, regionID int")
    return pairs, items, categories, locations


def count(rows):
    found = {}
    for r in rows:
        found[r["itemID_1"], r["itemID_2"]] = found.get((r["itemID_1"], r["itemID_2"]), 0) + 1
    return found


def test_items_multiply_and_missing_ones_drop_the_pair(tables):
    pairs, items, *_ = tables
    assert count(join_pair_items(pairs, items).collect()) == {
        (1, 3): 3, (3, 1): 1, (1, 1): 1, (1, 2): 2, (2, 2): 4, (1, 4): 1}


def test_lookups_drop_unknown_locations_and_both_orders_agree(tables):
    pairs, items, categories, locations = tables
    master = pair_master(pairs, items, categories, locations)
    steps = join_pair_parent_categories(join_pair_regions(join_pair_items(pairs, items), locations), categories)
    assert sorted(map(repr, master.collect())) == sorted(map(repr, steps.select(*master.columns).collect()))
    rows = master.collect()
    assert (1, 4) not in count(rows) and len(rows) == 11
    side = next(r for r in rows if (r["itemID_1"], r["itemID_2"]) == (3, 1))
    assert (side["regionID_1"], side["regionID_2"], side["parentCategoryID_1"], side["parentCategoryID_2"]) == (6, 5, 2, 1)
