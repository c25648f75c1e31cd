"""Candidate-pair tables: two entities side by side, suffixed ``_1`` and ``_2``.

The pair table is the largest input and items are large too, so the item joins
are shuffle joins; adaptive execution splits the partitions of hot items (one
ad may appear in a large share of all pairs).  The two lookups (locations and
categories) are broadcast after their row counts are checked, and items are
enriched with both lookups *before* the item joins, so each lookup is joined
once per item instead of twice per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.numeric import coordinate_diff, log10_price
from tabml.operators.graph import common_neighbours
from tabml.sources.sinks import cut_lineage

ITEM_COLUMNS = ["itemID", "categoryID", "title", "description", "images_array", "attrsJSON",
                "price", "locationID", "metroID", "lat", "lon"]
PAIR_COLUMNS = ["itemID_1", "itemID_2", "isDuplicate", "generationMethod"]
LOOKUP_COLUMNS = ["regionID_1", "regionID_2", "parentCategoryID_1", "parentCategoryID_2"]
# The eight categorical columns of the basic pair model, in slot order.
CATEGORICAL = ["categoryID_1", "locationID_1", "regionID_1", "parentCategoryID_1",
               "categoryID_2", "locationID_2", "regionID_2", "parentCategoryID_2"]
FLAG_SOURCES = ["categoryID", "locationID", "regionID", "parentCategoryID"]
FLAGS = [f"{c}Match" for c in FLAG_SOURCES]
# Numeric slots of the 22-slot model, after the 8 categories and 4 flags.
NUMERIC_SLOTS = ["price_1", "lat_1", "lon_1", "price1Log", "price_2", "lat_2", "lon_2",
                 "price2Log", "latDiff", "lonDiff"]

# Largest lookup that is broadcast; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it: a lookup that has grown past
    ``max_rows`` is left to a shuffle join instead."""
    return F.broadcast(df) if df.count() <= max_rows else df


def side_columns(k: int) -> list[str]:
    """Item columns of side ``k`` as they appear in a pair table."""
    return [f"i_itemID_{k}"] + [f"{c}_{k}" for c in ITEM_COLUMNS[1:]]


def _item_side(items: DataFrame, k: int, extra: tuple[str, ...] = ()) -> DataFrame:
    return items.select(
        F.col("itemID").alias(f"i_itemID_{k}"),
        *[F.col(c).alias(f"{c}_{k}") for c in ITEM_COLUMNS[1:]],
        *[F.col(c).alias(f"{c}_{k}") for c in extra],
    )


def join_pair_items(pairs: DataFrame, items: DataFrame,
                    key_columns: list[str] | None = None) -> DataFrame:
    """Inner-join each pair with the items of ``itemID_1`` and of ``itemID_2``.

    Output: the pair's ``key_columns`` (default the four labeled-pair columns),
    then the 11 item columns of each side suffixed ``_k`` with the key renamed
    ``i_itemID_k``.  Repeated pairs or items multiply; missing items drop the pair.
    """
    keys = key_columns or PAIR_COLUMNS
    s1, s2 = _item_side(items, 1), _item_side(items, 2)
    joined = pairs.join(s1, F.col("itemID_1") == F.col("i_itemID_1")).join(
        s2, F.col("itemID_2") == F.col("i_itemID_2")
    )
    return joined.select(*keys, *side_columns(1), *side_columns(2))


def enrich_items(items: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """Items with ``regionID`` and ``parentCategoryID``; items whose location or
    category is missing from the lookups are dropped (inner joins)."""
    loc = bounded_broadcast(locations.select("locationID", "regionID"))
    cat = bounded_broadcast(categories.select("categoryID", "parentCategoryID"))
    return items.join(loc, "locationID").join(cat, "categoryID")


def pair_master(pairs: DataFrame, items: DataFrame, categories: DataFrame,
                locations: DataFrame, key_columns: list[str] | None = None) -> DataFrame:
    """The pair table: pair columns, both sides' item columns, then
    ``regionID_1, regionID_2, parentCategoryID_1, parentCategoryID_2``.

    Equal to joining the items first and the lookups afterwards, in any order,
    because every join is an inner equi-join.
    """
    keys = key_columns or PAIR_COLUMNS
    rich = enrich_items(items, categories, locations)
    extra = ("regionID", "parentCategoryID")
    s1, s2 = _item_side(rich, 1, extra), _item_side(rich, 2, extra)
    joined = pairs.join(s1, F.col("itemID_1") == F.col("i_itemID_1")).join(
        s2, F.col("itemID_2") == F.col("i_itemID_2")
    )
    return joined.select(*keys, *side_columns(1), *side_columns(2), *LOOKUP_COLUMNS)


def join_pair_regions(joined: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``regionID_1``/``regionID_2`` by inner joins on each side's location."""
    loc = bounded_broadcast(locations.select("locationID", "regionID"))
    out = joined
    for k in (1, 2):
        side = loc.select(F.col("locationID").alias(f"_loc{k}"), F.col("regionID").alias(f"regionID_{k}"))
        out = out.join(side, F.col(f"locationID_{k}") == F.col(f"_loc{k}")).drop(f"_loc{k}")
    return out


def join_pair_parent_categories(joined: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``parentCategoryID_1``/``_2`` (the direct parent only) by inner joins."""
    cat = bounded_broadcast(categories.select("categoryID", "parentCategoryID"))
    out = joined
    for k in (1, 2):
        side = cat.select(F.col("categoryID").alias(f"_cat{k}"),
                          F.col("parentCategoryID").alias(f"parentCategoryID_{k}"))
        out = out.join(side, F.col(f"categoryID_{k}") == F.col(f"_cat{k}")).drop(f"_cat{k}")
    return out


def pair_match_flags(master: DataFrame) -> DataFrame:
    """Add ``<x>Match`` for category, location, region and parent category: equal
    sides give true, different false, a null side null."""
    return master.withColumns({f"{c}Match": F.col(f"{c}_1") == F.col(f"{c}_2") for c in FLAG_SOURCES})


def with_price_logs(master: DataFrame) -> DataFrame:
    """Add ``price1Log``/``price2Log``: log10 of the price, null price as 1.0, null for <= 0."""
    return master.withColumns({
        "price1Log": log10_price("price_1"),
        "price2Log": log10_price("price_2"),
    })


def with_coordinate_diffs(master: DataFrame) -> DataFrame:
    """Add signed ``latDiff``/``lonDiff`` with null coordinates as 0.0."""
    return master.withColumns({
        "latDiff": coordinate_diff("lat_1", "lat_2"),
        "lonDiff": coordinate_diff("lon_1", "lon_2"),
    })


def rich_numeric_columns(master: DataFrame) -> DataFrame:
    """Add the ten numeric slots of the 22-slot model with their defaults applied:
    null prices 1.0, null coordinates 0.0, null logs 0.0."""
    df = with_coordinate_diffs(with_price_logs(master))
    return df.withColumns({
        "price_1": F.coalesce(F.col("price_1"), F.lit(1.0)),
        "price_2": F.coalesce(F.col("price_2"), F.lit(1.0)),
        "lat_1": F.coalesce(F.col("lat_1"), F.lit(0.0)),
        "lat_2": F.coalesce(F.col("lat_2"), F.lit(0.0)),
        "lon_1": F.coalesce(F.col("lon_1"), F.lit(0.0)),
        "lon_2": F.coalesce(F.col("lon_2"), F.lit(0.0)),
        "price1Log": F.coalesce(F.col("price1Log"), F.lit(0.0)),
        "price2Log": F.coalesce(F.col("price2Log"), F.lit(0.0)),
    })


def price_similarity(master: DataFrame) -> DataFrame:
    """``score = -|price1Log - price2Log|`` (null logs as 0.0) and ``label`` (isDuplicate)."""
    df = with_price_logs(master)
    diff = F.coalesce(F.col("price1Log"), F.lit(0.0)) - F.coalesce(F.col("price2Log"), F.lit(0.0))
    return df.select((-F.abs(diff)).alias("score"), F.col("isDuplicate").cast("double").alias("label"))


# Why a candidate pair has no score, in the order in which reasons are given.
COVERAGE = ("missing_ad", "rejected_ad", "missing_location", "missing_category", "scored")


def pair_coverage(pairs: DataFrame, items: DataFrame, rejected: DataFrame, categories: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """``id, status`` for every row of ``pairs``: ``scored`` if :func:`pair_master` keeps the pair,
    else the first reason in ``COVERAGE`` that holds for one of its ads.

    ``items`` are the usable ads and ``rejected`` the ``itemID`` of unusable records; an ad with
    both is judged by its usable ones, and by the best of these.
    """
    missing_ad, rejected_ad, missing_location, missing_category, scored = map(F.lit, range(len(COVERAGE)))
    known_locations = bounded_broadcast(locations.select("locationID", F.lit(True).alias("_loc")).distinct())
    known_categories = bounded_broadcast(categories.select("categoryID", F.lit(True).alias("_cat")).distinct())
    usable = items.join(known_locations, "locationID", "left").join(known_categories, "categoryID", "left").select(
        "itemID", F.when(F.col("_loc").isNull(), missing_location).when(F.col("_cat").isNull(), missing_category)
        .otherwise(scored).alias("_state"))
    states = usable.unionByName(rejected.select("itemID", rejected_ad.alias("_state"))).groupBy("itemID").agg(
        F.max("_state").alias("best"), F.min(F.when(F.col("_state") > rejected_ad, F.col("_state"))).alias("first"))
    ads = states.select("itemID", F.when(F.col("best") == scored, scored).otherwise(
        F.coalesce("first", rejected_ad)).alias("_state"))
    for k in (1, 2):
        side = ads.select(F.col("itemID").alias(f"itemID_{k}"), F.col("_state").alias(f"_state_{k}"))
        pairs = pairs.join(side, f"itemID_{k}", "left")
    worst = F.least(*[F.coalesce(f"_state_{k}", missing_ad) for k in (1, 2)])
    return pairs.select("id", F.element_at(F.array(*map(F.lit, COVERAGE)), worst + 1).alias("status"))


def label_conflicts(pairs: DataFrame) -> DataFrame:
    """Pairs with a label 0 that other labels contradict: ``itemID_1, itemID_2`` (the smaller id first),
    ``negativeRows``, ``positiveRows`` and ``commonDuplicates``, the ads that are duplicates of both.

    The sides of a row may be in either order; rows that name one ad twice don't count.
    """
    counts = cut_lineage(pairs.where("itemID_1 != itemID_2").groupBy(
        F.least("itemID_1", "itemID_2").alias("a"), F.greatest("itemID_1", "itemID_2").alias("b")).agg(
        F.count_if(F.col("isDuplicate") == 0).alias("negativeRows"), F.count_if(F.col("isDuplicate") == 1).alias("positiveRows")))
    negative = counts.where("negativeRows > 0")
    common = common_neighbours(negative.select("a", "b"), counts.where("positiveRows > 0").select("a", "b"))
    found = negative.join(common, ["a", "b"], "left").where("positiveRows > 0 or common is not null")
    return found.select(F.col("a").alias("itemID_1"), F.col("b").alias("itemID_2"), "negativeRows", "positiveRows",
                        F.coalesce("common", F.lit(0)).cast("long").alias("commonDuplicates"))
