"""How alike two entities are in their texts, images and attributes, and which pairs are worth a look.

:func:`comparable` turns an item's text columns into word sets, image sets and attribute maps once
per item, under the same column names, so that pair tables can be built from them as usual and no
text is parsed again for every pair it is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["titleSimilarity", "descriptionSimilarity", "sharedImages", "commonAttributes", "equalAttributes"]
# Words in at least this share of all titles are ordered by their number of titles, the others
# before them by name; so few can be that frequent that their table is always small.
FREQUENT_SHARE = 1e-4
# Items that share a word, category and location are compared in blocks of about this many.
BLOCK_ITEMS = 1_000


def text_words(text: Column | str) -> Column:
    """The distinct words of a text: runs of Unicode letters and numbers, lower-cased; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""))


def listed_images(images: Column | str) -> Column:
    """The distinct ids of a comma-separated list, outer white space removed."""
    images = F.col(images) if isinstance(images, str) else images
    pieces = F.transform(F.split(F.coalesce(images, F.lit("")), ","), lambda x: F.regexp_replace(x, r"\A\s+|\s+\z", ""))
    return F.array_distinct(F.array_remove(pieces, ""))


def attribute_map(attributes: Column | str) -> Column:
    """A JSON object as a map from key to the value's text; anything else is an empty map."""
    attributes = F.col(attributes) if isinstance(attributes, str) else attributes
    read = F.when(attributes.rlike(r"\}\s*\z"), F.from_json(attributes, "map<string,string>", {"allowSingleQuotes": "false"}))
    return F.coalesce(read, F.create_map().cast("map<string,string>"))


def comparable(items: DataFrame) -> DataFrame:
    """Items whose title and description are word sets, image list a set and attributes a map."""
    return items.withColumns({
        "title": text_words("title"), "description": text_words("description"),
        "images_array": listed_images("images_array"), "attrsJSON": attribute_map("attrsJSON")})


def overlap(a: Column, b: Column) -> Column:
    """Common elements of two sets divided by the elements of either; null if both are empty."""
    both = F.size(F.array_intersect(a, b))
    return F.try_divide(both.cast("double"), (F.size(a) + F.size(b) - both).cast("double"))


def with_similarity(master: DataFrame) -> DataFrame:
    """Add the five :data:`MEASURES` to a pair table built from :func:`comparable` items."""
    one, two = F.col("attrsJSON_1"), F.col("attrsJSON_2")
    common = F.array_intersect(F.map_keys(one), F.map_keys(two))
    equal = F.filter(common, lambda k: F.element_at(one, k).eqNullSafe(F.element_at(two, k)))
    return master.withColumns({
        "titleSimilarity": overlap(F.col("title_1"), F.col("title_2")),
        "descriptionSimilarity": overlap(F.col("description_1"), F.col("description_2")),
        "sharedImages": F.size(F.array_intersect("images_array_1", "images_array_2")),
        "commonAttributes": F.size(common), "equalAttributes": F.size(equal)})


def _ordered_titles(items: DataFrame) -> DataFrame:
    """``itemID, categoryID, locationID, words``: title words, rare ones first."""
    titles = items.dropDuplicates(["itemID"]).select("itemID", "categoryID", "locationID", text_words("title").alias("words"))
    words = titles.select("itemID", "categoryID", "locationID", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("itemID").alias("items"))
    least = max(2.0, FREQUENT_SHARE * items.count())
    ranked = words.join(F.broadcast(counts.where(F.col("items") >= least)), "word", "left")
    return ranked.groupBy("itemID", "categoryID", "locationID").agg(F.transform(F.array_sort(F.collect_list(
        F.struct(F.coalesce("items", F.lit(0)).alias("items"), "word"))), lambda x: x["word"]).alias("words"))


def similar_titles(items: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """``itemID_1, itemID_2, titleSimilarity`` for all pairs of items of one category and location whose
    titles have a word overlap of ``min_similarity`` or more; repeated items count once.

    Two titles that are alike enough share one of their first words, whatever order all titles
    follow, so with rare words first only few items meet.  Where many share a word all the same,
    they are dealt into blocks and met block by block, each pair of blocks a group of its own.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    n = F.size("words")
    needed = F.ceil(n * min_similarity - 1e-9).cast("int")
    first = _ordered_titles(items).withColumn("first", F.slice("words", 1, n - needed + 1)).withColumn("word", F.explode("first"))
    key = ["categoryID", "locationID", "word"]
    sizes = first.groupBy(key).agg(F.ceil(F.count("itemID") / BLOCK_ITEMS).cast("int").alias("blocks"))
    dealt = (first.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("itemID"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    left = dealt.where("own <= other").select(*key, low, high, F.col("itemID").alias("a"), F.col("words").alias("words_a"),
                                              F.col("first").alias("first_a"))
    right = dealt.where("own >= other").select(*key, low, high, F.col("itemID").alias("b"), F.col("words").alias("words_b"),
                                               F.col("first").alias("first_b"))
    met = left.join(right, [*key, "low", "high"]).where(
        ((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
        & (F.size("words_a") >= F.size("words_b") * min_similarity - 1e-9)
        & (F.size("words_b") >= F.size("words_a") * min_similarity - 1e-9)
        # a pair that shares several first words is reported by the first of them
        & (F.element_at(F.array_intersect("first_a", "first_b"), 1) == F.col("word")))
    return met.select(F.least("a", "b").alias("itemID_1"), F.greatest("a", "b").alias("itemID_2"),
                      overlap(F.col("words_a"), F.col("words_b")).alias("titleSimilarity")).where(
        F.col("titleSimilarity") >= min_similarity)
