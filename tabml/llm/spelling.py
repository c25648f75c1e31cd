"""Rare spellings of frequent words, by a join on pivotal grams.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Such an edit spoils at most one of two disjoint bigrams, so of a word's two pivots one is found
in the other word too.  Bigrams are ordered by how many words hold them, rarest first:

* a word's prefix is its first three bigrams in that order, more where the third is repeated;
* its pivots are the two disjoint ones among them that the fewest words hold, chosen by dynamic
  programming over their positions.

Of two near words, the one whose prefix ends first in the order has a pivot in the other's
prefix.  The edit lies on one side of that pivot, so on the other side the words are the same up
to the pivot: pivots and prefixes meet by that part of the word, which also fixes their
positions.  Pairs that meet are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tabml.llm.batches import attach
from tabml.llm.columns import lowered
from tabml.sources.sinks import cut_lineage

RUN = r"[A-Za-zÀ-ÿ]+"
PREFIX = 3
KEYS = StructType([StructField("last", IntegerType()), StructField("pivots", ArrayType(StringType())),
                   StructField("prefix", ArrayType(StringType()))])


def word_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with one row per word of ``text`` in ``word``: runs of ASCII and Latin-1 letters, A-Z
    lower-cased.  Texts without words, null ones included, give none."""
    words = F.regexp_extract_all(lowered(F.col(text)), F.lit(RUN), F.lit(0))
    return df.select(*[c for c in df.columns if c.lower() not in (text.lower(), "word")], F.explode(words).alias("word"))


def pivots(places: Sequence[int], weights: Sequence[int]) -> tuple[int, int]:
    """The two disjoint bigrams of least total weight among those at ``places`` (ascending).  One
    pass keeps the lightest bigram that ends before the current one begins."""
    best, lightest, ready = None, None, 0
    for place, weight in zip(places, weights, strict=True):
        while places[ready] + 2 <= place:
            if lightest is None or weights[ready] < lightest[0]:
                lightest = weights[ready], places[ready]
            ready += 1
        if lightest and (best is None or lightest[0] + weight < best[0]):
            best = lightest[0] + weight, (lightest[1], place)
    return best[1]


def sides(word: str, places: Sequence[int]) -> list[str]:
    """For each bigram the part of the word up to its end, and the part from its beginning on."""
    return [part for p in places for part in ("<" + word[:p + 2], ">" + word[p:])]


def join_keys(ranks: dict[str, int]) -> Callable[[str], dict]:
    """The function from a word to where its prefix ends in the order ``ranks`` of all bigrams, and
    the :func:`sides` of its pivots and of its prefix."""
    def keys(word: str) -> dict:
        order = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
        last = sorted(order)[PREFIX - 1]
        prefix = [i for i, r in enumerate(order) if r <= last]
        chosen = pivots(prefix, [order[i] for i in prefix])
        return {"last": last, "pivots": sides(word, chosen), "prefix": sides(word, prefix)}
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other)``, both ways round, for all near words among the distinct ``words`` of at
    least five characters.  The bigrams, at most 90 squared, are ranked on the driver."""
    pairs = words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))).alias("gram"))
    ranks = {r["gram"]: i for i, r in enumerate(pairs.groupBy("gram").count().orderBy("count", "gram").collect())}

    def prepare() -> Callable[..., list[dict]]:
        keys = join_keys(ranks)
        return lambda column: [keys(w) for w in column]

    keyed = cut_lineage(attach(words.select("word"), ["word"], "keys", KEYS, prepare))
    size = F.length("word")
    probes = keyed.select("word", F.col("keys.last").alias("last"), F.explode("keys.pivots").alias("side"),
                          F.array(size - 1, size, size + 1).alias("sizes"))
    probes = probes.select("word", "last", "side", F.explode("sizes").alias("size"))
    index = keyed.select(F.col("word").alias("other"), F.col("keys.last").alias("end"),
                         F.explode("keys.prefix").alias("side"), size.alias("size"))
    met = probes.join(index, ["side", "size"]).where((F.col("end") >= F.col("last")) & (F.col("word") != F.col("other")))
    near = met.where(F.levenshtein("word", "other", 1) == 1).select(
        F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p"))
    return near.select("p.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the links ``(word, form)``: the end of the chain that starts at each word.
    Each round doubles the part of every chain that is done."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        stepped = cut_lineage(roots.join(ahead, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct ``word`` of at least ``min_length``
    characters and ``min_count`` rows.

    ``n`` counts its rows and ``n_near`` its near words.  Its ``form`` is the near word with most rows
    (of several, the first in order), if that has at least ``ratio`` times as many, and ``root`` is
    where the forms lead in the end: the word itself, if it has none.  Null words are skipped.
    """
    if min_length < 5 or ratio < 2:
        raise ValueError("words need five characters or more, and forms at least twice their rows")
    counted = cut_lineage(words.where(F.length("word") >= min_length).groupBy("word").agg(
        F.count("word").alias("n")).where(F.col("n") >= min_count))
    near = near_words(counted).join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("other").alias("n_near"), F.min(F.struct(
        (-F.col("other_n")).alias("rows"), F.col("other").alias("form"))).alias("best"))
    forms = cut_lineage(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.rows") >= ratio * F.col("n"), F.col("best")).alias("best")))
    chains = last_forms(forms.where("best IS NOT NULL").select("word", F.col("best.form").alias("form")))
    return forms.join(chains, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        (-F.col("best.rows")).alias("form_n"))
