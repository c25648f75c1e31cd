"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

A document is its set of ``size``-word shingles; two documents link when their sets have a
Jaccard similarity of ``percent`` or more.  Equal texts count as one.

1. Linked sets meet in at least m of their first shingles, in any order that all sets follow.
   In order of hash, texts with fewer than m first shingles that other texts hold are done.
2. For the others, shingles are ordered by how many of them hold each, rarest first.  Linked
   sets have one of their first shingles in common, so those join the texts into families; no
   link leaves one.
3. Each family is searched through inverted lists for sets that occur on enough of a query's
   lists.  The short lists are merged; the long ones are only probed for the survivors.
   Large families are searched in pairs of blocks, and a block pair reports a chain
   of links per component it finds, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tabml.llm.batches import attach, document_counts
from tabml.llm.columns import copy_key
from tabml.operators.graph import components
from tabml.sources.sinks import broadcast_if_small, cut_lineage

SETS = StructType([StructField("n", IntegerType()), StructField("shingles", ArrayType(LongType()))])
BLOCK_SETS = 4096
COUNTERS = 1 << 18
COUNTER_SHIFT = np.uint64(64 - 18)
MANY = 1 << 62  # stands for the number of documents with a frequent shingle
# Share of the merge threshold left to probing falls with the length of the longest list.
PROBE_COST = 0.1

_BLANKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # odd, so that its powers have inverses modulo 2^64
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


def _powers(base: int, n: int) -> np.ndarray:
    """At least the first ``n + 1`` powers; tables of doubling sizes are kept for the next texts."""
    return _power_table(base, 1 << max(20, n.bit_length()))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of its ``size``-word shingles; fewer words are one
    shingle, no words none.  Words are runs of anything but blanks, A-Z lower-cased.

    All texts are hashed at once: a running sum of byte times power of the base gives the
    polynomial hash of every word as a difference of two sums.
    """
    encoded = [(t or "").encode("utf-8") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    blank = np.concatenate([[True], _BLANKS[data], [True]])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWERED[data] * _powers(_BASE, len(data))[:len(data)])])
    words = _mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[starts])
    borders = np.searchsorted(starts, np.cumsum([0, *[len(e) + 1 for e in encoded]]))
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = _mixed(runs + words[i:i + len(runs)])
    out = []
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(runs[a:b - size + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = np.zeros(min(1, b - a), np.uint64)
            for word in words[a:b]:
                own = _mixed(own * _MIX + word)
        out.append(own)
    return out


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` has in common with any set it links to."""
    return -(-percent * n // 100)


def first_shingles(n: int, percent: int) -> int:
    """How many first shingles of a set of ``n`` hold at least 1 + n // 10 common ones of any link."""
    return n - least_overlap(n, percent) + 1 + n // 10


def with_sets(df: DataFrame, text: str, size: int, into: str, kept: Callable[[int], int],
              frequent: Broadcast | None = None) -> DataFrame:
    """``df`` with ``into``: the size ``n`` of the set of ``text`` and its first ``kept(n)`` shingles.
    The lowest bit of a shingle is set where its counter is among the ``frequent`` ones."""
    def prepare() -> Callable[..., pa.Array]:
        def marked(shingles: np.ndarray) -> np.ndarray:
            if frequent is None:
                return shingles
            return (shingles & ~np.uint64(1)) | frequent.value[shingles >> COUNTER_SHIFT].astype(np.uint64)

        def run(texts: list[str | None]) -> pa.Array:
            sets = shingle_sets(texts, size)
            first = [s[:kept(len(s))] for s in sets]
            edges = np.cumsum([0, *map(len, first)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(edges, marked(np.concatenate(first)).view(np.int64))
            return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int32()), shingles], SETS.names)
        return run

    return attach(df, [text], into, SETS, prepare)


class InvertedLists:
    """For each shingle the sets that hold it, in order."""

    def __init__(self, sets: Sequence[np.ndarray]):
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.lexsort((owners, shingles))
        self.keys, starts = np.unique(shingles[order], return_index=True)
        self.owners, self.edges = owners[order], np.append(starts, len(order))

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets on at least ``least`` lists of the query's shingles, and on how many."""
        at = np.searchsorted(self.keys, query)
        at = at[(at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == query)]
        lists = sorted((self.owners[self.edges[i]:self.edges[i + 1]] for i in at.tolist()), key=len)
        if len(lists) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        probed = min(least - 1, int(least / (1 + PROBE_COST * np.log2(1 + len(lists[-1])))))
        short, long = lists[:len(lists) - probed], lists[len(lists) - probed:]
        found, counts = np.unique(np.concatenate(short), return_counts=True)
        for rest, owners in zip(range(len(long), 0, -1), long, strict=True):
            alive = counts + rest >= least
            found, counts = found[alive], counts[alive]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            counts = counts + (owners[place] == found)
        return found[counts >= least], counts[counts >= least]


def family_links(sets: Sequence[np.ndarray], sizes: np.ndarray, queries: Sequence[int],
                 percent: int) -> list[tuple[int, int]]:
    """Links ``(set, root)`` that join up all linked sets among ``sets`` (their shared shingles;
    ``sizes`` count all), with ``queries`` as one side of each link."""
    lists, root = InvertedLists(sets), list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for q in queries:
        found, common = lists.search(sets[q], least_overlap(int(sizes[q]), percent))
        near = found[100 * common >= percent * (sizes[q] + sizes[found] - common)]
        for other in near.tolist():
            a, b = top(q), top(other)
            root[max(a, b)] = min(a, b)
    return [(i, top(i)) for i in range(len(sets)) if top(i) != i]


def frequent_counters(df: DataFrame, text: str, size: int) -> np.ndarray:
    """For each of a fixed number of counters, whether a very frequent shingle may fall there.

    Rows of such a shingle would all meet in one task.  A counter stands for the many shingles
    of one range of hashes; those of a counter far above the mean count as shared by many
    without being gathered.
    """
    def counters() -> Callable[[str | None], np.ndarray]:
        return lambda text: np.unique(shingle_sets([text], size)[0] >> COUNTER_SHIFT).astype(np.int64)

    held = document_counts(df, text, COUNTERS, counters)
    return held > held.mean() * 4 + df.count() / 500


def shared(sets: DataFrame) -> DataFrame:
    """``(id, n, shingle, documents)`` for the shingles of ``sets`` ``(id, n, shingles)`` that more than
    one id holds, and how many rows hold them.  Copies of a text repeat their rows."""
    rows = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    frequent = F.col("shingle").bitwiseAND(1) == 1
    # frequent shingles stay spread as they were read
    same = Window.partitionBy("shingle", F.when(frequent, F.spark_partition_id()).otherwise(-1))
    return rows.select(
        "id", "n", "shingle", F.when(frequent, F.lit(MANY)).otherwise(F.count("id").over(same)).alias("documents"),
        (frequent | (F.min("id").over(same) != F.max("id").over(same))).alias("met")).where("met").drop("met")


def candidates(df: DataFrame, text: Column, size: int, percent: int) -> DataFrame:
    """``(id, n, shingles, first)`` of the texts that may link to another one: their shingles that
    other such texts hold, rarest first, and how many of these a linked set must meet.  ``id`` is
    the text's ``copy_key``."""
    texts = df.select(copy_key(text).alias("id"), text.alias("text"))
    frequent = df.sparkSession.sparkContext.broadcast(frequent_counters(texts, "text", size))
    first = with_sets(texts, "text", size, "s", lambda n: first_shingles(n, percent), frequent)
    # a set so small that one shingle more breaks the link can only link to an equal one
    small = 100 * F.col("n") < percent * (F.col("n") + 1)
    met = shared(first.select("id", "s.*")).groupBy("id", "n").agg(F.size(F.collect_set("shingle")).alias("met"))
    # the smallest partner of a set is as large as their least overlap, and meets by its own size
    least = F.ceil(F.col("n") * percent / 100)
    likely = met.where(small | (F.col("met") >= 1 + F.floor(least / 10))).select("id")
    whole = with_sets(texts.join(broadcast_if_small(likely), "id", "left_semi"), "text", size, "s", lambda n: n, frequent).select(
        "id", "s.*")
    ranked = shared(whole).groupBy("id", "n").agg(
        F.sort_array(F.collect_set(F.struct("documents", "shingle"))).alias("s"))
    first = F.size("s") - least + 1
    return ranked.where(first > 0).select("id", "n", F.col("s.shingle").alias("shingles"), first.cast("int").alias("first"))


def set_links(texts: DataFrame, percent: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Links ``(a, b)`` that join up all :func:`candidates` with enough in common."""
    met = texts.select("id", F.explode(F.slice("shingles", 1, F.col("first"))).alias("shingle"))
    hubs = met.groupBy("shingle").agg(F.min("id").alias("b"))
    families = components(met.join(hubs, "shingle").select(F.col("id").alias("a"), "b"))
    sizes = families.groupBy("component").agg(F.ceil(F.count("node") / block_sets).cast("int").alias("blocks"))
    placed = (texts.join(families, F.col("id") == F.col("node")).join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "id", "n", "shingles")

    def search(table: pa.Table) -> pa.Table:
        ids, blocks = table["id"].to_numpy(), table["block"].to_numpy()
        column = table["shingles"].combine_chunks()
        values, edges = column.values.to_numpy(), column.offsets.to_numpy()
        sets = [np.sort(values[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        links = family_links(sets, table["n"].to_numpy().astype(np.int64), np.flatnonzero(blocks == blocks.min()).tolist(), percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return paired.groupBy("component", "i", "j").applyInArrow(search, "a long, b long")


def grouped(df: DataFrame, key: str, text: str, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``(key, id, n)`` for every row of ``df``: the :func:`copy_key` of its text and the size of its
    shingle set; and ``(id, low, group)`` for every text with shingles: its smallest key and the
    group that links join it to."""
    whole = F.coalesce(F.col(text), F.lit(""))
    groups = components(set_links(cut_lineage(candidates(df, whole, size, percent)), percent))
    keyed = df.select(F.col(key).alias("key"), copy_key(whole).alias("id"), whole.alias("text"))
    rows = cut_lineage(with_sets(keyed, "text", size, "s", lambda n: 0).select("key", "id", "s.n"))
    owner = rows.where("n > 0").groupBy("id").agg(F.min("key").alias("low")).join(
        groups, F.col("id") == F.col("node"), "left").select("id", "low", F.coalesce("component", "id").alias("group"))
    return rows, owner


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component)`` for every row of ``df``: the size of its shingle set and the
    smallest key among all documents that links lead to, itself included.

    Texts without words, and null texts, have no shingles and link to nothing.  Rows with a
    null key take part; a component of such rows alone has none.
    """
    rows, owner = grouped(df, key, text, size, percent)
    lowest = owner.groupBy("group").agg(F.min("low").alias("component"))
    named = owner.join(lowest, "group").select("id", "component")
    return rows.join(named, "id", "left").select(F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"), F.when(
        F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component"))


def one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                percent: int = 80) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group the document with the smallest key
    stays, one with a null key only if no other has a key.  Rows that repeat both key and text
    count as copies too.  Rows are told apart by key and text, so a key may stand for several texts.

    Only rows that repeat go through a shuffle with their texts, as long as the lists of repeated
    and of removed rows are small enough to broadcast."""
    rows, owner = grouped(df, key, text, size, percent)
    first = owner.groupBy("group").agg(F.min(F.struct(F.col("low").isNull().alias("unnamed"), "low", "id")).alias("first"))
    stays = owner.join(first, "group").select("id", "first")
    extra = rows.join(stays, "id").where(~(F.col("key").eqNullSafe(F.col("first.low")) & (F.col("id") == F.col("first.id"))))
    repeated = rows.groupBy("key", "id").count().where("count > 1")
    extra, repeated = (broadcast_if_small(t.select(F.col("key").alias("_key"), F.col("id").alias("_id")).distinct())
                       for t in (extra, repeated))

    def same(listed: DataFrame) -> Column:
        return df[key].eqNullSafe(listed["_key"]) & (copy_key(F.coalesce(df[text], F.lit(""))) == listed["_id"])

    kept = df.join(extra, same(extra), "left_anti")
    again = kept.join(repeated, same(repeated), "left_semi").dropDuplicates([key, text])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(again).select(*df.columns)
