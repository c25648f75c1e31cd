"""Benchmark passages in documents, by a prefix-filtered containment join.

A benchmark item is the set of its windows of ``window`` consecutive words; an item with
fewer words is one window.  A window is contained in a document where all its words stand
there in order.  Each window is a set of three-word shingles, ordered by how many documents
hold them.  Containment needs every shingle, so the necessary prefix is the rarest one
alone: only documents with that shingle meet the window.  Its position must leave room for
the whole window, and the words are then compared one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

from tabml.llm.batches import attach, document_counts
from tabml.llm.words import plain_words

SHINGLE = 3
WORD_BITS = 21  # three word numbers fit one 64-bit key
# Benchmarks are joined in slices of about this much text, each small enough to broadcast.
# It holds fewer distinct words than WORD_BITS can number.
SLICE_BYTES = 8_000_000

HITS = StructType([
    StructField("n_words", IntegerType()),
    StructField("ranges", ArrayType(StructType([StructField("start", IntegerType()),
                                                StructField("end", IntegerType())]))),
    StructField("items", ArrayType(StringType()))])


class WindowIndex:
    """The windows of some benchmark items, to be met by the rarest shingle of each."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in plain_words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[start:start + window])].update([item] if item is not None else [])
        self.windows = [np.array(w, np.int64) for w in owners]
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = sorted({min(SHINGLE, len(w)) for w in self.windows})
        self.keys = np.unique(np.concatenate([self._shingles(w, min(SHINGLE, len(w))) for w in self.windows]
                                             or [np.zeros(0, np.int64)]))
        self.met: dict[int, list[tuple[int, int]]] = {}

    @staticmethod
    def _shingles(ids: np.ndarray, length: int) -> np.ndarray:
        """Keys of the shingles of ``length`` words at every position; 0 where a word is unknown."""
        n = max(0, len(ids) - length + 1)
        key, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(length):
            part = ids[i:i + n]
            key |= part << (WORD_BITS * (SHINGLE - 1 - i))
            known &= part > 0
        return np.where(known, key, 0)

    def read(self, text: str | None) -> np.ndarray:
        """A text as word numbers, 0 for words that no window has."""
        words = plain_words(text)
        return np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))

    def _known(self, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose shingle is one of ``keys``, and its number there."""
        found = self._shingles(ids, length)
        at = np.flatnonzero(found)
        number = np.searchsorted(self.keys, found[at])
        number[number == len(self.keys)] = 0
        same = self.keys[number] == found[at] if len(self.keys) else np.zeros(0, bool)
        return at[same], number[same]

    def shingles_of(self, text: str | None) -> np.ndarray:
        ids = self.read(text)
        return np.unique(np.concatenate([self._known(ids, n)[1] for n in self.lengths] or [np.zeros(0, np.int64)]))

    def order_by(self, documents: np.ndarray) -> None:
        """Choose for each window its shingle found in the fewest documents."""
        met = defaultdict(list)
        for w, ids in enumerate(self.windows):
            numbers = np.searchsorted(self.keys, self._shingles(ids, min(SHINGLE, len(ids))))
            offset = int(np.argmin(documents[numbers]))
            met[int(numbers[offset])].append((w, offset))
        self.met = dict(met)
        self.rare = np.zeros(len(self.keys), bool)
        self.rare[list(met)] = True

    def occurrences(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """(window, start) of every window that stands in a text given as word numbers."""
        found = []
        for length in self.lengths:
            at, number = self._known(ids, length)
            for p, k in zip(at[self.rare[number]].tolist(), number[self.rare[number]].tolist(), strict=True):
                for w, offset in self.met[k]:
                    window, start = self.windows[w], p - offset
                    if (min(SHINGLE, len(window)) == length and 0 <= start <= len(ids) - len(window)
                            and np.array_equal(ids[start:start + len(window)], window)):
                        found.append((w, start))
        return found


def _merged(ranges: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_hits(df: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", into: str = "benchmark_hits",
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with ``into``: the number of words of ``text``, the disjoint word ranges that
    stand inside a benchmark window (end exclusive), and the ids of the items they come from.

    Null and empty texts have no words and no hits; items without words match nothing, and
    items without an id mark words but are not listed.  A benchmark of any size is joined
    in slices of ``slice_bytes`` of text, each one pass over the documents.
    """
    named = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // slice_bytes) or 1
    context = df.sparkSession.sparkContext
    for part in range(slices):
        own = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == part).collect()
        index = WindowIndex([tuple(r) for r in own], window)
        unordered = context.broadcast(index)
        index.order_by(document_counts(df, text, len(index.keys), lambda b=unordered: b.value.shingles_of))
        shared = context.broadcast(index)

        def prepare(shared=shared) -> Callable[..., list[dict]]:
            index = shared.value

            def hits(text: str | None, before: dict | None) -> dict:
                ids = index.read(text)
                found = index.occurrences(ids)
                ranges = [(s, s + len(index.windows[w])) for w, s in found]
                ranges += [(r["start"], r["end"]) for r in (before or {}).get("ranges", [])]
                names = {o for w, _ in found for o in index.owners[w]} | set((before or {}).get("items", []))
                return {"n_words": len(ids), "ranges": _merged(ranges), "items": sorted(names)}

            return lambda texts, before=None: [hits(*r) for r in zip(texts, before or [None] * len(texts),
                                                                     strict=True)]

        df = attach(df, [text] if part == 0 else [text, into], into, HITS, prepare)
    return df
