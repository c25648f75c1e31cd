"""Token ids with their source spans, and back.

A text is normalised by the longest prefixes that the model's compiled character map
knows, while each normalised byte keeps the source bytes it came from.  The normalised
text is encoded word by word, and the pieces, laid end to end over it, are projected
through that alignment to byte spans of the original text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

from tabml.llm.batches import attach

SPACE = "▁"  # how the model writes a space
INTS = ArrayType(IntegerType())
ENCODED = StructType([StructField("ids", INTS), StructField("starts", INTS), StructField("ends", INTS)])
DECODED = StructType([StructField("text", StringType())])
# Words a Python worker remembers, about 20 MB; beyond that it forgets them all and starts afresh.
# Most words beyond these are rare ones that do not come back.
REMEMBERED_WORDS = 100_000


class CharacterMap:
    """The compiled map of a model: a double-array trie from byte sequences to replacements.

    Layout: the trie's size in bytes, its 32-bit units, then the replacements, each ended
    by a zero byte.  A unit holds a label, the offset of its children and whether a value
    (the place of a replacement) hangs below it.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << (8 if unit & 512 else 0)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known sequence that begins at ``at``."""
        if not self.units:
            return None
        best, node = None, self._children(self.units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._children(unit)
            if unit & 256:
                place = self.units[node] & 0x7FFFFFFF
                best = end + 1 - at, self.replacements[place:self.replacements.index(0, place)]
        return best


class Normalizer:
    """Normalisation as a model's settings ask for, with the source of every output byte."""

    def __init__(self, charsmap: bytes = b"", leading_space: bool = True, trim: bool = False):
        self.map, self.leading_space, self.trim = CharacterMap(charsmap), leading_space, trim

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, its spaces still plain, and per byte of it the start of its
        source, closed by the end of the source that was used."""
        source = text.encode("utf-8")
        if not source:
            return "", np.zeros(1, np.int64)
        if not self.map.units and not self.trim:
            lead = b" " * self.leading_space
            align = np.concatenate([np.zeros(len(lead), np.int64), np.arange(len(source) + 1)])
            return (lead + source).decode("utf-8"), align
        out, origin, at = bytearray(), [], 0
        if self.leading_space:
            out += b" "
            origin.append(0)
        after_space = self.trim
        while at < len(source):
            known = self.map.longest(source, at)
            length = known[0] if known else _char_bytes(source[at])
            put = known[1] if known else source[at:at + length]
            if after_space:
                put = put.lstrip(b" ")
            out += put
            origin += [at] * len(put)
            if self.trim and put:
                after_space = put.endswith(b" ")
            at += length
        if self.trim:
            while out.endswith(b" "):
                out.pop()
                at = origin.pop()
        return out.decode("utf-8"), np.array([*origin, at], np.int64)


def _char_bytes(lead: int) -> int:
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


class Encoder:
    """Ids and source spans of whole texts, equal to what the model's own library returns.

    No piece of the vocabulary holds a space after another character, so merges never cross
    the start of a word: words are encoded apart and remembered.  A model with such pieces
    gets its texts in one part.
    """

    def __init__(self, model: bytes):
        import sentencepiece as sp
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that write a space before a word are supported")
        self.normalizer = Normalizer(spec.precompiled_charsmap, spec.add_dummy_prefix,
                                     spec.remove_extra_whitespaces)
        # the texts it sees are normalised already
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.model = sp.SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [p.piece for p in proto.pieces]
        self.unknown = self.model.unk_id()
        # bytes of normalised text that a piece covers, a space counting as one
        self.widths = np.array([1 if p.type == pb.ModelProto.SentencePiece.BYTE
                                else len(p.piece.replace(SPACE, " ").encode("utf-8")) for p in proto.pieces])
        whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.words = re.compile(r"(?s).+" if whole else r" +[^ ]*|[^ ]+")
        self.known: dict[str, bytes] = {}  # ids of a word as packed 32-bit numbers

    def learn(self, words: set[str]) -> None:
        """Encode the words not yet known, all in one call."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        fresh = [w for w in words if w not in self.known]
        self.known.update(zip(fresh, (array("i", ids).tobytes() for ids in self.model.encode(fresh, num_threads=1)),
                              strict=True))

    def __call__(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text, the ids, first source bytes and ends of the source bytes of its tokens."""
        normalized = [self._normalize(t or "") for t in texts]
        words = [self.words.findall(n) for n, _ in normalized]
        self.learn(set(chain.from_iterable(words)))
        return [self._project(w, origin) for w, (_, origin) in zip(words, normalized, strict=True)]

    def _normalize(self, text: str) -> tuple[str, np.ndarray]:
        normalized, origin = self.normalizer(text)
        if SPACE in normalized:  # a literal space sign reads as a space
            wide = np.frombuffer(normalized.encode("utf-8"), np.uint8)
            sign = np.frombuffer(SPACE.encode("utf-8"), np.uint8)
            hits = np.flatnonzero((wide[:-2] == sign[0]) & (wide[1:-1] == sign[1]) & (wide[2:] == sign[2]))
            origin = np.delete(origin, np.concatenate([hits + 1, hits + 2]))
            normalized = normalized.replace(SPACE, " ")
        return normalized, origin

    def _project(self, words: list[str], origin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        widths = self.widths[ids]
        if self.unknown in ids:  # its piece is the text it stands for
            pieces = chain.from_iterable(self.model.encode(words, out_type=str, num_threads=1))
            widths = np.array([len(p.replace(SPACE, " ").encode("utf-8")) if i == self.unknown else w
                               for i, w, p in zip(ids, widths, pieces, strict=True)])
        edges = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(widths, out=edges[1:])
        if edges[-1] != len(origin) - 1:
            raise ValueError("the pieces do not cover the normalised text")
        return ids, origin[edges[:-1]], origin[edges[1:]]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder per Python worker, so that its words stay remembered between tasks."""
    return Encoder(model)


def encode(df: DataFrame, model: bytes, text: str = "text", into: str = "encoded") -> DataFrame:
    """``df`` with ``into``: the token ``ids`` of the whole ``text`` and, per token, the start
    and end of its UTF-8 bytes there.

    A null text counts as empty and has no tokens.  The added leading space has no source:
    a token made of it alone spans nothing.  The parts of a character that is encoded byte by byte span
    their own bytes where normalisation left it as it was.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # a model file is of fixed size

    def prepare() -> Callable[..., pa.Array]:
        encoder = _encoder(shared.value)

        def run(texts: list[str | None]) -> pa.Array:
            parts = encoder(texts)
            offsets = np.cumsum([0, *[len(ids) for ids, _, _ in parts]]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate(values).astype(np.int32))
                     for values in zip(*parts, strict=True)]
            return pa.StructArray.from_arrays(lists, ENCODED.names)

        return run

    return attach(df, [text], into, ENCODED, prepare)


def decode(df: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``df`` with ``into.text``, the text that the token ids in column ``ids`` stand for."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[..., list[dict]]:
        import sentencepiece as sp

        processor = sp.SentencePieceProcessor(model_proto=shared.value)
        return lambda rows: [{"text": processor.decode(r or [])} for r in rows]

    return attach(df, [ids], into, DECODED, prepare)
