from __future__ import annotations

import os
import sys
from itertools import chain

import pytest
import sentencepiece as sp
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as pb

from tabml.llm.tokens import Encoder, Normalizer, decode, encode
from tests.llm.rows import empty, odd


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=60))
def test_ids_equal_the_library_and_spans_cover_the_text(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    (ids, starts, ends), = Encoder(data)([text])
    assert ids.tolist() == sp.SentencePieceProcessor(model_proto=data).encode(text)
    size = len(text.encode("utf-8"))
    assert [0, *ends.tolist()] == [*starts.tolist(), size]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aB ①ﬁÅＡ　ｶﾞé́\t​½ﷺ"), max_size=20))
def test_character_map_normalises_as_the_library_does(text):
    library = sp.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = pb.NormalizerSpec()
    spec.ParseFromString(library.serialized_normalizer_spec())
    own = Normalizer(spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
    normalized, origin = own(text)
    assert normalized.replace(" ", "▁") == library.normalize(text)
    assert len(origin) == len(normalized.encode("utf-8")) + 1
    assert (origin[1:] >= origin[:-1]).all() and origin[-1] <= len(text.encode("utf-8"))


def test_odd_rows_round_trip(spark, model):
    encoded = encode(odd(spark), model)
    rows = decode(encoded.withColumn("ids", F.col("encoded.ids")), model).collect()
    assert len(rows) == 9
    for r in rows:
        assert r["decoded"]["text"] == (r["text"] or "").replace("▁", " ")
    assert encode(empty(spark), model).count() == 0


def test_words_that_do_not_come_back_take_little_room(model):
    encoder = Encoder(model)
    for start in range(0, 300_000, 10_000):
        encoder([" ".join(f"x{i}" for i in range(start, start + 10_000))])  # made-up words, all different
    held = sum(map(sys.getsizeof, chain(encoder.known, encoder.known.values())))
    assert held + sys.getsizeof(encoder.known) < 32 << 20
