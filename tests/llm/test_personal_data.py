"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabml.llm.personal_data import find_spans, luhn, masked, masked_text, mod97, personal_data
from tests.llm.rows import documents, empty, odd


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1.@-+ _%é0", max_size=40))
def test_mail_and_network_addresses_equal_the_plain_patterns(text):
    plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    plain += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    assert [(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] in ("email", "ip")] == plain


def test_kinds_context_and_masks(spark):
    text = "é mail a.b@c.example, card 4111 1111 1111 1111, call +1 (234) 555-0199, IBAN GB82 WEST 1234 5698 7654 32."
    found = {s["kind"]: s for s in find_spans(text)}
    assert set(found) == {"email", "card", "phone", "iban"}
    bare = find_spans("xx 4111111111111111 xx")[0]
    assert found["card"]["score"] > bare["score"]
    assert masked(documents(spark, [text])).first()["text"] == "é mail <email>, card <card>, call <phone>, IBAN <iban>."


@pytest.mark.parametrize(("text", "accounts"), [
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("from DE89370400440532013000 EUR 500", ["DE89370400440532013000"]),
    ("GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00",
     ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"]),
    ("NR AB12 IBAN DE89 3704 0044 0532 0130 00", ["DE89 3704 0044 0532 0130 00"]),
    ("DE89 3704 0044 0532 0130 00X, DE88 3704 0044 0532 0130 00", []),
])
def test_account_numbers_end_where_their_country_has_them_end(text, accounts):
    assert [text[s["start"]:s["end"]] for s in find_spans(text) if s["kind"] == "iban"] == accounts


def test_very_long_runs_take_linear_time():
    for part in ("a", "1", "1.", "a@", "+1 ", "DE89 "):
        find_spans(part * 300_000)


def test_odd_rows(spark):
    rows = odd(spark)
    assert sorted(map(repr, masked(rows).collect())) == sorted(map(repr, rows.collect()))
    assert not any(r["personal_data"]["spans"] for r in personal_data(rows).collect())
    assert personal_data(empty(spark)).count() == masked(empty(spark)).count() == 0


def test_many_spans_in_one_text_are_all_replaced():
    assert masked_text("é a.b@c.example, " * 100_000) == "é <email>, " * 100_000
